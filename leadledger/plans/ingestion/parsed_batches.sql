SELECT
    batch_id, tenant_id, {{utc: fetched_at}} AS fetched_at, {{json_document: body}} AS report,
    fetched_at = max(fetched_at) OVER (PARTITION BY tenant_id) AS is_latest
FROM (SELECT DISTINCT * FROM campaign_batches)
