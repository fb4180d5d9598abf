SELECT
    page_id, tenant_id, property, {{utc: fetched_at}} AS fetched_at,
    CASE WHEN http_status = 200 THEN {{json_document: body}} END AS report,
    fetched_at = max(fetched_at) OVER (PARTITION BY tenant_id, property) AS is_latest
FROM (SELECT DISTINCT * FROM traffic_pages)
