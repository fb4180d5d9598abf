SELECT
    batch_id, row_no::INTEGER AS row_no, tenant_id, fetched_at,
    {{iso_day: (result ->> '$.segments.date')}} AS date,
    coalesce(result ->> '$.customer.descriptiveName', '') AS account,
    coalesce(result ->> '$.campaign.name', '') AS campaign_name,
    coalesce(result ->> '$.campaign.status', '') AS status,
    {{cell_integer: result ->> '$.metrics.clicks'}} AS clicks,
    {{cell_integer: result ->> '$.metrics.impressions'}} AS impressions,
    ({{cell_integer: result ->> '$.metrics.costMicros'}} * 0.000001)::DECIMAL(18, 6) AS cost,
    coalesce({{cell_number: result ->> '$.metrics.conversions'}}, 0) AS conversions
FROM {{batch_results}}
