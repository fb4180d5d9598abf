SELECT
    tenant_id, date, coalesce(campaign_name, '') AS campaign_name,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
    coalesce(sum(conversions) FILTER (isfinite(conversions)), 0) AS conversions
FROM $1
GROUP BY ALL
