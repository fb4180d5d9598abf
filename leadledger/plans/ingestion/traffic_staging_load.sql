SELECT
    tenant_id, property, date, channel_group, city, source, medium, sessions, users, conversions,
    event_count
FROM {{traffic_report_flatten}}
JOIN {{latest_traffic_pulls}} USING (tenant_id, property, fetched_at)
WHERE NOT failed AND (date IS NULL OR date BETWEEN fetched_at::DATE - 100 AND fetched_at::DATE)
