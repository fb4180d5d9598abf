WITH days AS (
    SELECT
        tenant_id, window_kind,
        window_start + unnest(range(window_end - window_start + 1))::INTEGER AS date
    FROM {{tenant_windows}}
)
SELECT
    tenant_id, window_kind, {{monday: date}} AS period_start,
    count(*)::INTEGER AS window_days, count(covered)::INTEGER AS covered_days
FROM days
LEFT JOIN (SELECT DISTINCT tenant_id, date, true AS covered FROM web_traffic)
    USING (tenant_id, date)
GROUP BY ALL
