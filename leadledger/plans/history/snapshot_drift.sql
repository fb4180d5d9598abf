SELECT
    tenant_id, period, market, channel,
    CASE WHEN earlier.sessions IS NULL THEN 'added' ELSE 'changed' END AS drift,
    later.period_start < DATE '2026-06-01' AS restated,
    earlier.sessions AS old_sessions, later.sessions AS new_sessions,
    earlier.leads AS old_leads, later.leads AS new_leads,
    earlier.spend AS old_spend, later.spend AS new_spend
FROM {{as_loaded_by: '2026-06-08'; {{weekly_fact}} }} AS later
LEFT JOIN {{as_loaded_by: '2026-06-01'; {{weekly_fact}} }} AS earlier
    USING (tenant_id, period, market, channel)
WHERE earlier.sessions IS DISTINCT FROM later.sessions
    OR earlier.spend <> later.spend
    OR abs(earlier.leads - later.leads) > 0.000001
