WITH fact AS {{weekly_fact}},
weeks AS (
    SELECT tenant_id, DATE '2026-06-01' - 7 * unnest(range(trend_window))::INTEGER AS period_start
    FROM tenants
)
SELECT
    tenant_id, market, channel, period_start, strftime(period_start, '%G-W%V') AS period,
    fact.period IS NOT NULL AS observed,
    coalesce(sessions, 0) AS sessions, coalesce(leads, 0) AS leads, coalesce(spend, 0) AS spend
FROM (SELECT DISTINCT tenant_id, market, channel FROM fact)
JOIN weeks USING (tenant_id)
LEFT JOIN fact USING (tenant_id, market, channel, period_start)
