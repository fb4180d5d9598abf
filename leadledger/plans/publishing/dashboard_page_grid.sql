WITH places AS (
    SELECT tenant_id, market, bool_and(status IS NOT DISTINCT FROM 'tbd') AS pending
    FROM markets SEMI JOIN tenants USING (tenant_id)
    GROUP BY ALL
    UNION ALL SELECT tenant_id, '(all)', false FROM tenants
),
grid AS (
    SELECT *, unnest(['paid_search', 'organic', 'gbp', 'direct', 'other', '(all)']) AS channel
    FROM places
)
SELECT
    grid.tenant_id, grid.market, grid.channel,
    CASE
        WHEN grid.market = '(all)' AND grid.channel = '(all)' THEN 'index'
        WHEN grid.channel = '(all)' THEN 'markets/' || grid.market
        WHEN grid.market = '(all)' THEN 'channels/' || grid.channel
        ELSE 'detail/' || grid.market || '--' || grid.channel
    END || '.html' AS path,
    CASE WHEN pending THEN 'tbd' WHEN level IS NULL THEN 'empty' ELSE 'data' END AS state,
    roi, online_new_patients, cost_per_online_new_patient, marketing_profitability, media_spend
FROM grid
LEFT JOIN {{kpi_levels}} AS kpis ON kpis.tenant_id = grid.tenant_id AND kpis.market = grid.market
    AND kpis.channel = grid.channel AND NOT pending
