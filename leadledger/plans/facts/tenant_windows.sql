SELECT
    tenant_id, 'weekly' AS window_kind,
    DATE '2026-06-08' - 7 * trend_window AS window_start, DATE '2026-06-07' AS window_end
FROM tenants
UNION ALL
SELECT
    tenant_id, 'monthly',
    date_trunc('month', DATE '2026-05-01' - 31 * trend_window)::DATE, DATE '2026-05-31'
FROM tenants
UNION ALL
SELECT tenant_id, 'lookback', DATE '2026-02-28', DATE '2026-06-08' FROM tenants
