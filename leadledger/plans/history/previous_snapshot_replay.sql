SELECT tenant_id, DATE '2026-06-01' AS run_date, * EXCLUDE (tenant_id)
FROM {{as_loaded_by: '2026-06-01'; {{kpi_overview}} }}
