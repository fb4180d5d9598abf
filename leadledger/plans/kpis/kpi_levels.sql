SELECT
    kpis.tenant_id, level, market, channel, reporting_month,
    kpis.* EXCLUDE (tenant_id, month, level, market, channel, complete)
FROM {{kpis_by_month: {{patient_attribution}} }} AS kpis
JOIN {{reporting_month}} AS picked
    ON picked.tenant_id = kpis.tenant_id AND picked.reporting_month = kpis.month
