WITH figures AS (FROM tenants LEFT JOIN {{kpi_overview}} USING (tenant_id))
SELECT
    tenant_id, 'cost_per_np_positive' AS check_name, 'error' AS severity,
    cost_per_online_new_patient AS observed,
    CASE WHEN reporting_month IS NOT NULL THEN 0::DOUBLE END AS bound,
    coalesce(cost_per_online_new_patient > 0, true) AS passed
FROM figures
UNION ALL
SELECT
    tenant_id, 'online_nps_lte_total_leads', 'error', online_new_patients, total_leads,
    coalesce(online_new_patients <= total_leads, true)
FROM figures
