WITH latest AS (
    FROM control_log
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, field ORDER BY written_at DESC, entry_id DESC
    ) = 1
),
fields AS (SELECT *, coalesce(lower(value) = 'true', false) AS is_on FROM latest)
SELECT
    tenant_id,
    coalesce(max(is_on) FILTER (field = 'auto_run_enabled'), true) AS auto_run_enabled,
    coalesce(max(is_on) FILTER (field = 'manual_files_ready'), false) AS manual_files_ready,
    max(value) FILTER (field = 'apps_script_status') AS apps_script_status,
    max(value) FILTER (field = 'last_apps_script_run_at') AS last_apps_script_run_at,
    max(value) FILTER (field = 'ads_script_status') AS ads_script_status,
    max(value) FILTER (field = 'last_ads_script_run_at') AS last_ads_script_run_at,
    max(value) FILTER (field = 'python_status') AS python_status,
    max(value) FILTER (field = 'last_python_run_at') AS last_python_run_at,
    max(value) FILTER (field = 'last_dashboard_url') AS last_dashboard_url
FROM tenants LEFT JOIN fields USING (tenant_id)
GROUP BY tenant_id
