WITH spans AS (FROM {{tenant_windows}} WHERE window_kind = 'weekly'),
ad_pulls AS {{latest_ad_pulls}},
web_traffic AS (
    FROM {{latest_report_rows}} JOIN spans USING (tenant_id)
    WHERE date BETWEEN window_start AND window_end
),
ad_spend AS (
    FROM {{campaign_report_flatten}}
    JOIN ad_pulls USING (tenant_id, fetched_at)
    JOIN spans USING (tenant_id)
    WHERE status <> 'REMOVED' AND date BETWEEN window_start AND window_end
),
monthly_outcomes AS (
    SELECT line_no AS row_id, tenant_id, COLUMNS(* EXCLUDE (line_no, tenant_id))::VARCHAR
    FROM {{summary_file_load}}
),
unreadable AS (
    SELECT tenant_id FROM {{latest_traffic_pulls}} WHERE failed
    UNION SELECT tenant_id FROM ad_pulls WHERE failed
    UNION SELECT tenant_id FROM tenants
    WHERE tenant_id NOT IN (SELECT tenant_id FROM {{summary_sheets}} WHERE is_latest)
)
SELECT * FROM {{gated_outcomes: unreadable; 'source_failed'}}
WHERE tenant_id IN (SELECT tenant_id FROM traffic_pages)
