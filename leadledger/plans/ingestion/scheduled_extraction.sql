WITH pulls AS {{latest_traffic_pulls}},
staged AS (SELECT tenant_id, count(*) AS staged_rows FROM {{traffic_staging_load}} GROUP BY ALL),
runs AS (
    SELECT
        tenant_id, manual_files_ready, staged_rows, len(lines) AS sheet_rows,
        CASE
            WHEN NOT auto_run_enabled THEN 'skipped_disabled'
            WHEN NOT manual_files_ready THEN 'skipped_manual_files_not_ready'
            WHEN tenant_id NOT IN (SELECT tenant_id FROM pulls WHERE property = 'main')
                OR tenant_id IN (SELECT tenant_id FROM pulls WHERE failed)
                OR len(header) = 0
            THEN 'error'
            ELSE 'success'
        END AS status
    FROM {{control_state}}
    LEFT JOIN staged USING (tenant_id)
    LEFT JOIN (FROM {{parsed_sheets}} WHERE is_latest AND tab = 'summary') USING (tenant_id)
)
SELECT
    tenant_id, status,
    CASE WHEN status = 'success' THEN coalesce(staged_rows, 0) END AS traffic_rows,
    CASE WHEN status = 'success' THEN coalesce(sheet_rows, 0) END AS summary_rows,
    manual_files_ready AND status <> 'success' AS ready_after
FROM runs
