WITH records AS (
    SELECT tenant_id, 1 AS layer, severity, passed FROM {{ingestion_checks}}
    UNION ALL SELECT tenant_id, 2, severity, passed FROM {{transform_checks}}
    UNION ALL SELECT tenant_id, 3, severity, passed FROM {{output_checks}}
)
SELECT
    tenant_id,
    count(*) AS checks,
    count(*) FILTER (NOT passed AND severity = 'error') AS errors,
    count(*) FILTER (NOT passed AND severity = 'warning') AS warnings,
    CASE WHEN errors > 0 THEN 'error' WHEN warnings > 0 THEN 'warning' ELSE 'ok' END AS status,
    ['ingestion', 'transform', 'output'][min(layer) FILTER (NOT passed AND severity = 'error')]
        AS halted_at
FROM records
GROUP BY tenant_id
