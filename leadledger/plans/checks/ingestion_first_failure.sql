WITH checks AS (
    SELECT *, min(check_no) FILTER (NOT passed) OVER (PARTITION BY tenant_id, source) AS first_no
    FROM {{ingestion_checks}}
)
SELECT
    tenant_id, source,
    coalesce(max(check_name) FILTER (check_no = first_no), 'all_passed') AS check_name,
    coalesce(max(severity) FILTER (check_no = first_no), 'info') AS severity,
    max(observed) FILTER (check_no = first_no) AS observed,
    bool_and(passed) AS passed,
    count(*) FILTER (NOT passed AND severity = 'error' AND check_no > first_no) AS hidden_errors
FROM checks
GROUP BY tenant_id, source
