WITH runs AS (
    SELECT tenant_id, warnings, CASE
        WHEN tenant_id IN (FROM $1) THEN $2
        ELSE coalesce(halted_at || '_failed', 'published')
    END AS outcome
    FROM {{quality_report}}
)
SELECT
    runs.tenant_id, outcome, CASE WHEN outcome = 'published' THEN warnings END AS warnings,
    reporting_month, roi, online_new_patients, cost_per_online_new_patient
FROM runs
LEFT JOIN {{kpi_overview}} AS overview
    ON overview.tenant_id = runs.tenant_id AND outcome = 'published'
