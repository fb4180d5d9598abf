WITH halted AS (FROM $1 UNION FROM $2)
SELECT * REPLACE (CASE WHEN tenant_id IN (FROM $1) THEN 'stale' ELSE outcome END AS outcome)
FROM {{gated_outcomes: halted; 'source_failed'}}
