SELECT
    tenant_id, month, category,
    count(*) AS patients, count(*) FILTER (node = category) AS own_patients
FROM {{intake_ancestors}}
GROUP BY ALL
