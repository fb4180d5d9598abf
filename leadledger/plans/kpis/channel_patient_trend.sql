SELECT tenant_id, channel, month, {{half_even: patients; 1}} AS new_patients
FROM (
    SELECT tenant_id, channel, month, sum(attributed_patients) AS patients
    FROM {{patient_attribution}}
    GROUP BY ALL
)
