SELECT tenant_id, market, month, arg_max(new_patients_online, row_id) AS new_patients
FROM {{clean_outcomes}}
GROUP BY ALL
