WITH costs AS (
    SELECT tenant_id, month, sum(all_in_cost) AS cost FROM {{agency_fee_allocation}} GROUP BY ALL
),
months AS (
    SELECT
        tenant_id, month, cost, revenue_per_patient::DOUBLE AS revenue,
        coalesce(sum(new_patients_online), 0) AS patients
    FROM costs
    JOIN tenants USING (tenant_id)
    LEFT JOIN {{clean_outcomes}} USING (tenant_id, month)
    GROUP BY ALL
)
SELECT
    tenant_id, month,
    {{half_even: patients; 1}} AS online_new_patients,
    {{half_even: {{settled_quotient: patients * revenue - cost; cost}}; 4}} AS roi
FROM months
