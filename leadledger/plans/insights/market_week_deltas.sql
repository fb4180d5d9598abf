WITH sums AS (
    SELECT
        tenant_id, market, period, period_start,
        sum(attributed_patients) AS patients, sum(all_in_cost) AS cost
    FROM {{patient_attribution}}
    GROUP BY ALL
),
weeks AS (
    SELECT *, {{half_even: {{quotient: cost; patients}}; 2}} AS cost_per_patient
    FROM (
        SELECT * REPLACE ({{half_even: patients; 6}} AS patients, {{half_even: cost; 6}} AS cost)
        FROM sums
    )
)
SELECT
    this.* EXCLUDE (period_start),
    {{weekly_change: this.patients; earlier.patients}} AS patients_change,
    {{weekly_change: this.cost_per_patient; earlier.cost_per_patient}} AS cost_per_patient_change
FROM weeks AS this
LEFT JOIN weeks AS earlier ON earlier.tenant_id = this.tenant_id AND earlier.market = this.market
    AND earlier.period_start = this.period_start - 7
