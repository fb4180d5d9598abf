WITH staged AS (
    SELECT
        tenant_id,
        sum(cost) AS staged,
        sum(cost) FILTER (date IS NULL) AS undated,
        sum(cost) FILTER (date IS NOT NULL AND market = 'unclassified') AS unclassified
    FROM {{classified_ads}}
    GROUP BY ALL
),
reached AS (
    SELECT
        tenant_id,
        greatest(any_value(monthly_fee)::DOUBLE, 0) / 4.33 AS fee,
        sum(spend) AS spend,
        sum(agency_fee) AS allocated,
        count(DISTINCT period) AS weeks,
        count(DISTINCT period) FILTER (channel = 'paid_search') AS paid_weeks,
        count(DISTINCT period) FILTER (channel = 'organic') AS organic_weeks
    FROM tenants LEFT JOIN {{costed_fact: {{weekly_fact}}; 4.33}} USING (tenant_id)
    GROUP BY ALL
)
SELECT
    tenant_id,
    coalesce(staged, 0)::DECIMAL(28, 6) AS staged_cost,
    coalesce(undated, 0)::DECIMAL(28, 6) AS undated_cost,
    coalesce(unclassified, 0)::DECIMAL(28, 6) AS unclassified_cost,
    coalesce(spend, 0)::DECIMAL(28, 6) AS fact_spend,
    weeks,
    weeks * fee AS fee_due,
    coalesce(allocated, 0) AS fee_allocated,
    fee * (0.6 * (weeks - paid_weeks) + 0.4 * (weeks - organic_weeks)) AS fee_unallocated
FROM reached LEFT JOIN staged USING (tenant_id)
