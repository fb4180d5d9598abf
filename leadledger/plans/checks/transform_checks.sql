WITH outcomes AS {{clean_outcomes}},
shares AS (
    SELECT tenant_id, sum(online_lead_share) AS total
    FROM {{patient_attribution}}
    GROUP BY tenant_id, period, market
),
tallies (tenant_id, check_name, base, observed) AS (
    SELECT tenant_id, 'no_rows_dropped', true, false FROM web_traffic
    UNION ALL SELECT tenant_id, 'no_rows_dropped', true, false FROM ad_spend
    UNION ALL SELECT tenant_id, 'no_rows_dropped', true, true FROM outcomes
    UNION ALL SELECT tenant_id, 'no_rows_dropped', false, true FROM {{classified_traffic}}
    UNION ALL SELECT tenant_id, 'no_rows_dropped', false, true FROM {{classified_ads}}
    UNION ALL SELECT tenant_id, 'no_row_multiplication', true, false FROM {{weekly_fact}}
    UNION ALL SELECT tenant_id, 'no_row_multiplication', false, true FROM {{agency_fee_allocation}}
    UNION ALL SELECT tenant_id, 'shares_sum_to_one', true, abs(total - 1) > 0.01 FROM shares
),
checks AS (
    SELECT
        tenant_id, check_name, severity,
        count(*) FILTER (base) AS base, count(*) FILTER (observed) AS observed
    FROM (
        SELECT
            tenant_id,
            unnest(['no_rows_dropped', 'no_row_multiplication', 'shares_sum_to_one']) AS check_name,
            unnest(['error', 'error', 'warning']) AS severity
        FROM tenants
    )
    LEFT JOIN tallies USING (tenant_id, check_name)
    GROUP BY ALL
)
SELECT *, base = 0 OR CASE check_name
    WHEN 'no_rows_dropped' THEN base - observed <= 0.02 * base
    WHEN 'no_row_multiplication' THEN observed <= 1.5 * base
    ELSE observed = 0
END AS passed
FROM checks
