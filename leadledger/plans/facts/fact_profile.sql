SELECT
    tenant_id,
    count(*) AS fact_rows,
    count(DISTINCT market) AS market_count,
    count(DISTINCT channel) AS channel_count,
    count(DISTINCT period) AS period_count,
    sum(media_spend) AS media_spend,
    sum(agency_fee) AS agency_fee,
    sum(all_in_cost) AS all_in_cost,
    sum(attributed_patients) AS attributed_patients,
    list_sort(list(DISTINCT month)) AS months,
    list_sort(list(DISTINCT period)) AS periods
FROM {{patient_attribution}}
GROUP BY ALL
