SELECT
    row_id, tenant_id, printf('%d-%02d', year_number, month_number) AS month,
    {{typed_key: market}} AS market,
    coalesce({{cell_number: new_patients_online}}, 0) AS new_patients_online,
    coalesce({{cell_number: total_leads}}, 0) AS total_leads,
    coalesce({{cell_number: paid_conversions}}, 0) AS paid_conversions,
    coalesce({{cell_number: organic_conversions}}, 0) AS organic_conversions
FROM (
    SELECT *, {{cell_whole: year; 1000; 9999}} AS year_number,
        {{cell_whole: month; 1; 12}} AS month_number
    FROM monthly_outcomes
)
WHERE year_number IS NOT NULL AND month_number IS NOT NULL
