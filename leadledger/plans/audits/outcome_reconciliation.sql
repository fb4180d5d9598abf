WITH sheet AS (
    SELECT
        tenant_id, month, market,
        count(*) AS lines, sum(new_patients_online) AS patients, sum(total_leads) AS leads
    FROM {{clean_outcomes}}
    GROUP BY ALL
),
fact AS (
    SELECT
        tenant_id, month, market, sum(attributed_patients) AS patients, sum(leads) AS leads,
        coalesce(sum(leads) FILTER (channel <> 'other'), 0) AS online_leads
    FROM {{patient_attribution}}
    GROUP BY ALL
)
SELECT
    tenant_id, month, market,
    coalesce(lines, 0) AS sheet_rows,
    coalesce(sheet.patients, 0) AS sheet_patients,
    coalesce(sheet.leads, 0) AS sheet_leads,
    coalesce(fact.patients, 0) AS fact_patients,
    coalesce(fact.leads, 0) AS fact_leads,
    CASE
        WHEN lines IS NULL THEN 'fact_only'
        WHEN online_leads IS NULL AND known IS NULL THEN 'unknown_market'
        WHEN online_leads IS NULL THEN 'sheet_only'
        WHEN online_leads <= 0 THEN 'no_online_leads'
        WHEN lines > 1 THEN 'repeated'
        ELSE 'ok'
    END AS finding
FROM sheet
FULL JOIN fact USING (tenant_id, month, market)
LEFT JOIN (SELECT DISTINCT tenant_id, market, true AS known FROM markets) USING (tenant_id, market)
