SELECT stage, dataset, tenant_id, count(*) AS row_count
FROM (
    SELECT 'raw' AS stage, 'web_traffic' AS dataset, tenant_id FROM web_traffic
    UNION ALL SELECT 'raw', 'ad_spend', tenant_id FROM ad_spend
    UNION ALL SELECT 'raw', 'monthly_outcomes', tenant_id FROM monthly_outcomes
    UNION ALL SELECT 'transformed', 'attributed', tenant_id FROM {{patient_attribution}}
)
GROUP BY ALL
