WITH failed AS (
    SELECT tenant_id, source, check_name, severity FROM {{ingestion_checks}} WHERE NOT passed
    UNION ALL
    SELECT tenant_id, 'fact', check_name, severity FROM {{transform_checks}} WHERE NOT passed
    UNION ALL
    SELECT tenant_id, 'kpis', check_name, severity FROM {{output_checks}} WHERE NOT passed
),
ads AS {{classified_ads}},
summary AS {{clean_outcomes}},
blamed (tenant_id, source, check_name, culprit, counted) AS (
    SELECT tenant_id, 'ads', 'cost_non_negative', coalesce(campaign_name, ''), 1
    FROM ads WHERE cost < 0
    UNION ALL
    SELECT tenant_id, 'ads', 'conversions_non_negative', coalesce(campaign_name, ''), 1
    FROM ads WHERE conversions < 0
    UNION ALL
    SELECT tenant_id, 'summary', 'market_in_allowlist', market, 1
    FROM summary ANTI JOIN markets USING (tenant_id, market)
    UNION ALL
    SELECT tenant_id, 'summary', 'new_patients_non_negative', month || '|' || market, 1
    FROM summary WHERE new_patients_online < 0
    UNION ALL
    SELECT
        tenant_id, source[9:], 'date_continuity',
        (gap_start + unnest(range(missing_days))::INTEGER)::VARCHAR, NULL
    FROM {{date_gaps}} WHERE source <> 'ads'
    UNION ALL
    SELECT tenant_id, 'fact', 'shares_sum_to_one', period || '|' || market, NULL
    FROM {{patient_attribution}}
    GROUP BY tenant_id, period, market
    HAVING abs(sum(online_lead_share) - 1) > 0.01
)
SELECT
    tenant_id, source, check_name, severity, coalesce(culprit, '(all)') AS culprit,
    sum(counted)::BIGINT AS row_count
FROM failed LEFT JOIN blamed USING (tenant_id, source, check_name)
GROUP BY ALL
UNION ALL
SELECT tenant_id, tab, 'columns_present', 'error', unnest(missing_columns), NULL
FROM {{required_columns_check}} SEMI JOIN tenants USING (tenant_id)
WHERE file_id IN (SELECT file_id FROM {{parsed_sheets}} WHERE is_latest)
