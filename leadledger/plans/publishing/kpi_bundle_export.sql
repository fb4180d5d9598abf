WITH levels AS {{kpi_levels}},
roi_months AS {{monthly_roi_trend}},
spend_weeks AS {{weekly_spend_leads_trend}},
figures (tenant_id, section, entry, item, value) AS (
    SELECT tenant_id, 'meta', '', 'revenue_per_new_patient', revenue_per_patient::DOUBLE
    FROM tenants
    UNION ALL
    SELECT
        tenant_id,
        CASE level WHEN 'overview' THEN level ELSE 'by_' || level END,
        CASE level WHEN 'overview' THEN '' WHEN 'market' THEN market WHEN 'channel' THEN channel
            ELSE market || '|' || channel END,
        unnest(['online_new_patients', 'total_leads', 'all_in_cost', 'media_spend', 'roi',
            'cost_per_online_new_patient', 'marketing_profitability', 'blended_cpl']),
        unnest([online_new_patients, total_leads, all_in_cost, media_spend, roi,
            cost_per_online_new_patient, marketing_profitability, blended_cpl])
    FROM levels
    UNION ALL
    SELECT tenant_id, 'trends', 'online_nps_by_month', month, online_new_patients FROM roi_months
    UNION ALL SELECT tenant_id, 'trends', 'roi_by_month', month, roi FROM roi_months
    UNION ALL SELECT tenant_id, 'trends', 'spend_by_week', period, media_spend FROM spend_weeks
    UNION ALL SELECT tenant_id, 'trends', 'leads_by_week', period, leads FROM spend_weeks
    UNION ALL
    SELECT tenant_id, 'trends', 'nps_by_market_month|' || market, month, new_patients
    FROM {{market_patient_trend}}
    UNION ALL
    SELECT tenant_id, 'trends', 'nps_by_channel_month|' || channel, month, new_patients
    FROM {{channel_patient_trend}}
)
SELECT * FROM figures SEMI JOIN levels USING (tenant_id)
