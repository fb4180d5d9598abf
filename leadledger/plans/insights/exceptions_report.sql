WITH deltas AS {{market_week_deltas}}
SELECT
    tenant_id, period, 'cost_per_patient_high' AS rule, market, '' AS campaign_name,
    cost_per_patient AS observed
FROM deltas
WHERE cost_per_patient > 600
UNION ALL
SELECT tenant_id, period, 'patient_drop', market, '', patients_change
FROM deltas
WHERE patients_change < -0.2
UNION ALL
SELECT tenant_id, period, 'cpc_move', market, series, change
FROM {{click_price_changes: campaign_name}}
WHERE abs(change) > 0.15
