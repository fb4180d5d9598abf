SELECT
    tenant_id, level, market, reporting_month, roi, online_new_patients,
    online_pct_of_self_referrals, self_referrals_pct_of_total, cost_per_online_new_patient
FROM {{kpi_levels}}
LEFT JOIN (SELECT *, month AS reporting_month FROM {{self_referral_share_trend}})
    USING (tenant_id, level, market, reporting_month)
WHERE channel = '(all)'
