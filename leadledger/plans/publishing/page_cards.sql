SELECT
    page.tenant_id, page.market, channel, path, state, report.status AS quality, roi,
    online_new_patients, cost_per_online_new_patient, online_pct_of_self_referrals,
    self_referrals_pct_of_total
FROM {{dashboard_page_grid}} AS page
JOIN {{quality_report}} AS report USING (tenant_id)
LEFT JOIN {{in_reporting_month: {{self_referral_share_trend}}}} AS shares
    ON shares.tenant_id = page.tenant_id AND shares.market = page.market
    AND (level = 'overview') = (page.market = '(all)') AND channel = '(all)' AND state = 'data'
