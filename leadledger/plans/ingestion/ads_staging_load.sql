SELECT tenant_id, date, campaign_name, clicks, impressions, cost, conversions
FROM {{campaign_report_flatten}}
JOIN {{latest_ad_pulls}} USING (tenant_id, fetched_at)
JOIN tenants USING (tenant_id)
WHERE NOT failed
    AND date BETWEEN fetched_at::DATE - 100 AND fetched_at::DATE
    AND status <> 'REMOVED'
    AND regexp_matches(account, coalesce(account_filter, ''))
