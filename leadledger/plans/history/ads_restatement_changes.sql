WITH replaced AS (
    FROM ad_spend JOIN {{latest_ad_pulls}} USING (tenant_id)
    WHERE NOT failed AND date BETWEEN fetched_at::DATE - 100 AND fetched_at::DATE
)
SELECT
    tenant_id, date, campaign_name,
    CASE WHEN earlier.clicks IS NULL THEN 'added' WHEN later.clicks IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    earlier.clicks AS old_clicks, later.clicks AS new_clicks,
    earlier.cost AS old_cost, later.cost AS new_cost,
    earlier.conversions AS old_conversions, later.conversions AS new_conversions
FROM {{campaign_day_sums: replaced}} AS earlier
FULL JOIN {{campaign_day_sums: {{ads_staging_load}} }} AS later
    USING (tenant_id, date, campaign_name)
WHERE earlier.clicks IS DISTINCT FROM later.clicks
    OR earlier.cost <> later.cost
    OR abs(earlier.conversions - later.conversions) > 0.000001
