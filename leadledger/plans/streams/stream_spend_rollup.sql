WITH timely AS (FROM ad_spend WHERE {{utc: loaded_at}}::DATE - date <= 100)
SELECT
    tenant_id, strftime(date, '%Y-%m') AS month, market, campaign_type,
    sum(cost)::DECIMAL(28, 6) AS spend, sum(clicks)::BIGINT AS clicks,
    sum(impressions)::BIGINT AS impressions, max(date) AS last_date
FROM (WITH ad_spend AS (FROM timely) FROM {{classified_ads}})
WHERE market <> 'unclassified'
GROUP BY ALL
