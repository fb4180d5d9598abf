SELECT
    tenant_id, campaign_name, market, campaign_type,
    sum(cost)::DECIMAL(28, 6) AS spend,
    sum(clicks)::BIGINT AS clicks,
    sum(impressions)::BIGINT AS impressions,
    sum(conversions) AS leads,
    {{quotient: sum(cost); sum(clicks)}} AS cpc,
    {{quotient: sum(cost); sum(conversions)}} AS cost_per_lead
FROM {{in_reporting_month: {{classified_ads}} }}
WHERE market <> 'unclassified'
GROUP BY ALL
