SELECT
    tenant_id, date, campaign_name,
    {{token_market: ad.tenant_id; campaign_name}} AS market,
    coalesce(campaign_name ILIKE '%brand%', false) AS is_branded,
    {{name_type: campaign_name}} AS campaign_type,
    strftime(date, '%G-W%V') AS period,
    {{monday: date}} AS period_start,
    strftime({{monday: date}}, '%Y-%m') AS month,
    coalesce(clicks, 0) AS clicks,
    coalesce(impressions, 0) AS impressions,
    coalesce(cost, 0) AS cost,
    CASE WHEN isfinite(conversions) THEN conversions ELSE 0 END AS conversions
FROM ad_spend AS ad
