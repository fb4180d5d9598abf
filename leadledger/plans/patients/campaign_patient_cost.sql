WITH media AS (
    SELECT
        tenant_id, campaign_name, sum(cost) AS cost, sum(clicks) AS clicks,
        sum(conversions) FILTER (isfinite(conversions)) AS conversions
    FROM ad_spend
    GROUP BY ALL
),
won AS (
    SELECT tenant_id, campaign_name, count(*) AS intakes FROM {{patient_lead_match}} GROUP BY ALL
)
SELECT
    tenant_id, campaign_name,
    coalesce(cost, 0)::DECIMAL(28, 6) AS spend,
    coalesce(clicks, 0)::BIGINT AS clicks,
    coalesce(conversions, 0) AS leads,
    coalesce(intakes, 0) AS patients,
    coalesce(cost, 0)::DOUBLE / intakes AS cost_per_patient
FROM media FULL JOIN won USING (tenant_id, campaign_name)
WHERE campaign_name <> ''
