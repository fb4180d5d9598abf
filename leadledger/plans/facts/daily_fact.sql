WITH visits AS (
    SELECT tenant_id, date, market, channel, sum(sessions) AS sessions, sum(leads) AS leads
    FROM {{classified_traffic}}
    WHERE date IS NOT NULL AND market <> 'unclassified'
    GROUP BY ALL
),
spending AS (
    SELECT
        tenant_id, date, market, 'paid_search' AS channel,
        sum(cost) AS spend, sum(clicks) AS clicks, sum(impressions) AS impressions
    FROM {{classified_ads}}
    WHERE date IS NOT NULL AND market <> 'unclassified'
    GROUP BY ALL
)
SELECT
    tenant_id, date, market, channel,
    coalesce(sessions, 0)::BIGINT AS sessions,
    coalesce(leads, 0) AS leads,
    coalesce(spend, 0)::DECIMAL(28, 6) AS spend,
    coalesce(clicks, 0)::BIGINT AS clicks,
    coalesce(impressions, 0)::BIGINT AS impressions
FROM visits FULL JOIN spending USING (tenant_id, date, market, channel)
