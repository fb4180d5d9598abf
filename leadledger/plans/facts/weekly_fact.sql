SELECT
    tenant_id,
    strftime(date, '%G-W%V') AS period,
    {{monday: date}} AS period_start,
    strftime({{monday: date}}, '%Y-%m') AS month,
    market, channel,
    sum(sessions)::BIGINT AS sessions,
    sum(leads) AS leads,
    sum(spend)::DECIMAL(28, 6) AS spend,
    sum(clicks)::BIGINT AS clicks,
    sum(impressions)::BIGINT AS impressions
FROM {{daily_fact}}
GROUP BY ALL
