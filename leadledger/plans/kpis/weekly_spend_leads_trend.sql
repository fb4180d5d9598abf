SELECT
    tenant_id, period,
    {{half_even: spend; 2}} AS media_spend,
    trunc(leads::DECIMAL(28, 8))::BIGINT AS leads
FROM (
    SELECT tenant_id, period, sum(spend) AS spend, sum(leads) AS leads
    FROM {{weekly_fact}}
    GROUP BY ALL
)
