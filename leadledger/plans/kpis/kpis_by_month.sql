WITH sheet AS {{clean_outcomes}},
sums AS (
    SELECT
        tenant_id, month,
        ['market_channel', 'market', 'channel', 'overview'][grouping(market, channel) + 1] AS level,
        coalesce(market, '(all)') AS market,
        coalesce(channel, '(all)') AS channel,
        count(DISTINCT period) AS periods,
        sum(all_in_cost) AS cost,
        sum(media_spend) AS media,
        sum(attributed_patients) AS fact_patients,
        sum(leads) AS fact_leads
    FROM $1 AS fact
    GROUP BY tenant_id, month, CUBE (fact.market, fact.channel)
),
inputs AS (
    SELECT
        sums.*, revenue_per_patient::DOUBLE AS revenue,
        coalesce(sum(new_patients_online), any_value(fact_patients)) AS patients,
        coalesce(sum(total_leads), any_value(fact_leads)) AS leads
    FROM sums
    JOIN tenants USING (tenant_id)
    LEFT JOIN sheet ON sheet.tenant_id = sums.tenant_id AND sheet.month = sums.month
        AND (level = 'overview' OR level = 'market' AND sheet.market = sums.market)
    GROUP BY ALL
)
SELECT
    tenant_id, month, level, market, channel,
    max(periods) OVER (PARTITION BY tenant_id, month) >= 4 AS complete,
    {{half_even: patients; 1}} AS online_new_patients,
    {{half_even: leads; 0}}::BIGINT AS total_leads,
    {{half_even: cost; 2}} AS all_in_cost,
    {{half_even: media; 2}} AS media_spend,
    {{half_even: {{settled_quotient: patients * revenue - cost; cost}}; 4}} AS roi,
    {{half_even: {{settled_quotient: cost; patients}}; 2}} AS cost_per_online_new_patient,
    {{half_even: patients * revenue - cost; 2}} AS marketing_profitability,
    {{half_even: {{settled_quotient: media; leads}}; 2}} AS blended_cpl
FROM inputs
