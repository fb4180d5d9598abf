SELECT
    tenant_id, period, period_start, month, market, channel, leads, media_spend, agency_fee,
    all_in_cost
FROM {{costed_fact: {{weekly_fact}}; 4.33}}
