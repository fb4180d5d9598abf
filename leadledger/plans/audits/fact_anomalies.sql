WITH idle AS (FROM {{weekly_fact}} WHERE round(leads, 8) = 0)
SELECT tenant_id, period, market, channel, 'spend_without_leads' AS anomaly, sessions, spend
FROM idle
WHERE channel = 'paid_search' AND spend > 0
UNION ALL
SELECT tenant_id, period, market, channel, 'traffic_without_leads', sessions, spend
FROM idle
WHERE sessions > 50
