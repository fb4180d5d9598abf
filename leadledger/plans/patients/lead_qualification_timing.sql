WITH waits AS (
    SELECT DISTINCT
        lead_id, tenant_id, strftime({{utc: captured_at}}, '%Y-%m') AS month,
        {{group_channel: channel_group}} AS channel,
        CASE WHEN qualified_at >= captured_at THEN {{hours: captured_at; qualified_at}} END AS wait
    FROM lead_captures
)
SELECT
    tenant_id, month, channel, count(*) AS leads, count(wait) AS qualified,
    quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM waits
GROUP BY ALL
