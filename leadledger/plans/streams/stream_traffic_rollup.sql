WITH timely AS (FROM web_traffic WHERE {{utc: loaded_at}}::DATE - date <= 100)
SELECT
    tenant_id, period, period_start, market, channel,
    count(*) AS row_count, sum(sessions)::BIGINT AS sessions, sum(leads) AS leads
FROM (WITH web_traffic AS (FROM timely) FROM {{classified_traffic}})
WHERE market <> 'unclassified'
GROUP BY ALL
