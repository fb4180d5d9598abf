WITH web_traffic AS (FROM {{latest_report_rows}} WHERE event_name = 'lead_event')
SELECT
    tenant_id, period, market, channel,
    count(*) AS report_rows, sum(sessions)::BIGINT AS sessions, sum(leads) AS leads
FROM {{classified_traffic}}
WHERE date IS NOT NULL AND market <> 'unclassified'
GROUP BY ALL
