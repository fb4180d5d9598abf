WITH all_traffic AS (FROM web_traffic),
all_ads AS (FROM ad_spend),
touched AS (
    WITH web_traffic AS (FROM all_traffic WHERE {{utc: loaded_at}} >= TIMESTAMP '2026-06-01 12:00'),
    ad_spend AS (FROM all_ads WHERE {{utc: loaded_at}} >= TIMESTAMP '2026-06-01 12:00')
    SELECT DISTINCT tenant_id, month FROM {{weekly_fact}}
)
SELECT fact.* EXCLUDE (sessions, clicks, attribution_method), touched.month IS NOT NULL AS refreshed
FROM {{patient_attribution}} AS fact LEFT JOIN touched USING (tenant_id, month)
