WITH all_traffic AS (FROM web_traffic), all_ads AS (FROM ad_spend)
FROM (
    WITH web_traffic AS (FROM all_traffic WHERE {{utc: loaded_at}} < DATE $1 + TIME '12:00'),
    ad_spend AS (FROM all_ads WHERE {{utc: loaded_at}} < DATE $1 + TIME '12:00')
    FROM $2
)
