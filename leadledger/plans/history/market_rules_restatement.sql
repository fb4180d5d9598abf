WITH old_markets AS (FROM markets),
labelled AS (
    SELECT tenant_id, month, market, city AS label, sessions, leads, 0 AS cost
    FROM {{classified_traffic}} LEFT JOIN tenants USING (tenant_id)
    WHERE property <> 'secondary' OR secondary_market IS NULL
    UNION ALL
    SELECT tenant_id, month, market, campaign_name, 0, 0, cost FROM {{classified_ads}}
),
restated AS (
    WITH markets AS (SELECT * REPLACE ('live' AS status) FROM old_markets)
    SELECT *, {{token_market: labelled.tenant_id; label}} AS new_market FROM labelled
)
SELECT
    tenant_id, month, market AS old_market, new_market, count(*) AS moved_rows,
    sum(sessions)::BIGINT AS sessions, sum(leads) AS leads, sum(cost)::DECIMAL(28, 6) AS spend
FROM restated
WHERE month IS NOT NULL AND market <> new_market
GROUP BY ALL
