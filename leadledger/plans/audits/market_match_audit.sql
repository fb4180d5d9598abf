WITH labels AS (
    SELECT tenant_id, 'city' AS kind, city AS value, count(*) AS row_count
    FROM web_traffic
    GROUP BY ALL
    UNION ALL SELECT tenant_id, 'campaign', campaign_name, count(*) FROM ad_spend GROUP BY ALL
),
matches AS (
    SELECT
        tenant_id, kind, value, row_count,
        count(DISTINCT market) AS matching_markets,
        arg_min(market, priority) AS market,
        coalesce(
            arg_min(market, priority) FILTER (regexp_matches(
                lower(value), '(^|[^\pL\p{Nd}])' || regexp_escape(token) || '([^\pL\p{Nd}]|$)'
            )),
            'unclassified'
        ) AS whole_word_market
    FROM labels JOIN {{active_tokens}} USING (tenant_id)
    WHERE contains(lower(value), token)
    GROUP BY tenant_id, kind, value, row_count
)
SELECT * FROM matches WHERE matching_markets > 1 OR market <> whole_word_market
