WITH unmatched AS (
    SELECT
        tenant_id, 'city' AS kind, coalesce(city, '') AS value,
        count(*) AS row_count, sum(leads) AS lost
    FROM {{classified_traffic}}
    WHERE market = 'unclassified'
    GROUP BY ALL
    UNION ALL
    SELECT tenant_id, 'campaign', coalesce(campaign_name, ''), count(*), sum(cost)::DOUBLE
    FROM {{classified_ads}}
    WHERE market = 'unclassified'
    GROUP BY ALL
)
SELECT
    tenant_id, kind,
    (row_number() OVER (PARTITION BY tenant_id, kind ORDER BY row_count DESC, value))::INTEGER
        AS place,
    value, row_count, lost
FROM unmatched
QUALIFY place <= 10
