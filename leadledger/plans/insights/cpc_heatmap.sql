SELECT
    tenant_id, market, period,
    max(cpc) FILTER (series = 'brand') AS brand_cpc,
    max(change) FILTER (series = 'brand') AS brand_change,
    max(movement) FILTER (series = 'brand') AS brand_move,
    max(cpc) FILTER (series = 'non_brand') AS non_brand_cpc,
    max(change) FILTER (series = 'non_brand') AS non_brand_change,
    max(movement) FILTER (series = 'non_brand') AS non_brand_move
FROM (
    SELECT *, ['down', 'flat', 'up'][sign(change) + 2] AS movement
    FROM {{click_price_changes: campaign_type}}
)
GROUP BY ALL
