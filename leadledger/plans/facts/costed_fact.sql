SELECT *, media_spend + agency_fee AS all_in_cost
FROM (
    SELECT *, pool * CASE
        WHEN sum(weight) OVER sharers > 0 THEN weight / sum(weight) OVER sharers
        ELSE 1 / count(*) OVER sharers
    END AS agency_fee
    FROM (
        SELECT
            fact.*, spend::DOUBLE AS media_spend,
            greatest(monthly_fee::DOUBLE, 0) / $2
                * CASE channel WHEN 'paid_search' THEN 0.6 WHEN 'organic' THEN 0.4 ELSE 0 END
                AS pool,
            greatest(CASE channel WHEN 'paid_search' THEN spend::DOUBLE ELSE leads END, 0) AS weight
        FROM $1 AS fact JOIN tenants USING (tenant_id)
    )
    WINDOW sharers AS (PARTITION BY tenant_id, period, channel)
)
