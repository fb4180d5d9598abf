WITH months AS (
    SELECT tenant_id, month, count(DISTINCT period) AS periods, count(*) AS fact_rows
    FROM {{weekly_fact}}
    GROUP BY ALL
),
picks AS (
    SELECT tenant_id, coalesce(max(month) FILTER (periods >= 4), max(month)) AS month
    FROM months
    GROUP BY tenant_id
)
SELECT tenant_id, month AS reporting_month, periods, periods >= 4 AS complete, fact_rows
FROM months JOIN picks USING (tenant_id, month)
