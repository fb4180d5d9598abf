WITH monthly_fact AS (
    SELECT
        tenant_id, strftime(date, '%Y-%m') AS period, date_trunc('month', date) AS period_start,
        strftime(date, '%Y-%m') AS month, market, channel,
        sum(sessions) AS sessions, sum(leads) AS leads, sum(spend) AS spend, sum(clicks) AS clicks
    FROM {{daily_fact}} JOIN {{tenant_windows}} USING (tenant_id)
    WHERE window_kind = 'monthly' AND date BETWEEN window_start AND window_end
    GROUP BY ALL
),
latest AS (
    FROM {{kpis_by_month: {{attributed_fact: {{costed_fact: monthly_fact; 1}} }} }}
    QUALIFY month = max(month) OVER (PARTITION BY tenant_id)
),
halted AS (
    SELECT tenant_id FROM {{ingestion_checks}} WHERE severity = 'error' AND NOT passed
    UNION
    SELECT tenant_id FROM latest
    WHERE level = 'overview'
        AND (cost_per_online_new_patient <= 0 OR online_new_patients > total_leads)
)
SELECT
    tenant_id, level, market, channel, month AS reporting_month,
    * EXCLUDE (tenant_id, month, level, market, channel, complete)
FROM latest ANTI JOIN halted USING (tenant_id)
