WITH outcomes AS {{clean_outcomes}},
counts AS (
    SELECT tenant_id, month, market, arg_max(new_patients_online, row_id) AS patients
    FROM outcomes
    GROUP BY ALL
),
online AS (SELECT *, CASE WHEN channel = 'other' THEN 0 ELSE leads END AS online_leads FROM $1),
totals AS (
    SELECT
        *,
        sum(online_leads) OVER (PARTITION BY tenant_id, period, market) AS period_leads,
        sum(online_leads) OVER (PARTITION BY tenant_id, month, market) AS month_leads
    FROM online
)
SELECT
    tenant_id, period, period_start, month, market, channel, sessions, clicks, leads, media_spend,
    agency_fee, all_in_cost,
    coalesce({{quotient: online_leads; period_leads}}, 0) AS online_lead_share,
    coalesce({{quotient: patients * online_leads; month_leads}}, 0) AS attributed_patients,
    CASE
        WHEN tenant_id IN (SELECT tenant_id FROM outcomes) THEN 'proportional_from_online_leads'
        ELSE 'unavailable'
    END AS attribution_method
FROM totals LEFT JOIN counts USING (tenant_id, month, market)
