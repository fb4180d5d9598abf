WITH findings (tenant_id, diagnostic, subject, observed) AS (
    SELECT tenant_id, 'unclassified_rate', source, rate FROM {{unclassified_rate}} WHERE flagged
    UNION ALL
    SELECT
        tenant_id, anomaly, concat_ws('|', period, market, channel),
        CASE anomaly WHEN 'spend_without_leads' THEN spend::DOUBLE ELSE sessions END
    FROM {{fact_anomalies}}
    UNION ALL
    SELECT tenant_id, 'data_loss', property, flagged_pages FROM {{report_data_loss}}
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY tenant_id, property) AND data_loss
    UNION ALL
    SELECT tenant_id, 'roi_swing', month, roi_change FROM {{roi_swing_check}} WHERE NOT passed
    UNION ALL
    SELECT tenant_id, 'self_referral_shares', concat_ws('|', month, level, market), share_sum
    FROM {{self_referral_share_trend}} WHERE NOT passed
)
SELECT DATE '2026-06-08' AS run_date, * FROM findings SEMI JOIN tenants USING (tenant_id)
