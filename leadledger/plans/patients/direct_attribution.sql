WITH direct AS (
    SELECT
        tenant_id, month, market, channel, 'direct_from_key_events' AS attribution_method,
        count(*)::DOUBLE AS patients
    FROM {{patient_lead_match}}
    WHERE lead_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM direct
UNION ALL
SELECT tenant_id, month, market, channel, attribution_method, sum(attributed_patients)
FROM {{patient_attribution}} ANTI JOIN direct USING (tenant_id, month, market)
GROUP BY ALL
