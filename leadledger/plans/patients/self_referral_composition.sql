WITH counts AS (
    SELECT tenant_id, month, level, market, category, parent, count(*) AS patients
    FROM {{intake_ancestors_by_level}}
    GROUP BY ALL
)
SELECT
    part.* EXCLUDE (parent),
    whole.patients AS self_referrals,
    part.patients / whole.patients AS share
FROM counts AS part JOIN counts AS whole USING (tenant_id, month, level, market)
WHERE part.parent = 'self_referrals' AND whole.category = 'self_referrals'
