WITH counts AS (
    SELECT
        tenant_id, month, level, market,
        count(DISTINCT intake_id) AS total_patients,
        count(*) FILTER (category = 'self_referrals') AS self_referrals,
        count(*) FILTER (category = 'online') AS online_patients,
        count(DISTINCT intake_id) FILTER (parent = 'self_referrals') AS with_source
    FROM {{intake_ancestors_by_level}}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (with_source),
    {{quotient: online_patients; self_referrals}} AS online_pct_of_self_referrals,
    {{quotient: self_referrals; total_patients}} AS self_referrals_pct_of_total,
    {{quotient: with_source; self_referrals}} AS share_sum,
    abs(self_referrals - with_source) * 100 <= self_referrals AS passed
FROM counts
