WITH RECURSIVE intakes AS (
    SELECT DISTINCT
        intake_id, tenant_id, strftime({{utc: intake_at}}, '%Y-%m') AS month,
        {{typed_key: market}} AS market, coalesce(category, 'total_new_patients') AS node
    FROM patient_intakes LEFT JOIN referral_tree ON category = {{typed_key: referral_category}}
),
above AS (
    SELECT DISTINCT node, node AS category FROM intakes
    UNION
    SELECT node, parent FROM above JOIN referral_tree USING (category) WHERE parent IS NOT NULL
)
FROM intakes JOIN above USING (node) LEFT JOIN referral_tree USING (category)
