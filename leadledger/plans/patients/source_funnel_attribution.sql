WITH patients AS (SELECT lead_id, count(*) AS matched FROM {{matched_intakes}} GROUP BY ALL),
single_leads AS (
    SELECT DISTINCT
        lead_id, tenant_id, strftime({{utc: captured_at}}, '%Y-%m') AS month,
        {{group_channel: channel_group}} AS channel,
        coalesce(nullif({{typed_key: utm_source}}, ''), '(not set)') AS tag,
        coalesce(nullif(campaign_name, ''), '(not set)') AS name, matched
    FROM lead_captures LEFT JOIN patients USING (lead_id)
),
levels AS (
    SELECT
        tenant_id, month,
        CASE grouping(tag, name) WHEN 0 THEN 'campaign' WHEN 1 THEN 'source' ELSE 'channel' END
            AS level,
        channel, coalesce(tag, '(all)') AS source, coalesce(name, '(all)') AS campaign_name,
        count(*) AS leads, count(matched) AS converted_leads,
        coalesce(sum(matched), 0)::BIGINT AS patients
    FROM single_leads
    GROUP BY tenant_id, month, channel, ROLLUP (tag, name)
)
SELECT
    levels.*, converted_leads / leads AS conversion_rate,
    (patients * revenue_per_patient)::DECIMAL(28, 2) AS revenue
FROM levels LEFT JOIN tenants USING (tenant_id)
