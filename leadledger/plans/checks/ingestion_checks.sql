WITH properties AS (
    SELECT tenant_id, 'main' AS property FROM tenants
    UNION ALL
    SELECT tenant_id, 'secondary' FROM tenants
    WHERE secondary_market IS NOT NULL
        OR tenant_id IN (SELECT tenant_id FROM web_traffic WHERE property = 'secondary')
),
sources AS (
    SELECT
        tenant_id, property AS source,
        ['row_count_min', 'date_continuity', CASE property WHEN 'main' THEN 'no_null_dates' END]
            AS names,
        [
            count(visit.tenant_id),
            coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0),
            count(visit.tenant_id) - count(date)
        ] AS counts
    FROM properties LEFT JOIN web_traffic AS visit USING (tenant_id, property)
    GROUP BY tenant_id, property
    UNION ALL
    SELECT
        tenant_id, 'ads', ['cost_non_negative', 'conversions_non_negative', 'market_extractable'],
        [
            count(*) FILTER (cost < 0),
            count(*) FILTER (conversions < 0),
            count(*) FILTER (market <> 'unclassified')
        ]
    FROM tenants LEFT JOIN {{classified_ads}} USING (tenant_id)
    GROUP BY tenant_id
    UNION ALL
    SELECT
        tenant_id, 'summary', ['new_patients_non_negative', 'market_in_allowlist'],
        [count(*) FILTER (new_patients_online < 0), count(DISTINCT market) FILTER (known IS NULL)]
    FROM tenants
    LEFT JOIN {{clean_outcomes}} USING (tenant_id)
    LEFT JOIN (SELECT DISTINCT tenant_id, market, true AS known FROM markets)
        USING (tenant_id, market)
    GROUP BY tenant_id
),
checks AS (
    SELECT
        tenant_id, source, generate_subscripts(names, 1)::INTEGER AS check_no,
        unnest(names) AS check_name, unnest(counts) AS observed
    FROM sources
)
SELECT
    tenant_id, source, check_no, check_name,
    CASE
        WHEN check_name IN ('date_continuity', 'market_extractable', 'market_in_allowlist')
        THEN 'warning'
        ELSE 'error'
    END AS severity,
    observed,
    CASE check_name
        WHEN 'row_count_min' THEN observed >= CASE source WHEN 'main' THEN 100 ELSE 20 END
        WHEN 'market_extractable' THEN observed >= 1
        ELSE observed = 0
    END AS passed
FROM checks
WHERE check_name IS NOT NULL
