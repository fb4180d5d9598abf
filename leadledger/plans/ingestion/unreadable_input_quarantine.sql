WITH numbers (source, record_id, row_no, field, tenant_id, cell) AS (
    SELECT
        'traffic_pages', page_id, row_no,
        unnest(['sessions', 'users', 'conversions', 'event_count']),
        tenant_id, unnest([sessions, users, conversions, event_count])
    FROM {{page_cells}}
    UNION ALL
    SELECT
        'campaign_batches', batch_id, row_no,
        unnest(['clicks', 'impressions', 'cost', 'conversions']),
        tenant_id,
        unnest([
            result ->> ('$.metrics.' || name)
            FOR name IN ['clicks', 'impressions', 'costMicros', 'conversions']
        ])
    FROM {{batch_results}}
    UNION ALL
    SELECT
        'monthly_outcomes', row_id, 0,
        unnest(['new_patients_online', 'total_leads', 'paid_conversions', 'organic_conversions']),
        tenant_id, unnest([new_patients_online, total_leads, paid_conversions, organic_conversions])
    FROM monthly_outcomes
)
SELECT source, record_id, row_no, field, tenant_id, 'bad_number' AS reason, cell AS raw_value
FROM numbers WHERE cell IS NOT NULL AND {{cell_number: cell}} IS NULL
UNION ALL
SELECT 'traffic_pages', page_id, row_no, 'date', tenant_id, 'bad_date', day
FROM {{page_cells}} WHERE {{iso_day: day[1:4] || '-' || day[5:6] || '-' || day[7:]}} IS NULL
UNION ALL
SELECT 'campaign_batches', batch_id, row_no, 'date', tenant_id, 'bad_date', day
FROM (SELECT *, result ->> '$.segments.date' AS day FROM {{batch_results}})
WHERE {{iso_day: day}} IS NULL
UNION ALL
SELECT DISTINCT 'traffic_pages', page_id, 0, 'body', tenant_id, 'failed_response', body
FROM traffic_pages WHERE http_status IS DISTINCT FROM 200 OR {{json_document: body}} IS NULL
UNION ALL
SELECT DISTINCT 'campaign_batches', batch_id, 0, 'body', tenant_id, 'failed_response', body
FROM campaign_batches WHERE {{json_document: body}} IS NULL
UNION ALL
SELECT 'monthly_outcomes', row_id, 0, 'year', tenant_id, 'bad_period', year
FROM monthly_outcomes WHERE {{cell_whole: year; 1000; 9999}} IS NULL
UNION ALL
SELECT 'monthly_outcomes', row_id, 0, 'month', tenant_id, 'bad_period', month
FROM monthly_outcomes WHERE {{cell_whole: month; 1; 12}} IS NULL
