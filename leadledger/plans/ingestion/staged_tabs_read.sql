WITH tabs AS (
    SELECT DISTINCT
        tenant_id, unnest(['traffic_main', 'traffic_secondary', 'ads', 'summary']) AS tab
    FROM sheet_files
    WHERE sheet_files.tab IN ('traffic_main', 'traffic_secondary', 'ads')
),
sheets AS (
    SELECT
        tenant_id, tab, header, lines,
        CASE tab WHEN 'ads' THEN 'cost' WHEN 'summary' THEN 'new_patients_online'
            ELSE 'conversions' END AS measure,
        CASE
            WHEN file_id IS NULL THEN 'missing_tab'
            WHEN len(lines) = 0 THEN 'empty'
            WHEN list_has_all(header, CASE tab
                WHEN 'ads' THEN
                    ['date', 'campaign_name', 'clicks', 'impressions', 'cost', 'conversions']
                WHEN 'summary' THEN ['year', 'month', 'market', 'new_patients_online',
                    'total_leads', 'paid_conversions', 'organic_conversions']
                ELSE ['date', 'channel_group', 'city', 'source', 'medium', 'sessions', 'users',
                    'conversions', 'event_count']
            END) THEN 'ok'
            ELSE 'missing_columns'
        END AS status
    FROM tabs LEFT JOIN (FROM {{parsed_sheets}} WHERE is_latest) USING (tenant_id, tab)
),
lines AS (
    SELECT
        tenant_id, tab,
        {{trimmed: cells[list_position(header, 'date')]}} AS day,
        coalesce({{cell_number: cells[list_position(header, measure)]}}, 0) AS amount
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS cells FROM sheets WHERE status = 'ok')
),
figures AS (
    SELECT
        tenant_id, tab, count(*) AS row_count,
        count(*) FILTER (tab <> 'summary' AND {{iso_day: day}} IS NULL) AS undated_rows,
        sum(amount) AS total
    FROM lines
    GROUP BY ALL
)
SELECT tenant_id, tab, status, row_count, undated_rows, total
FROM sheets LEFT JOIN figures USING (tenant_id, tab)
