WITH tabs AS {{staged_tabs_read}},
tab_lines AS (
    SELECT tenant_id, tab, header, unnest(lines) AS cells
    FROM {{parsed_sheets}} JOIN tabs USING (tenant_id, tab)
    WHERE is_latest AND status = 'ok'
),
tab_days AS MATERIALIZED (
    SELECT
        tenant_id, tab, replace(tab, 'traffic_', '') AS property,
        {{iso_day: {{trimmed: cells[list_position(header, 'date')]}}}} AS date,
        cells[list_position(header, 'channel_group')] AS channel_group,
        cells[list_position(header, 'city')] AS city,
        cells[list_position(header, 'campaign_name')] AS campaign_name,
        {{cell_integer: cells[list_position(header, 'sessions')]}} AS sessions,
        {{cell_integer: cells[list_position(header, 'clicks')]}} AS clicks,
        {{cell_integer: cells[list_position(header, 'impressions')]}} AS impressions,
        coalesce({{cell_number: cells[list_position(header, 'cost')]}}, 0)::DECIMAL(21, 6) AS cost,
        coalesce({{cell_number: cells[list_position(header, 'conversions')]}}, 0) AS conversions
    FROM tab_lines
),
web_traffic AS (FROM tab_days WHERE tab LIKE 'traffic%'),
ad_spend AS (FROM tab_days WHERE tab = 'ads'),
monthly_outcomes AS (
    SELECT line_no AS row_id, tenant_id, COLUMNS(* EXCLUDE (line_no, tenant_id))::VARCHAR
    FROM {{summary_file_load}}
),
verdicts AS (
    SELECT tenant_id, coalesce(list(tab ORDER BY tab) FILTER (
        status = 'missing_columns'
        OR status = 'missing_tab' AND (tab <> 'traffic_secondary' OR secondary_market IS NOT NULL)
    ), []) AS bad_tabs
    FROM tabs JOIN tenants USING (tenant_id)
    GROUP BY tenant_id
),
stale AS (
    SELECT tenant_id FROM {{source_freshness}} WHERE producer = 'apps_script' AND verdict <> 'fresh'
),
unreadable AS (SELECT tenant_id FROM verdicts WHERE len(bad_tabs) > 0)
SELECT tenant_id, outcome, bad_tabs, outcomes.* EXCLUDE (tenant_id, outcome)
FROM {{sourced_outcomes: stale; unreadable}} AS outcomes JOIN verdicts USING (tenant_id)
