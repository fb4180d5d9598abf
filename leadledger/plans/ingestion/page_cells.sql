WITH pages AS (
    SELECT
        page_id, tenant_id, property, fetched_at,
        [header ->> 'name' FOR header IN json_extract(report, '$.dimensionHeaders[*]')]
            AS dimension_names,
        [header ->> 'name' FOR header IN json_extract(report, '$.metricHeaders[*]')]
            AS metric_names,
        report -> '$.rows[*]' AS entries
    FROM {{parsed_pages}}
),
entries AS (
    SELECT * EXCLUDE (entry), entry -> 'dimensionValues' AS dims, entry -> 'metricValues' AS metrics
    FROM (
        SELECT
            * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS row_no
        FROM pages
    )
)
SELECT
    page_id, row_no, tenant_id, property, fetched_at,
    {{header_value: dims; dimension_names; 'date'}} AS day,
    {{header_value: dims; dimension_names; 'sessionDefaultChannelGroup'}} AS channel_group,
    {{header_value: dims; dimension_names; 'city'}} AS city,
    {{header_value: dims; dimension_names; 'sessionSource'}} AS source,
    {{header_value: dims; dimension_names; 'sessionMedium'}} AS medium,
    {{header_value: dims; dimension_names; 'eventName'}} AS event_name,
    {{header_value: metrics; metric_names; 'sessions'}} AS sessions,
    {{header_value: metrics; metric_names; 'totalUsers', 'activeUsers'}} AS users,
    {{header_value: metrics; metric_names; 'keyEvents', 'conversions'}} AS conversions,
    {{header_value: metrics; metric_names; 'eventCount'}} AS event_count
FROM entries
