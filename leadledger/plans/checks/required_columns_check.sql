SELECT *, len(missing_columns) = 0 AS passed
FROM (
    SELECT file_id, tenant_id, tab, list_sort([
        name
        FOR name IN CASE
            WHEN tab LIKE 'traffic%' THEN
                ['date', 'channel_group', 'city', 'sessions', 'conversions']
            WHEN tab = 'ads' THEN
                ['date', 'campaign_name', 'clicks', 'impressions', 'cost', 'conversions']
            WHEN tab = 'summary' THEN ['year', 'month', 'market', 'new_patients_online',
                'total_leads', 'paid_conversions', 'organic_conversions']
            ELSE []
        END
        IF NOT list_contains(header, name)
    ]) AS missing_columns
    FROM {{parsed_sheets}}
)
