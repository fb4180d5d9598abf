SELECT
    page_id, row_no::INTEGER AS row_no, tenant_id, property, fetched_at,
    {{iso_day: day[1:4] || '-' || day[5:6] || '-' || day[7:]}} AS date,
    coalesce(channel_group, '') AS channel_group,
    coalesce(city, '') AS city,
    coalesce(source, '') AS source,
    coalesce(medium, '') AS medium,
    coalesce(event_name, '') AS event_name,
    {{cell_integer: sessions}} AS sessions,
    {{cell_integer: users}} AS users,
    coalesce({{cell_number: conversions}}, 0) AS conversions,
    {{cell_integer: event_count}} AS event_count
FROM {{page_cells}}
