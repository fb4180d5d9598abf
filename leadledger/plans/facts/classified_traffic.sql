SELECT
    visit.tenant_id, property, date, city, channel_group,
    CASE
        WHEN property = 'secondary' AND secondary_market IS NOT NULL THEN secondary_market
        ELSE {{token_market: visit.tenant_id; city}}
    END AS market,
    {{group_channel: channel_group}} AS channel,
    strftime(date, '%G-W%V') AS period,
    {{monday: date}} AS period_start,
    strftime({{monday: date}}, '%Y-%m') AS month,
    coalesce(sessions, 0) AS sessions,
    CASE WHEN isfinite(conversions) THEN conversions ELSE 0 END AS leads
FROM web_traffic AS visit LEFT JOIN tenants USING (tenant_id)
