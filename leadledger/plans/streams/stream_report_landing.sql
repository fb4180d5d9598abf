SELECT
    tenant_id, property, fetched_at, pages, failed_pages,
    count(row_no) AS report_rows,
    coalesce(sum(sessions), 0)::BIGINT AS sessions,
    coalesce(sum(conversions), 0) AS conversions,
    NOT failed AS usable
FROM {{latest_traffic_pulls}}
JOIN {{report_data_loss}} USING (tenant_id, property, fetched_at)
LEFT JOIN {{traffic_report_flatten}} USING (tenant_id, property, fetched_at)
GROUP BY ALL
