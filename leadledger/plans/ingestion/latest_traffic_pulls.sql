SELECT tenant_id, property, fetched_at, bool_or(report IS NULL) AS failed
FROM {{parsed_pages}}
WHERE is_latest
GROUP BY ALL
