SELECT tenant_id, fetched_at, bool_or(report IS NULL) AS failed
FROM {{parsed_batches}} SEMI JOIN tenants USING (tenant_id)
WHERE is_latest
GROUP BY ALL
