SELECT
    batch_id, tenant_id, fetched_at,
    unnest(entries) AS result, generate_subscripts(entries, 1) AS row_no
FROM (SELECT *, report -> '$.results[*]' AS entries FROM {{parsed_batches}})
