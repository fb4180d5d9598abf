SELECT *, flagged_pages > 0 AS data_loss
FROM (
    SELECT
        tenant_id, property, fetched_at,
        count(*) AS pages,
        count(*) FILTER (report IS NULL) AS failed_pages,
        count(*) FILTER ((report -> '$.metadata.dataLossFromOtherRow') = 'true') AS flagged_pages,
        coalesce(sum(json_array_length(report, '$.rows')), 0)::BIGINT AS report_rows
    FROM {{parsed_pages}}
    GROUP BY ALL
)
