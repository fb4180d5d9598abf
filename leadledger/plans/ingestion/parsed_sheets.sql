SELECT
    file_id, tenant_id, tab, uploaded_at,
    row_number() OVER (
        PARTITION BY tenant_id, tab ORDER BY uploaded_at DESC, file_id DESC
    ) = 1 AS is_latest,
    coalesce(grid[1], []) AS header,
    grid[2:] AS lines
FROM (
    SELECT *, [
        [
            CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN regexp_split_to_array(coalesce(content, ''), '\r\n|\n')
        IF line <> ''
    ] AS grid
    FROM sheet_files
)
