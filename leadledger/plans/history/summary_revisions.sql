WITH figures AS (
    SELECT
        file_id AS source_id, printf('%d-%02d', year, lines.month) AS month, market,
        new_patients_online AS patients, total_leads AS leads
    FROM {{summary_sheet_lines}} AS lines
    WHERE year BETWEEN 1000 AND 9999 AND lines.month BETWEEN 1 AND 12
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, year, lines.month, market)
),
uploads AS (
    SELECT
        file_id, tenant_id,
        lag(file_id) OVER (PARTITION BY tenant_id ORDER BY uploaded_at, file_id) AS earlier_id
    FROM {{summary_sheets}}
    QUALIFY earlier_id IS NOT NULL
)
SELECT
    file_id, tenant_id, month, market,
    CASE WHEN earlier.source_id IS NULL THEN 'added' WHEN later.source_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    earlier.patients AS old_patients, later.patients AS new_patients,
    earlier.leads AS old_leads, later.leads AS new_leads
FROM (FROM uploads JOIN figures ON source_id = earlier_id) AS earlier
FULL JOIN (FROM uploads JOIN figures ON source_id = file_id) AS later
    USING (file_id, tenant_id, month, market)
WHERE change_kind <> 'changed'
    OR earlier.patients IS DISTINCT FROM later.patients
    OR earlier.leads IS DISTINCT FROM later.leads
