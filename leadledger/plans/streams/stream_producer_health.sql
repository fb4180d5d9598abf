WITH entries AS (
    SELECT
        tenant_id, replace(field, '_status', '') AS producer, written_at,
        {{trimmed: coalesce(value, '')}} AS status,
        row_number() OVER (PARTITION BY tenant_id, field ORDER BY written_at, entry_id) AS place
    FROM control_log
    WHERE field IN ('apps_script_status', 'ads_script_status', 'python_status')
),
marked AS (
    SELECT
        *, status LIKE 'error%' OR status LIKE 'skipped%' AS failed,
        max(place) FILTER (status = 'success') OVER (PARTITION BY tenant_id, producer)
            AS success_place
    FROM entries
)
SELECT
    tenant_id, producer,
    arg_max(status, place) AS last_status,
    count(*) FILTER (status = 'success') AS successes,
    {{utc: max(written_at) FILTER (status = 'success')}} AS last_success_at,
    count(*) FILTER (failed) AS failures,
    count(*) FILTER (failed AND place > coalesce(success_place, 0)) AS failures_since_success
FROM marked
GROUP BY tenant_id, producer
