WITH producers AS (
    SELECT
        tenant_id,
        unnest(['apps_script', 'ads_script', 'python']) AS producer,
        unnest([apps_script_status, ads_script_status, python_status]) AS status,
        unnest([last_apps_script_run_at, last_ads_script_run_at, last_python_run_at]) AS written
    FROM {{control_state}}
),
parts AS (
    SELECT *, regexp_extract(
        {{trimmed: written}},
        '^(\d\d\d\d-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM producers
),
runs AS (
    SELECT
        tenant_id, producer, {{trimmed: coalesce(status, '')}} AS status,
        try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(part.sign || part.hours AS INTEGER) * 60
                + try_cast(part.sign || part.minutes AS INTEGER),
            0
        )) AS run_at
    FROM parts
)
SELECT *, CASE
    WHEN status <> 'success' THEN 'bad_status'
    WHEN run_at IS NULL THEN 'bad_time'
    WHEN age_hours > 36 THEN 'too_old'
    ELSE 'fresh'
END AS verdict
FROM (SELECT *, {{hours: run_at; TIMESTAMP '2026-06-08 12:00'}} AS age_hours FROM runs)
