WITH stale AS (
    SELECT tenant_id FROM {{source_freshness}} WHERE producer = 'apps_script' AND verdict <> 'fresh'
)
SELECT * FROM {{gated_outcomes: stale; 'stale'}}
