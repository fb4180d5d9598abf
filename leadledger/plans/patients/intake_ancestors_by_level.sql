SELECT
    * EXCLUDE (market),
    unnest(['overview', 'market']) AS level,
    unnest(['(all)', market]) AS market
FROM {{intake_ancestors}}
