SELECT visit.* EXCLUDE (loaded_at), 'history' AS origin
FROM web_traffic AS visit
WHERE NOT EXISTS (
    FROM {{latest_traffic_pulls}} AS pull
    WHERE pull.tenant_id = visit.tenant_id AND pull.property = visit.property AND NOT failed
        AND visit.date BETWEEN fetched_at::DATE - 100 AND fetched_at::DATE
)
UNION ALL
SELECT *, 'extract' FROM {{traffic_staging_load}} WHERE date IS NOT NULL
