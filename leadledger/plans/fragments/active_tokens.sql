SELECT tenant_id, market, priority, lower(token) AS token
FROM (SELECT *, unnest(tokens) AS token FROM markets)
WHERE status IS DISTINCT FROM 'tbd' AND token <> ''
