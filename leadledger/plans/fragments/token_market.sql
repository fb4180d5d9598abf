SELECT coalesce(arg_min(rule.market, rule.priority), 'unclassified')
FROM {{active_tokens}} AS rule
WHERE rule.tenant_id = $1 AND contains(lower($2), rule.token)
