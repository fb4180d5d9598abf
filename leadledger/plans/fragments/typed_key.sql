lower({{trimmed: coalesce($1, '')}})
