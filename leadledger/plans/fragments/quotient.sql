CASE WHEN $2 > 0 THEN ($1)::DOUBLE / ($2) END
