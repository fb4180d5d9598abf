CASE WHEN round($2, 8) > 0 THEN ($1)::DOUBLE / ($2) END
