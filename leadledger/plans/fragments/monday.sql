date_trunc('week', $1)::DATE
