[
    whole::INTEGER
    FOR whole IN [{{cell_number: $1}}]
    IF whole = trunc(whole) AND whole BETWEEN $2 AND $3
][1]
