CASE WHEN regexp_full_match($1, '\d\d\d\d-\d\d-\d\d') AND $1 >= '0001' THEN try_cast($1 AS DATE) END
