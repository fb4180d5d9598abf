[
    try_cast(numeral AS DOUBLE)
    FOR numeral IN [{{trimmed: $1}}]
    IF regexp_full_match(numeral, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND abs(try_cast(numeral AS DOUBLE)) < 1e15
][1]
