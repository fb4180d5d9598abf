[
    round(
        settled - CASE
            WHEN abs(settled) * (10 ** $2)::INTEGER % 2 = 0.5 THEN sign(settled) * 0.00000001
            ELSE 0
        END,
        $2
    )::DOUBLE
    FOR settled IN [($1)::DECIMAL(28, 8)]
][1]
