CASE
    WHEN $1 ILIKE '%brand%'
        AND NOT ($1 ILIKE '%non-brand%' OR $1 ILIKE '%non brand%' OR $1 ILIKE '%nonbrand%')
    THEN 'brand'
    ELSE 'non_brand'
END
