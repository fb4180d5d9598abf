CASE
    WHEN $1 IN ('Paid Search', 'Cross-network') THEN 'paid_search'
    WHEN $1 = 'Organic Search' THEN 'organic'
    WHEN $1 IN ('Direct', 'Referral') THEN 'direct'
    ELSE 'other'
END
