SELECT
    tenant_id, market, count(*) AS weeks,
    regr_slope(ln(leads), ln(spend::DOUBLE)) AS elasticity,
    regr_intercept(ln(leads), ln(spend::DOUBLE)) AS intercept,
    avg(spend::DOUBLE) AS mean_spend,
    exp(intercept) * pow(mean_spend, elasticity) AS expected_leads
FROM {{weekly_fact}}
WHERE channel = 'paid_search' AND spend > 0 AND leads > 0
GROUP BY tenant_id, market
HAVING count(*) >= 8 AND count(DISTINCT spend) >= 2
