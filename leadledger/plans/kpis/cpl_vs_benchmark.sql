SELECT
    tenant_id, level, market, channel, blended_cpl,
    {{half_even: blended_cpl - 66.02; 2}} AS gap,
    blended_cpl / 66.02 AS ratio,
    CASE sign(blended_cpl - 66.02)
        WHEN 1 THEN 'above' WHEN -1 THEN 'below' WHEN 0 THEN 'equal' ELSE 'undefined'
    END AS verdict
FROM {{kpi_levels}}
