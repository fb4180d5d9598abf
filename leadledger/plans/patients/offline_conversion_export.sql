SELECT
    tenant_id, click_id, {{utc: intake_at}} AS conversion_time, campaign_name,
    revenue_per_patient AS conversion_value
FROM {{matched_intakes}} JOIN tenants USING (tenant_id)
WHERE channel = 'paid_search'
QUALIFY row_number() OVER (PARTITION BY tenant_id, click_id ORDER BY intake_at, intake_id) = 1
