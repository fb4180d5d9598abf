FROM {{traffic_report_flatten}}
SEMI JOIN {{latest_traffic_pulls}} USING (tenant_id, property, fetched_at)
