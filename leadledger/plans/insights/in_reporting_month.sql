SELECT monthly.*
FROM $1 AS monthly
JOIN {{reporting_month}} AS picked
    ON picked.tenant_id = monthly.tenant_id AND picked.reporting_month = monthly.month
