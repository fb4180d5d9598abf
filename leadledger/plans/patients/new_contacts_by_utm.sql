WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, email_key) AS leads
    FROM (SELECT DISTINCT * FROM lead_captures WHERE email_key <> '')
    QUALIFY row_number() OVER (PARTITION BY tenant_id, email_key ORDER BY captured_at, lead_id) = 1
)
SELECT
    tenant_id, {{monday: {{utc: captured_at}} }} AS period_start,
    coalesce(nullif({{typed_key: utm_source}}, ''), '(not set)') AS utm_source,
    coalesce(nullif({{typed_key: utm_medium}}, ''), '(not set)') AS utm_medium,
    count(*) AS new_contacts, count(*) FILTER (leads > 1) AS returning_contacts
FROM firsts
GROUP BY ALL
