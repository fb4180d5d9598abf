WITH sums AS (
    SELECT
        tenant_id, market, channel,
        unnest(['spend', 'clicks', 'sessions', 'leads', 'patients']) AS step,
        unnest([1, 2, 3, 4, 5]) AS depth,
        unnest([sum(media_spend), sum(clicks), sum(sessions), sum(leads), sum(attributed_patients)])
            AS total
    FROM {{in_reporting_month: {{patient_attribution}} }}
    GROUP BY tenant_id, market, channel
),
steps AS (
    SELECT *, {{half_even: total; 6}} AS amount FROM sums WHERE channel = 'paid_search' OR depth > 2
)
SELECT
    tenant_id, market, channel, (row_number() OVER funnel)::INTEGER AS step_no, step, amount,
    {{quotient: amount; lag(amount) OVER funnel}} AS rate
FROM steps
WINDOW funnel AS (PARTITION BY tenant_id, market, channel ORDER BY depth)
