SELECT span.*, visits.*, ads.*
FROM {{tenant_windows}} AS span,
LATERAL (
    SELECT count(*) AS traffic_rows, coalesce(sum(sessions), 0)::BIGINT AS sessions
    FROM web_traffic
    WHERE tenant_id = span.tenant_id AND date BETWEEN window_start AND window_end
) AS visits,
LATERAL (
    SELECT count(*) AS ad_rows, coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost
    FROM ad_spend
    WHERE tenant_id = span.tenant_id AND date BETWEEN window_start AND window_end
) AS ads
