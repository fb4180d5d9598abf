WITH days AS (
    SELECT tenant_id, 'traffic_' || property AS source, date FROM web_traffic
    UNION SELECT tenant_id, 'ads', date FROM ad_spend
)
SELECT
    this.tenant_id, this.source, this.date + 1 AS gap_start, min(later.date) - 1 AS gap_end,
    (min(later.date) - this.date - 1)::INTEGER AS missing_days
FROM days AS this
JOIN days AS later
    ON later.tenant_id = this.tenant_id AND later.source = this.source AND later.date > this.date
GROUP BY this.tenant_id, this.source, this.date
HAVING missing_days > 0
