WITH months AS (SELECT *, (month || '-01')::DATE AS first_day FROM {{monthly_roi_trend}})
SELECT *, coalesce(abs(roi_change) <= 0.5, true) AS passed
FROM (
    SELECT
        this.tenant_id, this.month, this.roi, earlier.roi AS prior_roi,
        {{half_even: {{quotient: this.roi - earlier.roi; abs(earlier.roi)}}; 4}} AS roi_change
    FROM months AS this
    LEFT JOIN months AS earlier ON earlier.tenant_id = this.tenant_id
        AND earlier.first_day = this.first_day - INTERVAL 1 MONTH
)
