WITH prices AS (
    SELECT
        tenant_id, market, $1 AS series, period, period_start,
        {{quotient: sum(cost); sum(clicks)}} AS cpc
    FROM {{classified_ads}}
    WHERE date IS NOT NULL AND market <> 'unclassified'
    GROUP BY ALL
)
SELECT this.*, {{weekly_change: this.cpc; earlier.cpc}} AS change
FROM prices AS this
LEFT JOIN prices AS earlier ON earlier.tenant_id = this.tenant_id AND earlier.market = this.market
    AND earlier.series = this.series AND earlier.period_start = this.period_start - 7
