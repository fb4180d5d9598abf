"""Jobs that keep stored history correct as late rows, corrections and new months arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, isnotnull, lit, sequence

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.dates import (
    as_utc,
    month_label,
    period_labels,
    utc_day,
    week_start,
)
from leadledger.functions.numbers import money_sum, settled, sum_columns
from leadledger.ledger import Ledger
from leadledger.operators.changes import diff_campaign_days, split_by_lookback
from leadledger.operators.classify import has_date_and_market, match_market
from leadledger.operators.digests import (
    TENANT_MONTH_KEY,
    find_changed_keys,
    digest_by,
    combine_digests,
)
from leadledger.operators.fact import (
    CELL_KEY,
    GRAIN,
    MEASURES,
    build_fact,
    sum_by_label_and_period,
    measure_sums,
    sum_by_cell,
)
from leadledger.operators.joins import repartition_by_tenant, skew_join
from leadledger.sources import campaign_reports, extracts, traffic_reports
from leadledger.sources.tables import Tables
from leadledger.storage import layout
from leadledger.storage.scratch import cached, materialize
from leadledger.storage.table import Table
from leadledger.storage.warehouse import Warehouse

_STAGED_TABLES = ("web_traffic", "ad_spend")


def restate_traffic(
    tables: Tables, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite each property's lookback window with its latest pull and return the history.

    The history is seeded from the web_traffic table. A property whose pull failed keeps all its rows.
    """
    pages = tables["traffic_pages"]
    pulls = materialize(extracts.get_latest_traffic_pulls(pages).where(~col("failed")))
    extract = extracts.extract_traffic(pages, pulls, settings).where(isnotnull("date"))
    table = warehouse.table(layout.TRAFFIC_HISTORY)
    _restate(
        table,
        tables["web_traffic"].withColumn("origin", lit("history")),
        extract.withColumn("origin", lit("extract")),
        pulls,
        traffic_reports.SERIES,
        settings,
    )
    return table.read()


def restate_ads(
    tables: Tables, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite each tenant's ad lookback window with its latest pull and return the diff.

    The history is seeded from the ad_spend table. A tenant whose pull failed keeps all its rows.
    """
    batches = tables["campaign_batches"]
    tenants = tables["tenants"]
    pulls = materialize(
        extracts.get_latest_ad_pulls(batches, tenants).where(~col("failed"))
    )
    extract = materialize(extracts.extract_ads(batches, pulls, tenants, settings))
    table = warehouse.table(layout.AD_HISTORY)
    history = table.read() if table.exists() else tables["ad_spend"]
    _restate(table, history, extract, pulls, campaign_reports.SERIES, settings)
    replaced, _ = split_by_lookback(history, pulls, campaign_reports.SERIES, settings)
    return diff_campaign_days(replaced, extract)


def restate_markets(
    tables: Tables,
    new_markets: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild and store the weekly fact under new market rules, and return the reclassified totals.

    The result has one row per tenant, month, `old_market` and `new_market`.
    """
    old_ledger = Ledger(tables, settings)
    new_ledger = Ledger(tables.replacing(markets=new_markets), settings)
    weekly_sums = sum_by_label_and_period(old_ledger.activity.where(isnotnull("date")))
    baseline = match_market(weekly_sums, old_ledger.rules, settings).withColumnRenamed(
        "market", "old_market"
    )
    cells = materialize(
        sum_by_cell(match_market(baseline, new_ledger.rules, settings), "old_market")
    )
    warehouse.table(layout.RESTATED_FACT).replace(build_fact(sum_by_cell(cells)))

    reclassified = cells.where(col("market") != col("old_market"))
    month = month_label("period_start").alias("month")
    return reclassified.groupBy(
        "tenant_id", month, "old_market", col("market").alias("new_market")
    ).agg(
        F.sum("row_count").alias("moved_rows"),
        *sum_columns("sessions", "leads"),
        money_sum("spend").alias("spend"),
    )


def update_attribution(
    tables: Tables,
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update the stored attributed fact from the input tables and return it.

    Each tenant-month has a digest of the loads and monthly outcome rows it was built from. When
    the digest changes, the month is re-aggregated and, if its metrics may have changed, rewritten
    with `as_of` in `written_by`. Loads can therefore arrive out of order or be deleted. A corrected
    row must have a new `loaded_at`, because no other values are read for unchanged months.
    """
    table = warehouse.table(layout.ATTRIBUTION)
    digest_table = warehouse.table(layout.ATTRIBUTION_BASIS)
    full_ledger = Ledger(tables, settings)
    key = list(TENANT_MONTH_KEY)
    shared_digests = [
        digest_by(full_ledger.outcomes, key, "row_id", "market", "new_patients_online"),
        digest_by(
            full_ledger.outcomes.select("tenant_id").distinct(),
            ["tenant_id"],
            "tenant_id",
        ),
        digest_by(
            full_ledger.tenants, ["tenant_id"], "monthly_fee", lit(repr(settings))
        ),
    ]
    rule_digests = digest_by(
        full_ledger.rules, ["tenant_id"], "rules", "secondary_market"
    )

    def detect_changes(
        current: DataFrame, stored: DataFrame, digest_col: str
    ) -> DataFrame:
        previous = stored.select(*key, col(digest_col).alias("digest"))
        return materialize(
            find_changed_keys(combine_digests(current, *shared_digests), previous, key)
        )

    candidates = detect_changes(
        combine_digests(_compute_load_digests(tables), rule_digests),
        digest_table.read(),
        "loads",
    )
    min_month, max_month = candidates.agg(F.min("month"), F.max("month")).first()
    if min_month is None:
        return table.read()

    ledger = Ledger(
        _filter_to_tenant_months(tables, candidates, min_month, max_month),
        settings,
        reuse=["cells"],
    )
    cells = ledger.cells.where(has_date_and_market("period_start")).withColumns(
        period_labels("period_start")
    )
    digest_inputs = [*CELL_KEY, "row_count", *map(settled, MEASURES)]
    stored_digests = digest_table.read().join(candidates, key, "left_semi")
    changed = detect_changes(
        digest_by(cells, key, *digest_inputs), stored_digests, "figures"
    )
    attributed = ledger.with_patients(
        ledger.with_fees(skew_join(ledger.fact, changed, key, "left_semi"))
    )
    table.upsert(
        attributed.withColumn("written_by", lit(as_utc(as_of).isoformat())), changed
    )

    # Write the digests last, so that a retry after a failure detects the same changed months.
    unchanged = stored_digests.join(changed, key, "left_anti").select(*key, "figures")
    metric_digests = unchanged.unionByName(
        changed.withColumnRenamed("digest", "figures")
    )
    digest_table.upsert(
        candidates.withColumnRenamed("digest", "loads").join(
            metric_digests, key, "left"
        )
    )
    return table.read()


def add_to_attribution(
    new_fact: DataFrame, ledger: Ledger, table: Table, label: str
) -> None:
    """Merge new fact rows into a stored attributed fact. The write is idempotent per label.

    One new row can change the fee allocation of its week and the patient attribution of its month,
    so each affected tenant-month is re-attributed. Stored aggregates are used instead of raw rows,
    so the cost scales with the load rather than the history. The label is stored in `written_by`.
    """

    def attribute_and_upsert(fact: DataFrame) -> None:
        attributed = ledger.with_patients(ledger.with_fees(fact))
        table.upsert(attributed.withColumn("written_by", lit(label)), label=label)

    if not table.exists():
        attribute_and_upsert(repartition_by_tenant(new_fact))
    elif not table.holds(label):
        with cached(new_fact):
            stored = table.read_range("month", new_fact).select(*new_fact.columns)
            affected = stored.join(new_fact, list(table.spec.key), "left_semi")
            cells = repartition_by_tenant(affected.unionByName(new_fact))
            attribute_and_upsert(cells.groupBy(*GRAIN).agg(*measure_sums()))


def backfill_kpis(ledger: Ledger, warehouse: Warehouse) -> DataFrame:
    """Upsert the KPIs for every month in the ledger and return the KPI history table."""
    table = warehouse.table(layout.KPI_HISTORY)
    table.upsert(ledger.kpi_history)
    return table.read()


def _compute_load_digests(tables: Tables) -> DataFrame:
    traffic, ads = (
        tables[name].select("tenant_id", "date", "loaded_at", lit(name).alias("source"))
        for name in _STAGED_TABLES
    )
    dated_rows = (
        traffic.union(ads)
        .where(isnotnull("date"))
        .withColumn("month", _week_start_month())
    )
    return digest_by(dated_rows, TENANT_MONTH_KEY, "source", "date", "loaded_at")


def _filter_to_tenant_months(
    tables: Tables, months: DataFrame, min_month: str, max_month: str
) -> Tables:
    """Filter traffic and ads to the given tenant-months, pushing the date range down to the scans."""
    start, end = (lit(f"{month}-01").cast("date") for month in (min_month, max_month))
    in_range = tables.staged_where(col("date").between(start, F.last_day(end) + 6))
    staged = {
        name: in_range[name].withColumn("month", _week_start_month())
        for name in _STAGED_TABLES
    }
    filtered = {
        name: skew_join(staged[name], months, TENANT_MONTH_KEY, "left_semi")
        for name in _STAGED_TABLES
    }
    return tables.replacing(**filtered)


def _week_start_month() -> Column:
    return month_label(week_start("date"))


def _restate(
    table: Table,
    seed: DataFrame,
    extract: DataFrame,
    pulls: DataFrame,
    series_key: Sequence[str],
    settings: Settings,
) -> None:
    """Overwrite every day in each pull's lookback window, including days missing from the extract.

    Only the initial load, which starts from the seed, writes rows outside the windows.
    """
    if table.exists():
        last_day = utc_day("fetched_at")
        window_days = explode(
            sequence(date_sub(last_day, settings.lookback_days), last_day)
        )
        table.upsert(extract, replacing=pulls.withColumn("date", window_days))
    else:
        _, retained = split_by_lookback(seed, pulls, series_key, settings)
        table.replace(retained.unionByName(extract))
