"""The pipeline from staged rows to KPIs, defined as a DAG of lazy DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadledger.config import DEFAULT_SETTINGS, Cadence, Settings
from leadledger.operators import classify, fact, kpis, referrals
from leadledger.operators.attribution import attribute_patients
from leadledger.operators.bundle import build_bundles
from leadledger.operators.date_windows import in_any_window, filter_to_window
from leadledger.operators.fees import allocate_fees
from leadledger.operators.insights import build_weekly_insights
from leadledger.operators.joins import (
    broadcast_if_small,
    repartition_by_tenant,
    skew_join,
)
from leadledger.operators.outcomes import clean_outcomes
from leadledger.operators.tally import RowCountObserver
from leadledger.operators.token_index import can_match_without_shuffle
from leadledger.session import run_concurrently
from leadledger.sources.tables import Tables
from leadledger.storage.scratch import cached, materialize

Step = Literal[
    "source_cells", "cells", "attributed", "kpis", "intakes", "campaign_weeks"
]


class Ledger:
    """All tables derived from one set of inputs.

    Raw rows are read once, and only their aggregates are shuffled. From `cells` onward a tenant has
    at most periods x markets x channels rows, so downstream steps can be partitioned by tenant.

    With `window_as_of`, the fact contains only the completed periods of each tenant's trend window.

    A job that reads a step more than once should list it in `reuse`. The step is then materialized
    on first access.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings = DEFAULT_SETTINGS,
        cadence: Cadence = Cadence.WEEKLY,
        reuse: Collection[Step] = (),
        window_as_of: date | None = None,
    ):
        self.tables = tables
        self.settings = settings
        self.cadence = cadence
        self.reuse = reuse
        self.window_as_of = window_as_of

    @classmethod
    def open(
        cls, spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Ledger:
        """Create a weekly ledger from the input tables in a directory."""
        return cls(Tables(spark, input_dir), settings)

    @property
    def tenants(self) -> DataFrame:
        """Each tenant's settings."""
        return self.tables["tenants"]

    @cached_property
    def rules(self) -> DataFrame:
        """Each tenant's market rules, including the market override for its secondary property."""
        return classify.build_market_rules(self.tables["markets"], self.tenants)

    @cached_property
    def token_rules(self) -> DataFrame:
        """Each tenant's market rules without the secondary override, which campaigns do not need."""
        return classify.build_market_rules(self.tables["markets"])

    @cached_property
    def outcomes(self) -> DataFrame:
        """The monthly outcomes, parsed into numeric columns."""
        return clean_outcomes(self.tables["monthly_outcomes"])

    @cached_property
    def activity(self) -> DataFrame:
        """All traffic and ad rows in a common schema."""
        return fact.activity(
            self.tables["web_traffic"], self.tables["ad_spend"], self.settings
        )

    @cached_property
    def classified(self) -> DataFrame:
        """All traffic and ad rows with their assigned market."""
        return classify.match_market(self.activity, self.rules, self.settings)

    @cached_property
    def campaign_weeks(self) -> DataFrame:
        """Ad spend by campaign and week."""
        weekly_spend = fact.campaign_weeks(
            self.tables["ad_spend"], self.token_rules, self.settings
        )
        return self._step("campaign_weeks", weekly_spend)

    @cached_property
    def in_scope(self) -> Column:
        """A predicate for rows whose `date` is in the range covered by the cells."""
        if self.window_as_of is None:
            return lit(True)
        return in_any_window(
            self.tenants, self.cadence.value, self.window_as_of, self.settings
        )

    @cached_property
    def source_cells(self) -> DataFrame:
        """The cells broken down by `source`, with the data quality columns for the input checks."""
        _, cells = self._source_sums
        return cells

    @cached_property
    def source_totals(self) -> DataFrame:
        """Control totals by tenant and source, as of before the join to the market rules."""
        input_sums, _ = self._source_sums
        return fact.sum_by(input_sums, "tenant_id", "source")

    @cached_property
    def source_evidence(self) -> DataFrame:
        """Sums and data quality columns by source and period, for all dates. Ad rows have a market."""
        if "source_cells" in self.reuse and self.window_as_of is None:
            return self.source_cells
        traffic, ads = fact.split_by_source(self.activity)
        keys = ("source", "period_start")
        traffic_sums = fact.sum_by(
            fact.with_quality_columns(traffic, Cadence.WEEKLY), "tenant_id", *keys
        )
        ad_sums = fact.sum_by(
            fact.with_quality_columns(ads, Cadence.MONTHLY), *classify.LABEL_KEY, *keys
        )
        ad_sums = classify.match_market(ad_sums, self.token_rules, self.settings)
        return ad_sums.unionByName(traffic_sums, allowMissingColumns=True)

    @cached_property
    def cells(self) -> DataFrame:
        """Aggregates by period, market and channel, with no in-scope rows dropped."""
        if "source_cells" in self.reuse:
            return self._step("cells", fact.sum_by_cell(self.source_cells))
        return self._step("cells", self._cells(self.activity.where(self.in_scope)))

    @cached_property
    def fact(self) -> DataFrame:
        """The main fact table, partitioned by tenant."""
        rows = fact.build_fact(self.cells, self.cadence)
        if self.window_as_of:
            window_kind = self.cadence.value
            as_of = self.window_as_of
            rows = filter_to_window(
                rows,
                self.tenants,
                window_kind,
                as_of,
                self.settings,
                day="period_start",
            )
        return repartition_by_tenant(rows)

    @cached_property
    def costed(self) -> DataFrame:
        """The fact table with the agency fee allocated."""
        return self.with_fees(self.fact)

    @cached_property
    def attributed(self) -> DataFrame:
        """The fact table with the agency fee allocated and new patients attributed."""
        return self._step("attributed", self.with_patients(self.costed))

    @cached_property
    def reporting_costed(self) -> DataFrame:
        """The costed rows for each tenant's reporting month."""
        return self.with_fees(kpis.filter_to_reporting_month(self.fact, self.settings))

    @cached_property
    def reporting(self) -> DataFrame:
        """The attributed rows for each tenant's reporting month.

        Fees and patients never cross a month boundary, so other months need not be attributed.
        """
        if "attributed" not in self.reuse:
            return self.with_patients(self.reporting_costed)
        periods = self.attributed.select(
            "tenant_id", "month", "period_start"
        ).distinct()
        months = kpis.filter_to_reporting_month(
            repartition_by_tenant(periods), self.settings
        ).drop("period_start")
        months = broadcast_if_small(materialize(months.distinct()))
        return repartition_by_tenant(
            skew_join(self.attributed, months, ["tenant_id", "month"])
        )

    @cached_property
    def kpis(self) -> DataFrame:
        """The reporting month's KPIs at all four aggregation levels."""
        return self._step("kpis", self._reporting_kpis(tuple(kpis.LEVELS)))

    @cached_property
    def overview(self) -> DataFrame:
        """The reporting month's overview-level KPIs."""
        kpi_rows = (
            self.kpis if "kpis" in self.reuse else self._reporting_kpis(["overview"])
        )
        return kpis.select_overview(kpi_rows)

    @cached_property
    def kpi_history(self) -> DataFrame:
        """Every month's KPIs at all four aggregation levels."""
        flagged_rows = kpis.mark_complete_months(self.attributed, self.settings)
        return kpis.compute_monthly_kpis(flagged_rows, self.outcomes, self.tenants)

    @cached_property
    def bundles(self) -> DataFrame:
        """Each tenant's nested KPI bundle. Building it reads the attributed fact four times."""
        return build_bundles(
            self.kpis, self.attributed, self.outcomes, self.tenants, self.cadence
        )

    @cached_property
    def intakes(self) -> DataFrame:
        """Patient-level intakes with month, market and referral category; empty if not tracked."""
        taxonomy = referrals.build_lineages(self.tables.optional("referral_tree"))
        categorized = referrals.categorize_intakes(
            self.tables.optional("patient_intakes"), taxonomy
        )
        return self._step("intakes", categorized)

    @cached_property
    def referral_shares(self) -> DataFrame:
        """The online share of self-referrals and the self-referral share of all patients, by month."""
        return referrals.compute_self_referral_shares(self.intakes, self.settings)

    def insights(self, as_of: date) -> DataFrame:
        """Return the exception, weekly change, cost-per-click and campaign insights for a run date."""
        weekly_spend = self.campaign_weeks
        return build_weekly_insights(
            self.attributed, weekly_spend, self.overview, as_of, self.settings
        )

    def prepare(self, *steps: Step) -> None:
        """Materialize reused steps concurrently. The steps must not depend on each other."""
        run_concurrently(
            self.tables.spark, *[partial(getattr, self, step) for step in steps]
        )

    def fact_of(self, activity: DataFrame) -> DataFrame:
        """Build a fact table from the given traffic and ad rows, using this ledger's market rules."""
        return fact.build_fact(self._cells(activity), self.cadence)

    def with_fees(self, fact_rows: DataFrame) -> DataFrame:
        """Allocate agency fees to fact rows, which must cover whole periods for each tenant."""
        return allocate_fees(fact_rows, self.tenants, self.settings, self.cadence)

    def with_patients(self, costed_rows: DataFrame) -> DataFrame:
        """Attribute new patients to costed rows, which must cover whole months for each tenant."""
        return attribute_patients(costed_rows, self.outcomes, self.settings)

    @cached_property
    def _source_sums(self) -> tuple[DataFrame, DataFrame]:
        """The control sums before classification, and the source cells after it.

        If traffic was counted by an observer, the cells serve as its control sums only when they
        reconcile with the observed counts. Otherwise the traffic is read again.
        """
        input_sums, observer = self._labelled()
        classified = classify.match_market(input_sums, self.rules, self.settings)
        cells = fact.sum_each_source(classified, *fact.CELL_KEY, "source")
        if observer is None:
            return input_sums, self._step("source_cells", cells)
        is_traffic = ~col("source").eqNullSafe("ads")
        with cached(cells):
            materialized = materialize(cells)
            if observer.agrees_with(cells.where(is_traffic)):
                _, ads = fact.split_by_source(input_sums)
                input_sums = materialized.where(is_traffic).unionByName(
                    ads, allowMissingColumns=True
                )
        return input_sums, materialized

    def _labelled(self) -> tuple[DataFrame, RowCountObserver | None]:
        """Return the sums before classification, and the traffic observer if one is used.

        The sums are materialized whenever the source cells are, for later reconciliation. City has
        high cardinality, so aggregating by label barely reduces traffic. If the rules can be matched
        without a shuffle, traffic is counted by an observer instead of aggregated and materialized.
        """
        rows = fact.with_quality_columns(
            self.activity.where(self.in_scope), self.cadence
        )
        keys = *fact.label_key(rows), "period_start", "source", "kind"
        if "source_cells" not in self.reuse:
            return fact.sum_each_source(rows, *keys), None
        if not can_match_without_shuffle(self.rules):
            return materialize(fact.sum_each_source(rows, *keys)), None
        traffic, ads = fact.split_by_source(rows)
        ad_sums = materialize(fact.sum_by(ads, *keys))
        observer = RowCountObserver(
            traffic.select(*keys, "sessions", "leads", "days", "negative_conversions")
        )
        return fact.union_unaggregated_traffic(ad_sums, observer.rows), observer

    def _cells(self, activity: DataFrame) -> DataFrame:
        rows = fact.with_period(activity, self.cadence)
        return fact.sum_by_market(rows, self.rules, self.settings, "period_start")

    def _reporting_kpis(self, levels: Sequence[str]) -> DataFrame:
        return kpis.compute_monthly_kpis(
            self.reporting, self.outcomes, self.tenants, levels
        ).select(
            "tenant_id",
            *kpis.LEVEL_KEY,
            col("month").alias("reporting_month"),
            *kpis.KPI_METRICS,
        )

    def _step(self, name: Step, df: DataFrame) -> DataFrame:
        return materialize(df) if name in self.reuse else df
