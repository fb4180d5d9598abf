"""Command-line interface with one subcommand per scheduled job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from leadledger import Cadence, Ledger, Settings, Tables, Warehouse
from leadledger.functions.dates import as_utc
from leadledger.jobs import (
    control,
    cycle,
    exports,
    extraction,
    history,
    refresh,
    site,
    staging,
)
from leadledger.operators.control import DASHBOARD_URL
from leadledger.quality.pulls import pull_completeness
from leadledger.session import build_session
from leadledger.sources.landed import with_landed_files
from leadledger.sources.sheets import validate_staged_tabs
from leadledger.storage import layout
from leadledger.streaming import health, landing, pairs, recent, rollups
from leadledger.streaming.runner import TriggerConfig

logger = logging.getLogger(__name__)

REFRESH_JOBS = {
    "tables": refresh.run_refresh,
    "staging": refresh.run_staged_refresh,
    "tabs": refresh.run_tabs_refresh,
}
STREAMING_JOBS = {
    "traffic": rollups.follow_traffic,
    "spend": rollups.follow_spend,
    "weeks": recent.follow_weeks,
    "attribution": rollups.follow_attribution,
    "reports": landing.follow_reports,
    "producers": health.follow_producers,
    "pairs": pairs.follow_pairs,
}
EXPORT_JOBS = {
    "bundles": exports.export_bundles,
    "quality": exports.export_quality_report,
    "failures": exports.export_failures,
    "conversions": exports.export_conversions,
}
RESTATEMENT_JOBS = {"traffic": history.restate_traffic, "ads": history.restate_ads}


@dataclass(frozen=True)
class CommandContext:
    """Shared context passed to every command."""

    tables: Tables
    warehouse: Warehouse
    as_of: datetime
    settings: Settings
    options: argparse.Namespace


def mark_ready(run: CommandContext) -> None:
    """Set the ready flag on the given tenants so that the next extraction includes them."""
    tenants = run.tables["tenants"].where(col("tenant_id").isin(run.options.tenant_ids))
    control.record_fields(
        tenants, {"manual_files_ready": lit("true")}, run.warehouse, run.as_of
    )


def extract(run: CommandContext) -> None:
    """Stage the traffic and summary of every tenant that is ready."""
    statuses = extraction.run_extraction(
        run.tables, run.warehouse, run.as_of, run.settings, run.options.manual
    )
    _print_status_counts(statuses, "status")


def extract_ads(run: CommandContext) -> None:
    """Stage every tenant's latest ads pull."""
    staging.stage_ads(run.tables, run.warehouse, run.as_of, run.settings)


def refresh_staged(run: CommandContext) -> None:
    """Validate the staged data and publish the KPIs of every tenant that passes."""
    options = run.options
    outcomes = REFRESH_JOBS[options.source](
        run.tables,
        run.warehouse,
        run.as_of,
        options.cadence,
        run.settings,
        options.dry_run,
    )
    _print_status_counts(outcomes, "outcome")


def weekly_cycle(run: CommandContext) -> None:
    """Stage ads, traffic and summaries, then refresh from the staged data."""
    as_of = run.options.resume and cycle.stopped_cycle(run.warehouse) or run.as_of
    with_pages = run.options.with_pages
    outcomes = cycle.run_cycle(
        run.tables, run.warehouse, as_of, run.settings, with_pages
    )
    _print_status_counts(outcomes, "outcome")


def quarantine(run: CommandContext) -> None:
    """Quarantine the responses, dates and numbers that cannot be parsed on load."""
    _print_status_counts(
        staging.quarantine_unreadable(run.tables, run.warehouse), "reason"
    )


def check_pulls(run: CommandContext) -> None:
    """Count the latest traffic pulls by completeness status."""
    pulls = pull_completeness(
        run.tables["traffic_pages"], run.tables["web_traffic"], run.settings
    )
    _print_status_counts(pulls, "verdict")


def refresh_direct(run: CommandContext) -> None:
    """Refresh directly from the raw responses, without staging."""
    outcomes = refresh.run_direct_refresh(
        run.tables, run.warehouse, run.as_of, run.settings, run.options.dry_run
    )
    _print_status_counts(outcomes, "outcome")


def render(run: CommandContext) -> None:
    """Publish the weekly insights and render the dashboard pages for the published KPIs."""
    cadence = Cadence(run.options.cadence)
    tables = run.tables
    covered_tenants = None
    if run.options.source == "staging":
        tables = staging.staged_tables(tables, run.warehouse)
    elif run.options.source == "tabs":
        tabs = staging.tab_tables(
            tables, validate_staged_tabs(tables["sheet_files"]), run.as_of
        )
        tables = tabs.replacing(tenants=tables["tenants"])
        covered_tenants = tabs["tenants"]
    window_as_of = run.as_of.date() if cadence is Cadence.MONTHLY else None
    reused_tables = ["attributed", "intakes", "campaign_weeks"]
    ledger = Ledger(tables, run.settings, cadence, reused_tables, window_as_of)
    ledger.prepare(*reused_tables)
    warehouse = refresh.publication(run.warehouse, cadence)
    bundles = warehouse.table(layout.PUBLISHED_BUNDLES).read()
    pages = site.render_site(
        bundles, ledger, warehouse, run.as_of.date(), covered=covered_tenants
    )
    logger.info("the pages to serve are in %s", site.current_site(warehouse))
    if run.options.base_url:
        url = concat(lit(run.options.base_url.rstrip("/") + "/"), "tenant_id", lit("/"))
        control.record_fields(bundles, {DASHBOARD_URL: url}, run.warehouse, run.as_of)
    _print_status_counts(pages, "state")


def export(run: CommandContext) -> None:
    """Write one of the JSON exports."""
    EXPORT_JOBS[run.options.name](run.tables, run.warehouse, run.settings)


def restate(run: CommandContext) -> None:
    """Overwrite the trailing days of a source's history with its latest pull."""
    RESTATEMENT_JOBS[run.options.name](run.tables, run.warehouse, run.settings)


def restate_markets(run: CommandContext) -> None:
    """Restate the weekly fact table using new market rules."""
    new_markets = run.tables.spark.read.parquet(run.options.markets)
    history.restate_markets(run.tables, new_markets, run.warehouse, run.settings)


def update_attribution(run: CommandContext) -> None:
    """Recompute the tenant-months of the attributed fact table whose inputs have changed."""
    history.update_attribution(run.tables, run.warehouse, run.as_of, run.settings)


def backfill(run: CommandContext) -> None:
    """Backfill the KPIs for every past month."""
    history.backfill_kpis(Ledger(run.tables, run.settings), run.warehouse)


def stream(run: CommandContext) -> None:
    """Run a stream until it has caught up or, with an interval, until it is stopped."""
    trigger_config = TriggerConfig(run.options.interval, run.options.files_per_trigger)
    ledger = Ledger(run.tables, run.settings)
    STREAMING_JOBS[run.options.name](
        ledger, run.warehouse, trigger_config
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A tenant that fails its checks is reported without failing the command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("leadledger").setLevel(logging.INFO)
    overrides = json.loads(options.settings.read_text()) if options.settings else {}
    settings = Settings.from_dict(overrides)
    spark = build_session()
    as_of = as_utc(options.as_of or datetime.now(timezone.utc))
    tables = Tables(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    if options.landed:
        tables = with_landed_files(tables, options.landed)
    options.action(CommandContext(tables, warehouse, as_of, settings, options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadledger")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[CommandContext], None]
    ) -> Callable[..., argparse.Action]:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        sub.add_argument("--data", required=True, help="folder of the input tables")
        sub.add_argument("--warehouse", required=True, help="folder of the results")
        sub.add_argument(
            "--landed", help="folder of CSV and JSON files to use as raw sources"
        )
        sub.add_argument(
            "--as-of", type=datetime.fromisoformat, help="ISO time; default: now"
        )
        sub.add_argument(
            "--settings", type=Path, help="JSON file of settings to override"
        )
        return sub.add_argument

    def add_source_args(add_arg: Callable[..., argparse.Action]) -> None:
        kwargs = {"action": "store_const", "dest": "source", "default": "tables"}
        add_arg(
            "--from-staging",
            const="staging",
            help="read what the extractions staged",
            **kwargs,
        )
        add_arg(
            "--from-tabs", const="tabs", help="read the uploaded sheet tabs", **kwargs
        )

    cadence_kwargs = {
        "choices": [c.value for c in Cadence],
        "default": Cadence.WEEKLY.value,
    }
    dry_run_kwargs = {
        "action": "store_true",
        "help": "report the outcomes, but write nothing",
    }

    add_arg = add_command("mark-ready", mark_ready)
    add_arg("tenant_ids", type=int, nargs="+")

    add_arg = add_command("extract", extract)
    add_arg(
        "--manual",
        action="store_true",
        help="also take tenants whose automatic runs are off",
    )

    add_command("extract-ads", extract_ads)

    add_arg = add_command("refresh", refresh_staged)
    add_arg("--cadence", **cadence_kwargs)
    add_arg("--dry-run", **dry_run_kwargs)
    add_source_args(add_arg)

    add_arg = add_command("cycle", weekly_cycle)
    add_arg(
        "--resume",
        action="store_true",
        help="finish the latest cycle instead, if it stopped",
    )
    add_arg(
        "--with-pages",
        action="store_true",
        help="also publish the insights and the pages",
    )

    add_command("quarantine", quarantine)
    add_command("check-pulls", check_pulls)

    add_arg = add_command("refresh-direct", refresh_direct)
    add_arg("--dry-run", **dry_run_kwargs)

    add_arg = add_command("render", render)
    add_arg("--cadence", **cadence_kwargs)
    add_arg(
        "--base-url", help="where the site is served; recorded in the control table"
    )
    add_source_args(add_arg)

    add_arg = add_command("export", export)
    add_arg("name", choices=EXPORT_JOBS)

    add_arg = add_command("restate", restate)
    add_arg("name", choices=RESTATEMENT_JOBS)

    add_arg = add_command("restate-markets", restate_markets)
    add_arg(
        "markets",
        help="Parquet table of the new rules, in the shape of the markets table",
    )

    add_command("update-attribution", update_attribution)
    add_command("backfill", backfill)

    add_arg = add_command("stream", stream)
    add_arg("name", choices=STREAMING_JOBS)
    add_arg(
        "--interval", help="keep running, with a batch this often, such as '10 minutes'"
    )
    add_arg("--files-per-trigger", type=int)
    return parser


def _print_status_counts(df: DataFrame, status_col: str) -> None:
    """Print the row count per value of a low-cardinality status column as one line of JSON."""
    print(json.dumps(dict(df.groupBy(status_col).count().collect()), sort_keys=True))
