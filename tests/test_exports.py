"""Tests for the files exported to consumers outside Spark."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from leadledger import Tables
from leadledger.jobs import exports
from leadledger.storage import layout
from tests.builders import (
    ad,
    intake,
    markets,
    sheet,
    summary,
    make_tables,
    tenant,
    visit,
)
from tests.compare import collect_sorted


def documents(warehouse, spec, pattern: str = "**/*.json") -> list[dict]:
    (folder,) = warehouse.table(spec).folders()
    texts = [path.read_text() for path in Path(folder).glob(pattern)]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def extract_panel_cells(page_path: Path, caption: str) -> list[list[str]]:
    """Return the table cells of the HTML panel with this caption, excluding the header row."""
    (table,) = re.findall(
        f"<summary>{caption}</summary>(.*?)</details>", page_path.read_text()
    )
    return [re.findall("<t[hd]>(.*?)</t[hd]>", row) for row in table.split("<tr>")[2:]]


def test_bundle_is_single_json_document_with_explicit_nulls(spark, warehouse):
    traffic = [visit(day, "Bend", "Direct") for day in ("2026-04-06", "2026-03-02")]
    tables = make_tables(
        spark,
        tenants=[tenant(1), tenant(2)],
        markets=markets(oregon=["Bend"]),
        web_traffic=traffic,
    )
    exports.export_bundles(tables, warehouse)
    (bundle,) = documents(warehouse, layout.BUNDLE_EXPORT)
    assert list(bundle) == [
        "meta",
        "overview",
        "by_market",
        "by_channel",
        "by_market_channel",
        "self_referral_composition",
        "trends",
    ]
    assert bundle["meta"] == {
        "tenant_id": 1,
        "reporting_period": "2026-04",
        "cadence": "weekly",
        "revenue_per_new_patient": 3500,
    }
    assert bundle["by_market_channel"]["oregon|direct"]["roi"] is None
    assert (
        bundle["self_referral_composition"]
        == bundle["trends"]["nps_by_market_month"]
        == {}
    )
    assert bundle["trends"]["weeks"] == ["2026-W10", "2026-W15"]
    assert bundle["trends"]["roi_by_month"] == {"2026-03": None, "2026-04": None}


def test_rerun_overwrites_quality_report(spark, warehouse):
    for tenant_id in (1, 2):
        exports.export_quality_report(
            make_tables(spark, tenants=[tenant(tenant_id)]), warehouse
        )
    records = documents(warehouse, layout.QUALITY_RECORDS)
    assert len(records) == 13
    assert {
        "tenant_id": 2,
        "stage": "ingestion",
        "source": "main",
        "name": "row_count_min",
        "passed": False,
        "severity": "error",
        "detail": "0 rows; needs at least 100",
    } in records


def test_conversion_export_is_partitioned_by_tenant_and_idempotent(
    spark, warehouse, awkward_dir
):
    for _ in range(2):
        exported_df = exports.export_conversions(Tables(spark, awkward_dir), warehouse)
    records = documents(warehouse, layout.CONVERSION_EXPORT, "tenant_id=1/*.json")
    click_ids = {
        click_id
        for (click_id,) in collect_sorted(
            exported_df.where("tenant_id = 1"), "click_id"
        )
    }
    assert click_ids and sorted(row["click_id"] for row in records) == sorted(click_ids)


def test_failed_checks_are_exported_with_offending_values(spark, warehouse):
    tables = make_tables(
        spark,
        tenants=[tenant()],
        markets=markets(oregon=["Bend"]),
        web_traffic=[
            visit("2026-03-02", "Bend", leads=0),
            visit("2026-03-05", "Bend", leads=0),
        ],
        ad_spend=[
            ad(None, "Bend", -1),
            ad(None, "Bend", -2),
            ad(None, None, -1, conversions=-1.0),
        ],
        monthly_outcomes=summary(
            (2026, 2, "Utah", -1), (2026, 1, "utah", 1), (2026, 1, " ", 1)
        ),
        sheet_files=[
            sheet(1, "", "ads"),
            sheet(2, "date,campaign_name,clicks,impressions", "ads"),
        ],
    )
    failures_df = exports.export_failures(tables, warehouse)
    assert collect_sorted(failures_df, "check_name", "culprit", "row_count") == [
        ("columns_present", "conversions", None),
        ("columns_present", "cost", None),
        ("conversions_non_negative", "", 1),
        ("cost_non_negative", "", 1),
        ("cost_non_negative", "Bend", 2),
        ("date_continuity", "2026-03-03", None),
        ("date_continuity", "2026-03-04", None),
        ("market_in_allowlist", "", 1),
        ("market_in_allowlist", "utah", 2),
        ("new_patients_non_negative", "2026-02|utah", 1),
        ("row_count_min", "(all)", None),
        ("shares_sum_to_one", "2026-W10|oregon", None),
    ]
    details = {
        r["check_name"]: r["detail"]
        for r in documents(warehouse, layout.FAILURE_EXPORT)
    }
    assert len(details) == 8 and details["date_continuity"] == "2026-03-03, 2026-03-04"

    report_df = exports.export_quality_report(tables, warehouse)
    assert ("2 unknown markets ('', 'utah'); needs at most 0",) in collect_sorted(
        report_df, "detail"
    )
