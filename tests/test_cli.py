"""Tests for the CLI commands, invoked as a scheduler would run them."""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from leadledger.cli import main
from leadledger.storage import layout
from leadledger.streaming.health import PRODUCER_STATUS
from tests.builders import (
    SUMMARY_HEADER,
    batch,
    markets,
    page,
    result,
    sheet,
    tenant,
    write_tables,
)


@pytest.fixture
def run(spark, warehouse, tmp_path, capsys):
    days = [date(2026, 5, 4) + timedelta(days=n) for n in range(28)]
    data_dir = write_tables(
        tmp_path / "data",
        tenants=[tenant()],
        markets=markets(oregon=["Bend"]),
        traffic_pages=[
            page(1, [[f"{d:%Y%m%d}", "Paid Search", "Bend", "9", "1"] for d in days])
        ],
        campaign_batches=[batch(1, [result("2026-05-04", "Bend", "600000000")])],
        sheet_files=[sheet(1, f"{SUMMARY_HEADER}\n2026,5,Oregon,6,28")],
    )
    settings_path = tmp_path / "settings.json"
    checks = [{"source": "main", "name": "row_count_min", "threshold": 28}]
    settings_path.write_text(json.dumps({"input_checks": checks}))
    common_args = [
        "--data",
        data_dir,
        "--warehouse",
        warehouse.root,
        "--settings",
        str(settings_path),
    ]

    def run_cli(*args: str) -> dict:
        main([*args, *common_args, "--as-of", "2026-06-08T12:00"])
        return json.loads(capsys.readouterr().out or "{}")

    return run_cli


@pytest.mark.parametrize(
    "command, table",
    [
        ("export conversions", layout.CONVERSION_EXPORT),
        ("restate ads", layout.AD_HISTORY),
        ("backfill", layout.KPI_HISTORY),
        ("stream producers", PRODUCER_STATUS),
    ],
)
def test_command_writes_output_table(run, warehouse, command, table):
    run(*command.split())
    assert warehouse.table(table).exists()
