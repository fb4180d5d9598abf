"""Tests for stored tables, snapshots and scratch space."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from leadledger import Warehouse
from leadledger.storage import files
from leadledger.storage import table as table_module
from leadledger.storage.scratch import (
    release_materialized,
    materialize,
    get_scratch_root,
)
from leadledger.storage.table import TableSpec
from tests.builders import make_df, stopping_at
from tests.compare import collect_sorted

NOTES = TableSpec("notes", "tenant_id bigint, note string")


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES.schema, rows)


@pytest.mark.parametrize(
    "spec",
    [NOTES, replace(NOTES, format="json", partition_by=("tenant_id",))],
    ids=["parquet", "partitioned json"],
)
def test_upsert_replaces_or_deletes_only_matching_keys(warehouse, notes, spec):
    table = warehouse.table(spec)
    assert collect_sorted(table.read()) == []
    table.upsert(notes((1, "a"), (1, "b"), (2, "c"), (3, "")))
    table.upsert(notes((1, None)))
    table.upsert(notes(), replacing=notes((2, "")))
    table.append(notes((1, "e")))
    assert collect_sorted(table.read()) == [(1, None), (1, "e"), (3, "")]
    table.replace(notes((4, "f")))
    assert collect_sorted(table.read()) == [(4, "f")]
    assert len(table.folders()) == 1


def test_interrupted_write_is_not_visible_and_can_be_retried(warehouse, notes):
    table = warehouse.table(NOTES)
    table.replace(notes((1, "old")))
    with stopping_at(NOTES):
        table.upsert(notes((1, "new")), label="load")
    assert collect_sorted(table.read()) == [(1, "old")]
    table.upsert(notes((1, "new")), label="load")
    assert collect_sorted(table.read()) == [(1, "new")]


def test_labelled_write_is_idempotent(warehouse, notes):
    table = warehouse.table(NOTES)
    for _ in range(2):
        table.append(notes((1, "a")), label="2026-06-08T12:00/a.b")
    assert collect_sorted(table.read()) == [(1, "a")]


def test_loads_are_compacted_at_max_loads(warehouse, notes, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_LOADS", 3)
    table = warehouse.table(NOTES)
    for n in range(4):
        table.upsert(notes((0, f"v{n}"), (n + 1, "kept")))
    assert len(table.folders()) == 2
    assert collect_sorted(table.read()) == [
        (0, "v3"),
        *[(tenant_id, "kept") for tenant_id in (1, 2, 3, 4)],
    ]


def test_upserts_larger_than_base_table_trigger_early_compaction(warehouse, notes):
    table = warehouse.table(NOTES)
    table.upsert(notes((1, "kept")))
    table.upsert(notes(*[(2, f"note {n}") for n in range(5000)]))
    dirs_before_compaction = table.folders()
    table.upsert(notes((2, "last")))
    assert not set(dirs_before_compaction) & set(table.folders())
    assert collect_sorted(table.read()) == [(1, "kept"), (2, "last")]


def test_warehouse_root_can_contain_spaces(spark, tmp_path, notes):
    table = Warehouse(spark, str(tmp_path / "my results")).table(NOTES)
    table.replace(notes((1, "a")))
    assert collect_sorted(table.read()) == [(1, "a")]


def test_latest_run_before_skips_incomplete_runs(warehouse, notes):
    for day in (1, 15):
        warehouse.snapshot(date(2026, 6, day)).table(NOTES).replace(notes())
    with stopping_at(NOTES):
        warehouse.snapshot(date(2026, 6, 8)).table(NOTES).replace(notes())
    assert warehouse.latest_run_before(date(2026, 6, 15), [NOTES]) == date(2026, 6, 1)
    assert warehouse.latest_run_before(date(2026, 6, 1), [NOTES]) is None


def test_materialize_writes_to_scratch_root(spark, notes):
    materialized_df = materialize(notes((1, "a")))
    assert collect_sorted(materialized_df) == [(1, "a")]
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cleanup_deletes_only_scratch_data(spark, notes, tmp_path):
    materialized_df = materialize(notes((1, "a")))
    scratch_paths = materialized_df.inputFiles()
    release_materialized(materialized_df)
    assert scratch_paths and not any(
        files.exists(spark, path) for path in scratch_paths
    )
    with pytest.raises(ValueError, match="not a temporary folder"):
        files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_appends_beyond_max_loads_compact_only_recent_loads(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LOADS", 5)
    table, oldest_dirs = warehouse.table(NOTES), []
    for n in range(11):
        table.append(notes((n, "kept")), label=f"batch-{n}")
        oldest_dirs.append(table.folders()[0])
        assert len(table.folders()) <= 5
    table.append(notes((0, "replayed")), label="batch-0")
    assert len(set(oldest_dirs[5:])) == 1
    assert collect_sorted(table.read()) == [(n, "kept") for n in range(11)]
