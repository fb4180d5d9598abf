"""Builders for test rows and input tables. All names, keys and values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadledger import Tables
from leadledger.sources.schemas import SCHEMAS_BY_TABLE, SUMMARY_COLUMNS
from leadledger.storage.table import Table, TableSpec

NOW = datetime(2026, 6, 8, 12)
SUMMARY_HEADER = ",".join(SUMMARY_COLUMNS)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table, where `schema` is a table name or a DDL string. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS_BY_TABLE.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_tables(spark: SparkSession, **rows: Sequence[dict]) -> Tables:
    """Build all input tables in memory. Omitted tables are empty."""
    return Tables(
        spark,
        **{name: make_df(spark, name, rows.get(name, [])) for name in SCHEMAS_BY_TABLE},
    )


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are empty."""
    for name in SCHEMAS_BY_TABLE:
        append_file(data_dir, name, rows.get(name, []))
    return str(data_dir)


def append_file(data_dir: Path | str, table_name: str, rows: Sequence[dict]) -> None:
    """Append one Parquet part file to a table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


@contextmanager
def stopping_at(spec: TableSpec) -> Iterator[None]:
    """Inject a failure after a table's files are written but before commit, and expect the block to raise."""
    original_finish = Table._finish

    def finish_or_fail(table: Table, *args: object) -> None:
        if table.spec == spec:
            raise InterruptedError("stopped by the test")
        original_finish(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_finish", finish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def tenant(tenant_id: int = 1, fee: int = 4330, **overrides) -> dict:
    return {
        "tenant_id": tenant_id,
        "tenant_name": f"practice-{tenant_id}",
        "revenue_per_patient": Decimal(3500),
        "monthly_fee": Decimal(fee),
        "trend_window": 13,
        **overrides,
    }


def markets(
    tenant_id: int = 1, pending: Sequence[str] = (), **tokens: list
) -> list[dict]:
    """Build a tenant's market rows, assigning priority in argument order."""
    return [
        {
            "tenant_id": tenant_id,
            "market": market,
            "priority": priority,
            "status": "tbd" if market in pending else None,
            "tokens": tokens[market],
        }
        for priority, market in enumerate(tokens)
    ]


def visit(
    day, city, group="Organic Search", sessions=10, leads=1.0, **overrides
) -> dict:
    return {
        "tenant_id": 1,
        "property": "main",
        "date": _to_date(day),
        "channel_group": group,
        "city": city,
        "sessions": sessions,
        "conversions": leads,
        "loaded_at": NOW - timedelta(hours=1),
        **overrides,
    }


def ad(day, name, cost=100, clicks=10, **overrides) -> dict:
    return {
        "tenant_id": 1,
        "date": _to_date(day),
        "campaign_name": name,
        "clicks": clicks,
        "cost": None if cost is None else Decimal(cost),
        "loaded_at": NOW - timedelta(hours=1),
        **overrides,
    }


def summary(*lines: Sequence, tenant_id: int = 1) -> list[dict]:
    """Build a tenant's summary rows from (year, month, market, patients, leads) sequences."""
    return [
        {
            "row_id": 1000 * tenant_id + i,
            "tenant_id": tenant_id,
            **{
                name: str(cell)
                for name, cell in zip(SUMMARY_COLUMNS, line)
                if cell is not None
            },
        }
        for i, line in enumerate(lines)
    ]


def sheet(file_id: int, content: str | None, tab: str = "summary", **overrides) -> dict:
    row = {
        "file_id": file_id,
        "tenant_id": 1,
        "tab": tab,
        "uploaded_at": NOW,
        "content": content,
    }
    return row | overrides


def page(
    page_id: int,
    rows: Iterable[Sequence] = (),
    dimensions: Sequence[str] = ("date", "sessionDefaultChannelGroup", "city"),
    metrics: Sequence[str] = ("sessions", "keyEvents"),
    **overrides,
) -> dict:
    """Build a traffic report page. Each row lists its dimension values, then its metric values."""

    def wrap_values(cells: Sequence) -> list[dict]:
        return [{"value": cell} for cell in cells]

    num_dimensions = len(dimensions)
    body = {
        "dimensionHeaders": [{"name": name} for name in dimensions],
        "metricHeaders": [{"name": name} for name in metrics],
        "rows": [
            {
                "dimensionValues": wrap_values(row[:num_dimensions]),
                "metricValues": wrap_values(row[num_dimensions:]),
            }
            for row in rows
        ],
        "metadata": overrides.pop("metadata", {}),
    }
    row = {"page_id": page_id, "tenant_id": 1, "property": "main", "fetched_at": NOW}
    return {**row, "http_status": 200, "body": json.dumps(body), **overrides}


def result(
    day, name, micros="1000000", status="ENABLED", account="Main", **metrics
) -> dict:
    """Build an ad report result for one campaign and day."""
    return {
        "segments": {"date": day},
        "campaign": {"name": name, "status": status},
        "customer": {"descriptiveName": account},
        "metrics": {"costMicros": micros, **metrics},
    }


def batch(batch_id: int, results: Iterable[dict | None] = (), **overrides) -> dict:
    body = json.dumps({"results": list(results)})
    return {
        "batch_id": batch_id,
        "tenant_id": 1,
        "fetched_at": NOW,
        "body": body,
        **overrides,
    }


def log_entries(
    tenant_id: int = 1, written_at: datetime = NOW - timedelta(hours=1), **fields
) -> list[dict]:
    """Build one control log entry per field for a tenant, all with the same timestamp."""
    base_entry = {"tenant_id": tenant_id, "written_at": written_at}
    return [
        {**base_entry, "entry_id": 1000 * tenant_id + i, "field": field, "value": value}
        for i, (field, value) in enumerate(fields.items())
    ]


def lead(lead_id: int, hour: float = 0, **overrides) -> dict:
    return {
        "lead_id": lead_id,
        "tenant_id": 1,
        "captured_at": at_hour(hour),
        **overrides,
    }


def intake(intake_id: int, hour: float = 0, **overrides) -> dict:
    return {
        "intake_id": intake_id,
        "tenant_id": 1,
        "intake_at": at_hour(hour),
        **overrides,
    }


def mail_send(
    send_id, hour, address, sequence="recall", opened=None, clicked=None, **overrides
) -> dict:
    return {
        "send_id": send_id,
        "tenant_id": 1,
        "email_key": address,
        "sequence_name": sequence,
        "sent_at": at_hour(hour),
        "opened_at": None if opened is None else at_hour(opened),
        "clicked_at": None if clicked is None else at_hour(clicked),
        **overrides,
    }


def at_hour(hour: float) -> datetime:
    """Return the timestamp `hour` hours after the start of 2026."""
    return datetime(2026, 1, 1) + timedelta(hours=hour)


def _to_date(day: date | str | None) -> date | None:
    return date.fromisoformat(day) if isinstance(day, str) else day
