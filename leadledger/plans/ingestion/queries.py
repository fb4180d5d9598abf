"""Queries that read and stage raw responses and sheets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger import Tables, Warehouse
from leadledger.plans import AS_OF
from leadledger.sources.schemas import BUCKET_LABEL, BUCKET_SLICE
from leadledger.sources.traffic_reports import flatten_pages
from leadledger.storage import layout

_METADATA_COLUMNS = ("loaded_at", BUCKET_LABEL, BUCKET_SLICE)


def traffic_report_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all parseable traffic report pages into typed rows with standard column names."""
    return flatten_pages(Tables(spark, data_dir)["traffic_pages"])
