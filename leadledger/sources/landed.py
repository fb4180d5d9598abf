"""Read CSV sheets and JSON responses from the landing zone.

    sheets/tenant_id=7/tab=summary/<any name>.csv
    traffic/tenant_id=7/property=main/fetched=20260608T114951Z/<any name>.json
    ads/tenant_id=7/fetched=20260608T091100Z/<any name>.json

Each file becomes one row of the sheet_files, traffic_pages or campaign_batches table, or several
for a large traffic or ads tab. The file ID is a hash of the path, so a file redelivered under the
same name is counted only once.
Spark skips zero-byte files, so producers must write a non-empty file for a failed response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    get_json_object,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_timestamp,
    when,
    xxhash64,
)

from leadledger.operators.joins import skew_join
from leadledger.sources import sheets
from leadledger.sources.tables import Tables
from leadledger.storage import files


def landed_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under a folder, using each file's modification time as `uploaded_at`."""
    is_daily = col("tab").isin(*sheets.DAILY_TABS)
    upload_columns = [_file_id().alias("file_id"), "tenant_id", "tab"]
    upload_columns.append(col("_metadata.file_modification_time").alias("uploaded_at"))
    whole_files = _read_whole_files(spark, folder, "csv", "tab string").where(~is_daily)
    reader = spark.read.schema("value string, tenant_id bigint, tab string")
    lines = (
        reader.text(folder, lineSep="\n", pathGlobFilter="*.csv")
        .where(is_daily)
        .select(
            struct(*upload_columns).alias("upload"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    return whole_files.select(
        *upload_columns, col("value").alias("content")
    ).unionByName(_assemble_csv_chunks(lines))


def landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the traffic report pages under a folder, parsing error status codes from the body."""
    error_code = get_json_object("value", "$.error.code").try_cast("int")
    return _read_whole_files(
        spark, folder, "json", "property string, fetched string"
    ).select(
        _file_id().alias("page_id"),
        "tenant_id",
        "property",
        _fetched_at(),
        coalesce(error_code, lit(200)).alias("http_status"),
        col("value").alias("body"),
    )


def landed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the campaign report batches under a folder."""
    return _read_whole_files(spark, folder, "json", "fetched string").select(
        _file_id().alias("batch_id"),
        "tenant_id",
        _fetched_at(),
        col("value").alias("body"),
    )


def with_landed_files(tables: Tables, root: str) -> Tables:
    """Return the tables, overriding each raw source that has a landing folder under `root`."""
    readers = {
        "sheets": ("sheet_files", landed_sheets),
        "traffic": ("traffic_pages", landed_pages),
        "ads": ("campaign_batches", landed_batches),
    }
    existing_folders = files.list_names(tables.spark, root)
    overrides = {
        table: read(tables.spark, f"{root}/{folder}")
        for folder, (table, read) in readers.items()
        if folder in existing_folders
    }
    return tables.replacing(**overrides)


def _assemble_csv_chunks(lines: DataFrame) -> DataFrame:
    """Reassemble the lines of each file block into CSV chunks that each start with the header."""
    sort_key = when(~col("line").isin("", "\r"), struct("block", "serial", "line"))
    headers = lines.groupBy("upload").agg(F.min(sort_key).alias("first"))
    block_window = Window.partitionBy("upload", "block").orderBy("serial")
    numbered = lines.where(sort_key.isNotNull()).withColumn(
        "number", row_number().over(block_window)
    )
    chunk_id = floor(col("number") / (sheets.PART_LINES + 2)).alias("part")
    sorted_lines = sort_array(collect_list(struct("number", "line")))["line"].alias(
        "lines"
    )
    chunks = skew_join(
        numbered.groupBy("upload", "block", chunk_id).agg(sorted_lines),
        headers,
        ["upload"],
    )
    has_header = (col("block") == col("first.block")) & (col("part") == 0)
    content = concat_ws("\n", when(~has_header, col("first.line")), "lines", lit(""))
    blank_files = headers.where(isnull("first")).select(
        "upload.*", lit("").alias("content")
    )
    return chunks.select("upload.*", content.alias("content")).unionByName(blank_files)


def _read_whole_files(
    spark: SparkSession, folder: str, extension: str, partition_schema: str
) -> DataFrame:
    reader = spark.read.schema(f"value string, tenant_id bigint, {partition_schema}")
    return reader.text(folder, wholetext=True, pathGlobFilter=f"*.{extension}")


def _file_id() -> Column:
    return xxhash64("_metadata.file_path")


def _fetched_at() -> Column:
    return to_timestamp("fetched", "yyyyMMdd'T'HHmmssX").alias("fetched_at")
