"""Access to the input tables of a pipeline run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from leadledger.functions.dates import as_utc
from leadledger.sources import schemas
from leadledger.storage import files


class Tables:
    """Input tables by name, loaded lazily from `<folder>/<name>.parquet`.

    DataFrames passed as keyword arguments override the tables of the same name, so the same job can
    run on files, a catalog, a snapshot or freshly parsed responses.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}
        self._as_stored = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table with all its schema columns, filling missing ones with null."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def optional(self, name: str) -> DataFrame:
        """Return an optional table, or an empty DataFrame with its schema if it does not exist."""
        if name in self._given or (
            self.folder and files.exists(self.spark, self._path(name))
        ):
            return self[name]
        return Tables(self.spark, **{name: self.spark.range(0).drop("id")})[name]

    def missing_columns(self, name: str) -> list[str]:
        """Return a table's missing required columns, sorted. The file schema is read only once."""
        if name not in self._as_stored:
            self._as_stored[name] = self.spark.read.parquet(self._path(name))
        return sorted(
            set(schemas.REQUIRED_COLUMNS[name]) - set(self._as_stored[name].columns)
        )

    def stream(self, name: str, files_per_trigger: int | None = None) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        reader = self.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name])
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        if files.is_folder(self.spark, self._path(name)):
            return reader.parquet(self._path(name))
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, **(self._given | overrides))

    def loaded_before(self, cutoff: datetime) -> Tables:
        """Return a point-in-time view with only the traffic and ad rows loaded before `cutoff`."""
        return self.staged_where(col("loaded_at") < as_utc(cutoff))

    def staged_where(self, condition: Column) -> Tables:
        """Return a copy with the traffic and ad tables filtered by `condition`."""
        return self.replacing(
            web_traffic=self["web_traffic"].where(condition),
            ad_spend=self["ad_spend"].where(condition),
        )

    def _open(self, name: str) -> DataFrame:
        schema = schemas.SCHEMAS_BY_TABLE[name]
        if name not in self._given:
            return self.spark.read.schema(schema).parquet(self._path(name))
        df = self._given[name]
        missing_fields = [
            field
            for field in StructType.fromDDL(schema)
            if field.name not in df.columns
        ]
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.parquet"
