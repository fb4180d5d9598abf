"""Predefined queries, each taking a Spark session and a directory of input tables.

Queries that write also take `output_dir`, the warehouse root, which defaults to a new directory
under spark.checkpoint.dir. Date-dependent queries also take `as_of`. Each query with an exact
result has a DuckDB reference statement alongside it, which the tests compare it against.
"""

from datetime import datetime, timezone

# Default reporting timestamp for date-dependent queries.
AS_OF = datetime(2026, 6, 8, 12, tzinfo=timezone.utc)
