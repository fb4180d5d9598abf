"""Count tokens per document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from leadledger.llm.encoding import encoder_for
from leadledger.llm.tasks import with_computed_columns


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens > limit`) columns.

    An Arrow UDF tokenizes batches bounded by byte size, splitting long texts at safe boundaries,
    and returns only the counts. No shuffle is needed. Every executor must be able to read
    `tokenizer_path`.

    Null or empty text has 0 bytes and 0 tokens. Rows are processed independently of their ids, and
    empty input returns no rows. Existing columns with the three output names are replaced; all
    others are preserved.
    """
    counts_df = with_computed_columns(
        docs,
        lambda texts: [encoder_for(tokenizer_path).lengths(texts)],
        "n_tokens bigint",
        "text",
    )
    return counts_df.withColumns(
        {
            "n_bytes": coalesce(octet_length("text"), lit(0)).cast("bigint"),
            "over_limit": col("n_tokens") > limit,
        }
    )
