"""Small synthetic corpora and a pure-Python reference tokenizer for testing the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÄÖ äö İ ß ΣΑΣ  no\u00a0break\u2028line \u3000 wide\u0085 \x1c x",
    "e\u0301 \u0301e 👩‍👩‍👧 世界，你好 \x00 nul\x00 <|endoftext|> it's  'll\n\n\n end \n",
    "x" * 5000,
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def random_words(seed: object, count: int, vocabulary: int = 100_000) -> list[str]:
    """Sample `count` synthetic words, some accented, uniformly from a vocabulary of the given size."""
    rng = random.Random(str(seed))
    syllables = ["ba", "ke", "li", "mo", "nu", "ré", "sa", "tü", "vo", "wi"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(count))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def replace_random_words(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of `words` with new words substituted at `num_edits` random positions."""
    positions = set(random.Random(str(seed)).sample(range(len(words)), num_edits))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with each of `extra_columns` set to the literal "own"."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return df.select("*", *[lit("own").alias(name) for name in extra_columns])


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
