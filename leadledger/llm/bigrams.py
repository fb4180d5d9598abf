"""Count bigrams in evenly sized shards.

Text is split on ASCII whitespace, A to Z are lowercased, and one END token is appended. The first
token of a bigram is the context and the second is the target (the `dishes` fields).

A bigram is sharded by its rare word, preferring the context, or by its combined key if both words
are common. Common words therefore cannot cause skew, and each shard only needs its own rare words
plus the fixed-size common vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadledger.llm import parcels
from leadledger.llm.arrays import splitmix64, find_runs
from leadledger.llm.tasks import (
    Batches,
    repartition_by_index,
    map_batches,
    rebatch_by_text_size,
)
from leadledger.llm.words import TokenizedTexts
from leadledger.storage.scratch import release_materialized, materialize

# END also serves as the context of a text's first word.
END_CODE = 0

_CODE_BITS = 18
MAX_SHORT_CODES = 1 << _CODE_BITS

_SIGN_BIT = -(1 << 63)
_MAX_BUFFERED_WORDS = 1 << 20


class BigramCounts(NamedTuple):
    """Distinct bigrams and their counts.

    `further_tables` is the number of additional Chinese restaurant process tables, summed over
    all samples.
    """

    contexts: np.ndarray
    dishes: np.ndarray
    counts: np.ndarray
    further_tables: np.ndarray


@dataclass(frozen=True)
class Codebook:
    """Map words to integer codes and bigrams to shards.

    Words in `common` get codes starting at 1. Other words use their hash with the sign bit set.
    """

    common: np.ndarray
    shards: int
    tokens: int
    dishes: int

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.common)

    def tokens_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context code, target code and text index of each token."""
        words = TokenizedTexts.of(texts)
        hashes = words.hashes.view(np.int64)
        indices = self._places.get_indexer(hashes)
        codes = np.where(indices < 0, hashes | _SIGN_BIT, indices + 1)
        targets = np.insert(codes, words.offsets[1:], END_CODE)
        return (
            np.roll(targets, 1),
            targets,
            np.repeat(np.arange(len(texts)), words.counts + 1),
        )

    def shard_of(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the shard of each bigram."""
        key = np.where(targets < 0, targets, common_bigram_keys(contexts, targets))
        return parcels.shard_of(np.where(contexts < 0, contexts, key), self.shards)


def common_bigram_keys(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Pack each bigram's codes into one key, which is negative unless both words are common."""
    return contexts << _CODE_BITS | targets | contexts & _SIGN_BIT


def bigram_keys(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return one integer key per bigram.

    Bigrams with a rare context, and those with only a rare target, sort into separate key ranges.
    """
    keys = common_bigram_keys(contexts, targets)
    rare = np.flatnonzero(keys < 0)
    hashes = splitmix64(splitmix64(contexts[rare]).view(np.int64) + targets[rare]) >> 2
    keys[rare] = (
        _SIGN_BIT | (contexts[rare] < 0).astype(np.int64) << 62 | hashes.view(np.int64)
    )
    return keys


def build_codebook(
    texts: DataFrame, num_short_codes: int, tokens_per_shard: int
) -> Codebook:
    """Count all words to choose the number of shards and the common vocabulary."""
    partial_counts = map_batches(texts, _count_words, "word bigint, count bigint")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    counts, num_words = count_histogram(vocabulary.withColumn("items", lit(1)))
    common = vocabulary.where(
        col("count") > find_count_cutoff(counts, num_words, num_short_codes - 1)
    ).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()
    release_materialized(vocabulary)
    num_texts = texts.count()
    num_tokens = num_texts + int(counts @ num_words)
    return Codebook(
        common,
        num_tokens // tokens_per_shard + 1,
        num_tokens,
        bool(num_texts) + int(num_words.sum()),
    )


def count_histogram(counts_df: DataFrame) -> list[np.ndarray]:
    """Return the distinct `count` values in descending order and the sum of `items` for each.

    N tokens produce fewer than sqrt(2 N) distinct counts, so the result is small enough to collect.
    """
    histogram = counts_df.groupBy("count").agg(F.sum("items")).toArrow()
    return [
        column.to_numpy() for column in histogram.sort_by([("count", "descending")])
    ]


def find_count_cutoff(counts: np.ndarray, num_items: np.ndarray, max_items: int) -> int:
    """Return the smallest count exceeded by at most `max_items` items of a histogram."""
    return int(counts[np.cumsum(num_items) > max_items].max(initial=0))


def count_bigrams(texts: DataFrame, codebook: Broadcast) -> DataFrame:
    """Return one row per `shard` with packed BigramCounts for `single` and `repeated` bigrams."""
    num_shards = codebook.value.shards
    partial_counts = parcels.scatter(
        texts, partial(_count_partition_bigrams, codebook), num_shards
    )
    schema = "shard int, single binary, repeated binary"
    return materialize(
        map_batches(
            repartition_by_index(partial_counts, "shard", num_shards),
            _merge_bigram_counts,
            schema,
        )
    )


def _count_words(batches: Batches) -> Iterator[tuple]:
    words, counts = empty = np.empty((2, 0), np.int64)
    for batch in rebatch_by_text_size(batches):
        hashes = np.sort(TokenizedTexts.of(batch["text"]).hashes.view(np.int64))
        starts, batch_counts = find_runs(hashes)
        words = np.append(words, hashes[starts])
        counts = np.append(counts, batch_counts)
        order = np.argsort(words, kind="stable")
        starts, _ = find_runs(words[order])
        words = words[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
        if len(words) > _MAX_BUFFERED_WORDS:
            yield words, counts
            words, counts = empty
    yield words, counts


def _sum_by_bigram(
    contexts: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the context, target and total count of each distinct bigram, sorted by key."""
    keys = bigram_keys(contexts, targets)
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    unique_indices = order[starts]
    return np.stack(
        [
            contexts[unique_indices],
            targets[unique_indices],
            np.add.reduceat(counts[order], starts),
        ]
    )


def _count_partition_bigrams(
    codebook: Broadcast, batches: Batches
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_text_size(batches):
        contexts, targets, _ = codebook.value.tokens_of(batch["text"])
        contexts, targets, _ = totals = _sum_by_bigram(
            contexts, targets, np.ones_like(targets)
        )
        yield parcels.build_sharded_block(
            codebook.value.shard_of(contexts, targets), totals
        )


def _merge_bigram_counts(batches: Batches) -> Iterator[tuple]:
    for shard_parcels in parcels.iter_parcels_by_shard(batches):
        totals = np.empty((3, 0), np.int64)
        for shard_ids, *partial_counts in parcels.iter_record_blocks(shard_parcels):
            totals = _sum_by_bigram(*np.hstack([totals, partial_counts]))
        bigrams = BigramCounts(
            *totals, further_tables=np.zeros(totals.shape[1], np.int64)
        )
        block = parcels.build_sharded_block(shard_ids[0], bigrams)
        is_singleton = bigrams.counts == 1
        yield shard_ids[:1], [parcels.pack(block[:, is_singleton])], [
            parcels.pack(block[:, ~is_singleton])
        ]
