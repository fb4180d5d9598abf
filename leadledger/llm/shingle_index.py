"""Prefix-filtering index that puts documents with similar shingle sets in a common bucket.

Under any global shingle order, two sets with Jaccard similarity t share a shingle within the first
1 - t fraction of each set (Chaudhuri, Ganti and Kaushik, 2006). Ordering rare shingles first means
most prefixes contain only unique shingles, so most documents are not assigned to any bucket.
Widely shared passages sort last and therefore do not create large buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, when

from leadledger.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from leadledger.llm.corpus import filter_by_id
from leadledger.llm.parcels import scatter, shard_of, iter_shard_records
from leadledger.llm.tasks import (
    Batches,
    repartition_by_index,
    map_batches,
    rebatch_by_text_size,
)
from leadledger.llm.words import TokenizedTexts
from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import materialize

SHARD_SHINGLES = 1 << 20

# Shingles in at least this many documents are ranked via a broadcast list, not sent to one shard.
FREQUENT_DOCUMENTS = 1000
MAX_FREQUENT_SHINGLES = 1 << 20

_FREQUENT_RANK = 1 << 48
_MIN_REPEATS_IN_BATCH = 3
_PROFILE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, shingle bigint, documents bigint"
)
_SHARED_SHINGLES_SCHEMA = "doc_id bigint, rank bigint, bucket bigint, shingles bigint"


@dataclass(frozen=True)
class ShingleIndex:
    """Equivalence classes of documents with identical shingle sets, and their candidate buckets.

    `members` holds each document's `n_shingles` and `class_id`, the minimum `doc_id` in its class.
    `buckets` has one row per class (`doc_id`) and `bucket`, with `n_shingles` and `remaining`, the
    number of shingles at or after that bucket in the global order.
    """

    members: DataFrame
    buckets: DataFrame


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    shingles, offsets = TokenizedTexts.of(texts).shingles(size)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def build_shingle_index(texts: DataFrame, size: int, percent: int) -> ShingleIndex:
    """Build the index for a Jaccard similarity of at least `percent`. Ids must be unique."""
    profile_df = materialize(
        map_batches(texts, partial(_profile_batches, size), _PROFILE_SCHEMA)
    )
    members_df = materialize(
        _assign_equivalence_classes(profile_df.where(col("n_shingles").isNotNull()))
    )
    duplicates_df = members_df.where(col("doc_id") != col("class_id"))
    distinct_df = filter_by_id(
        texts.where(col("doc_id").isNotNull()), duplicates_df, keep=False
    )

    num_shards = (
        members_df.agg(F.sum("n_shingles")).first()[0] or 0
    ) // SHARD_SHINGLES + 1
    frequent_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(profile_df)
    )
    postings_df = scatter(
        distinct_df,
        partial(_build_postings, size, frequent_shingles, num_shards),
        num_shards,
    )
    shared_df = map_batches(
        repartition_by_index(postings_df, "shard", num_shards),
        _bucket_shared_shingles,
        _SHARED_SHINGLES_SCHEMA,
    )

    rank_desc_window = Window.partitionBy("doc_id").orderBy(
        desc("rank"), desc("bucket")
    )
    buckets_df = (
        shared_df.groupBy("doc_id", "rank", "bucket")
        .agg(F.sum("shingles").alias("shingles"))
        .select(
            "doc_id",
            "bucket",
            F.sum("shingles").over(rank_desc_window).alias("remaining"),
        )
        .join(members_df.select("doc_id", "n_shingles"), "doc_id")
        .where(100 * col("remaining") >= percent * col("n_shingles"))
    )
    return ShingleIndex(members_df, materialize(buckets_df))


def _assign_equivalence_classes(docs: DataFrame) -> DataFrame:
    """Assign `class_id` by digest. Empty shingle sets are singletons; null ids get a null class."""
    representatives_df = (
        docs.where(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("doc_id").alias("copies"))
        .where(col("copies") > 1)
    )
    class_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
    return skew_join(docs, representatives_df, ["digest"], "left").select(
        "doc_id", "n_shingles", class_id.alias("class_id")
    )


def _find_frequent_shingles(profile_df: DataFrame) -> np.ndarray:
    """Return the most frequent shingles, rarest first. Affects shingle order, never the result."""
    counts_df = (
        profile_df.where(col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
        .where(col("documents") >= FREQUENT_DOCUMENTS)
    )
    top_df = counts_df.orderBy(desc("documents"), "shingle").limit(
        MAX_FREQUENT_SHINGLES
    )
    return top_df.toArrow()["shingle"].to_numpy()[::-1].copy()


def _profile_batches(size: int, batches: Batches) -> Iterator[tuple]:
    """Emit one row per document and one per shingle that recurs often enough within a batch."""
    for batch in rebatch_by_text_size(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], size)
        digests = [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        yield batch["doc_id"], np.diff(offsets), digests, *[pa.nulls(len(batch))] * 2

        shingles.sort()
        starts, counts = find_runs(shingles)
        recurring = np.flatnonzero(counts >= _MIN_REPEATS_IN_BATCH)
        frequency_columns = (
            shingles[starts[recurring]].view(np.int64),
            counts[recurring],
        )
        yield *[pa.nulls(len(recurring))] * 3, *frequency_columns


def _build_postings(
    size: int, frequent_shingles: Broadcast, num_shards: int, batches: Batches
) -> Iterator:
    """Emit a (shard, doc_id, token) posting for each shingle.

    A 32-bit token identifies a shingle within its shard; collisions only cause false positives.
    A frequent shingle's token is its index in the broadcast list, and its postings are sharded by
    document to avoid skew.
    """
    frequent_index = pd.Index(frequent_shingles.value)
    for batch in rebatch_by_text_size(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], size)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        shard_keys = shingles.view(np.int64)
        tokens = np.maximum(
            shard_keys & 0xFFFFFFFF, (shard_keys & 0xFFFFFF) + MAX_FREQUENT_SHINGLES
        )
        positions = frequent_index.get_indexer(shard_keys)
        hot_rows = np.flatnonzero(positions >= 0)
        shard_keys[hot_rows], tokens[hot_rows] = doc_ids[hot_rows], positions[hot_rows]
        yield np.stack([shard_of(shard_keys, num_shards), doc_ids, tokens])


def _bucket_shared_shingles(batches: Batches) -> Iterator[tuple]:
    """Drop single-document shingles and merge those with identical posting lists into one bucket."""
    for _, doc_ids, tokens in iter_shard_records(batches):
        sorted_keys = np.sort(tokens << 31 | np.arange(len(tokens)))
        tokens = sorted_keys >> 31
        doc_ids = doc_ids[sorted_keys & 0x7FFFFFFF]
        starts, counts = find_runs(tokens)
        is_shared = (counts > 1) | (tokens[starts] < MAX_FREQUENT_SHINGLES)
        starts = starts[is_shared]
        counts = counts[is_shared]
        tokens = tokens[starts]
        doc_ids = doc_ids[concat_ranges(starts, counts)]
        starts = lengths_to_offsets(counts)[:-1]

        is_hot = tokens < MAX_FREQUENT_SHINGLES
        ranks = np.where(is_hot, _FREQUENT_RANK + tokens, counts)
        doc_set_hashes = (
            np.add.reduceat(splitmix64(doc_ids), starts).view(np.int64) + counts
        )
        buckets, first_indices, shingle_counts = np.unique(
            np.where(is_hot, ranks, doc_set_hashes),
            return_index=True,
            return_counts=True,
        )
        repeat_per_doc = partial(np.repeat, repeats=counts[first_indices])
        bucket_doc_ids = doc_ids[
            concat_ranges(starts[first_indices], counts[first_indices])
        ]
        yield bucket_doc_ids, repeat_per_doc(ranks[first_indices]), repeat_per_doc(
            buckets
        ), repeat_per_doc(shingle_counts)
