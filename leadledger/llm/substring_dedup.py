"""Remove passages that are exact or near duplicates of passages in earlier documents.

1. Build compact windows for each text and drop those whose signature is unique to one document.
2. Assign each signature to a bucket (the `place` column) keyed by its minimum `doc_id`. The many
   signatures of a copied passage then share a bucket, so its text is shuffled once, as a segment.
3. Within each bucket, an interval join finds passages where enough windows of two segments collide,
   and these are verified token by token. `passage_tiles` splits large buckets into bounded tiles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
)

from leadledger.llm import compact_windows
from leadledger.llm.arrays import (
    merge_spans,
    splitmix64,
    lengths_to_offsets,
    replace_spans,
    find_runs,
)
from leadledger.llm.compact_windows import PassageRule
from leadledger.llm.corpus import (
    broadcast_lists_if_small,
    deduplicate_by_id,
    estimate_text_bytes,
    select_id_and_text,
)
from leadledger.llm.parcels import scatter, shard_of, iter_shard_records
from leadledger.llm.passage_tiles import PIECES_SCHEMA, find_repeats
from leadledger.llm.tasks import (
    Batches,
    with_computed_columns,
    repartition_by_index,
    map_batches,
    rebatch_by_text_size,
)
from leadledger.llm.words import TokenizedTexts
from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import materialize

SHARD_BYTES = 8 << 20

_WINDOWS_SCHEMA = "doc_id bigint, signature bigint, start int, stop int"
_RESULT_SCHEMA = (
    "n_words bigint, n_removed_words bigint, spans array<struct<start: bigint, end: bigint>>,"
    " source_ids array<bigint>, clean_text string"
)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages from each document that also occur in a document with a lower id.

    Text is split on ASCII whitespace and A-Z is lowercased. All exact duplicates of at least
    `min_words` words are removed. A near duplicate from any earlier document is removed if it has
    enough MinHash collisions and passes the similarity check. Duplicates within a single document
    are kept. Adds these columns, replacing any with the same names:

        n_words, n_removed_words    total and removed word counts
        spans                       removed spans, as (start, end) in code points
        source_ids                  sorted ids of earlier documents that together cover the spans
        clean_text                  the text with the spans removed

    Null, empty or short text is left unchanged, as are rows with a null id. Long text is never
    truncated. Rows are deduplicated by id, keeping the one with the greatest text. Empty input
    returns no rows.
    """
    docs = deduplicate_by_id(docs)
    texts_df = select_id_and_text(docs)
    routes_df = broadcast_lists_if_small(
        _build_routes(materialize(_find_shared_windows(texts_df, rule)), rule), "routes"
    )
    segments_df = materialize(
        map_batches(
            texts_df.join(routes_df, "doc_id"), _extract_segments, PIECES_SCHEMA
        )
    )

    repeats_agg = flatten(collect_set(array("start", "end", "source_id"))).alias(
        "repeats"
    )
    repeats_df = find_repeats(segments_df, rule).groupBy("doc_id").agg(repeats_agg)
    repeats_df = broadcast_lists_if_small(repeats_df, "repeats")
    annotated_df = docs.drop("spans").alias("doc")
    annotated_df = annotated_df.join(
        repeats_df.alias("found"), expr("doc.doc_id = found.doc_id"), "left"
    )
    annotated_df = annotated_df.select("doc.*", col("found.repeats").alias("spans"))
    cleaned_df = with_computed_columns(
        annotated_df, _remove_repeated_spans, _RESULT_SCHEMA, "text", "spans"
    )
    return cleaned_df.withColumn("clean_text", coalesce("clean_text", "text"))


def _find_shared_windows(texts_df: DataFrame, rule: PassageRule) -> DataFrame:
    num_shards = estimate_text_bytes(texts_df) // SHARD_BYTES + 1
    # A window's shard depends on its batch, so sort to keep task retries deterministic.
    sorted_df = texts_df.where(col("doc_id").isNotNull()).sortWithinPartitions("doc_id")
    sharded_df = scatter(
        sorted_df, partial(_shard_windows, rule, num_shards), num_shards
    )
    return map_batches(
        repartition_by_index(sharded_df, "shard", num_shards),
        _drop_unshared_windows,
        _WINDOWS_SCHEMA,
    )


def _build_routes(windows_df: DataFrame, rule: PassageRule) -> DataFrame:
    """Build each document's `routes`: the bucket and start and end word offsets of each segment."""
    buckets_df = windows_df.groupBy("signature").agg(F.min("doc_id").alias("place"))
    windows_agg = flatten(collect_list(array("place", "start", "stop"))).alias(
        "windows"
    )
    doc_windows_df = (
        skew_join(windows_df, buckets_df, ["signature"])
        .groupBy("doc_id")
        .agg(windows_agg)
    )
    return map_batches(
        doc_windows_df,
        partial(_merge_windows, rule),
        "doc_id bigint, routes array<bigint>",
    )


def _shard_windows(
    rule: PassageRule, num_shards: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Shard windows by signature so each shard can detect which signatures are shared.

    If a signature is already shared within the batch, only its first window goes to that shard and
    the rest are sharded by document. This limits skew from a hot signature to one record per batch.
    """
    for batch in rebatch_by_text_size(batches):
        shingles = TokenizedTexts.of(batch["text"]).shingles(rule.shingle_words)
        windows = compact_windows.build_compact_windows(*shingles, rule)
        order = np.argsort(windows.texts, kind="stable")
        rows, signatures, starts, stops, _ = (field[order] for field in windows)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        is_shared, is_first = _flag_shared_signatures(signatures, doc_ids)
        shard_ids = shard_of(
            np.where(is_shared & ~is_first, doc_ids, signatures), num_shards
        )
        yield np.stack(
            [shard_ids, doc_ids, signatures, starts, stops - starts, is_shared]
        )


def _drop_unshared_windows(batches: Batches) -> Iterator[list]:
    for _, doc_ids, signatures, starts, widths, known_shared in iter_shard_records(
        batches
    ):
        is_shared = _flag_shared_signatures(signatures, doc_ids)[0] | (known_shared > 0)
        yield [
            field[is_shared] for field in (doc_ids, signatures, starts, starts + widths)
        ]


def _flag_shared_signatures(
    signatures: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-window masks: signature is in multiple documents, and is its first occurrence."""
    _, first_indices, inverse = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    is_shared = np.zeros(len(first_indices), bool)
    is_shared[inverse[doc_ids != doc_ids[first_indices][inverse]]] = True
    return is_shared[inverse], first_indices[inverse] == np.arange(len(signatures))


def _unpack_triples(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Unpack lists of flattened triples into a row index array and three value arrays."""
    counts = lists.value_lengths().fill_null(0).to_numpy() // 3
    return (
        np.repeat(np.arange(len(lists)), counts),
        *lists.flatten().to_numpy().reshape(-1, 3).T,
    )


def _merge_windows(rule: PassageRule, batches: Batches) -> Iterator[tuple]:
    """Merge windows in the same bucket, including neighbouring context to match longer passages."""
    for batch in batches:
        rows, buckets, starts, stops = _unpack_triples(batch["windows"])
        windows = np.stack([starts, stops, stops + rule.min_tokens - 1])
        window_indices, starts, ends = compact_windows.find_context_spans(
            rows, windows, rule.min_collisions
        )
        group_keys = (
            rows[window_indices] << 32
            | np.unique(buckets[window_indices], return_inverse=True)[1]
        )
        _, first_indices, groups = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        spans = np.stack([starts, ends, ends])
        groups, starts, ends, *_ = compact_windows.find_colliding_passages(
            groups, spans, spans, 1
        )

        representatives = window_indices[first_indices[groups]]
        routes = np.column_stack(
            [buckets[representatives], starts, ends + rule.shingle_words - 1]
        )
        run_starts, counts = find_runs(rows[representatives])
        route_lists = pa.LargeListArray.from_arrays(
            3 * lengths_to_offsets(counts), routes.ravel()
        )
        yield batch["doc_id"].take(rows[representatives[run_starts]]), route_lists


def _extract_segments(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_text_size(batches):
        words, (rows, buckets, starts, ends) = TokenizedTexts.of(
            batch["text"]
        ), _unpack_triples(batch["routes"])
        word_offsets, data = words.offsets[rows], words.data.tobytes()
        byte_starts, byte_ends = (
            words.starts[word_offsets + starts],
            words.ends[word_offsets + ends - 1],
        )
        texts = [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
        # Seed by occurrence so identical segments in one document are not treated as duplicates.
        hashes, occurrences = [], Counter()
        for segment in zip(rows.tolist(), buckets.tolist(), texts):
            hashes.append(xxhash.xxh3_64_intdigest(segment[2], occurrences[segment]))
            occurrences[segment] += 1
        content_keys = (np.array(hashes, np.uint64) + splitmix64(buckets.copy())).view(
            np.int64
        )
        yield buckets, content_keys, batch["doc_id"].take(
            rows
        ), starts, ends, byte_ends - byte_starts, texts


def _remove_repeated_spans(texts: pa.Array, repeats: pa.Array) -> tuple:
    words = TokenizedTexts.of(texts)
    removed_counts = [0] * len(texts)
    clean_texts = [None] * len(texts)
    spans = [[]] * len(texts)
    sources = [[]] * len(texts)
    rows, *fields = _unpack_triples(repeats)
    starts, ends, source_ids = (field.tolist() for field in fields)
    for run_start, count in zip(*find_runs(rows)):
        row = rows[run_start]
        row_slice = slice(run_start, run_start + count)
        word_starts, word_ends = (
            np.array(merge_spans(zip(starts[row_slice], ends[row_slice]))).T
            + words.offsets[row]
        )
        bounds = np.column_stack([words.starts[word_starts], words.ends[word_ends - 1]])
        removed_counts[row] = (word_ends - word_starts).sum()
        bounds = words.code_points(row, bounds - words.text_starts[row])
        spans[row] = list(map(tuple, bounds.tolist()))
        sources[row] = sorted(set(source_ids[row_slice]))
        clean_texts[row] = replace_spans(texts[row].as_py(), spans[row], "")
    return words.counts, removed_counts, spans, sources, clean_texts
