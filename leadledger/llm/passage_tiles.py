"""Partition pieces that share signatures into size-bounded tiles and search each tile for repeats.

Identical pieces in a bucket (`place`) are deduplicated by their hash (`wording`). A bucket that
fits in one tile needs a single search. An oversized bucket is split into bands, and each band is
first searched on its own. Only pieces that could still lose a word then probe other bands: first
those where their tokens occur earliest and, if still unresolved, all the rest. Pairs of pieces are
never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from leadledger.llm.arrays import splitmix64, lengths_to_offsets
from leadledger.llm.compact_windows import PassageRule, find_candidate_spans
from leadledger.llm.passage_search import TileSearch
from leadledger.llm.tasks import Batches, make_arrow_udf, map_batches, rebatch_by_group
from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import materialize

TILE_BYTES = 1 << 20

# A piece is the word range [`start`, `end`). `wording` hashes those words and the bucket (`place`).
PIECES_SCHEMA = "place bigint, wording bigint, doc_id bigint, start int, end int, size int, text binary"

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SEARCH_RESULT_SCHEMA = """
    wording bigint, doc_id bigint, start int, band int, bands int,
    repeats array<struct<start: int, end: int, source_id: bigint>>, new_tokens array<bigint>
"""


def find_repeats(pieces: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the `doc_id`, `start`, `end` and `source_id` of each repeated passage.

    `pieces` should be materialized and match PIECES_SCHEMA.
    """
    first = F.min(struct("doc_id", "start", "place", "size", "text")).alias("first")
    unique_pieces = materialize(
        pieces.groupBy("wording").agg(first).select("wording", "first.*")
    )
    originals = unique_pieces.select("wording", col("doc_id").alias("source_id"))
    duplicates = skew_join(pieces, originals, ["wording"]).where("source_id < doc_id")

    oversized = materialize(
        unique_pieces.groupBy("place")
        .agg(_tile_count().alias("bands"))
        .where("bands > 1")
    )
    banded = skew_join(unique_pieces, oversized, ["place"], "left").fillna({"bands": 1})
    banded = banded.withColumn("band", pmod("wording", "bands").cast("int"))
    results = materialize(
        _run_tile_search(
            _assign_tile_role(banded, lit(0), seeks=True, offers=True), rule
        )
    )
    repeats = duplicates.select("doc_id", "start", "end", "source_id").union(
        _explode_repeats(results)
    )
    if oversized.isEmpty():
        return repeats

    queries = _compute_target_spans(results.where("bands > 1"), rule)
    all_bands = sequence(lit(0), col("bands") - 1)
    for bands in ("likely_bands", array_except(all_bands, "likely_bands")):
        queries = materialize(_filter_unresolved_queries(queries, repeats))
        if queries.isEmpty():
            break
        probes = queries.select("wording", "covered", explode(bands).alias("visited"))
        repeats = repeats.union(
            materialize(_probe_bands(probes, banded.where("bands > 1"), rule))
        )
    return repeats


def _tile_count() -> Column:
    return ceil(F.sum("size") / TILE_BYTES).cast("int")


def _assign_tile_role(
    pieces: DataFrame, salt: Column, seeks: bool, offers: bool
) -> DataFrame:
    return pieces.withColumn("lane", salt).select(
        xxhash64("place", "band", col("lane").cast("int")).alias("tile"),
        *("place", "band", "bands", "wording", "doc_id", "start", "text"),
        (lit(None).cast(_SPANS_TYPE) if offers else col("covered")).alias("covered"),
        lit(seeks).alias("seeks"),
        lit(offers).alias("offers"),
    )


def _run_tile_search(pieces: DataFrame, rule: PassageRule) -> DataFrame:
    # The search is expensive relative to its input size, so AQE must not coalesce these partitions.
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = pieces.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "doc_id", "start"
    )
    return map_batches(
        tiles, partial(_search_tiles, rule, TILE_BYTES), _SEARCH_RESULT_SCHEMA
    )


def _explode_repeats(results: DataFrame) -> DataFrame:
    return results.select("doc_id", inline("repeats"))


def _compute_target_spans(results: DataFrame, rule: PassageRule) -> DataFrame:
    """Compute each piece's target spans (`goals`), which could match earlier pieces in its bucket.

    A band emits a token only where it first occurs, so a hot token has one row per band.
    """
    tokens = results.select(
        "wording", "doc_id", "band", posexplode("new_tokens").alias("number", "token")
    ).where(isnotnull("token"))
    first = F.min(struct("doc_id", "band")).over(Window.partitionBy("token"))
    cross_band_matches = (
        tokens.withColumn("first", first)
        .where("first.doc_id < doc_id")
        .groupBy("wording")
        .agg(
            collect_list("number").alias("numbers"),
            collect_set("first.band").alias("firsts"),
        )
    )
    flagged = results.withColumn("is_older", transform("new_tokens", isnull))
    spans_udf = make_arrow_udf(
        results.sparkSession, partial(_find_matchable_spans, rule), _SPANS_TYPE
    )
    return flagged.join(cross_band_matches, "wording", "left").select(
        "wording",
        "doc_id",
        "bands",
        coalesce("firsts", array()).alias("likely_bands"),
        spans_udf("is_older", "numbers", "start").alias("goals"),
    )


def _filter_unresolved_queries(queries: DataFrame, repeats: DataFrame) -> DataFrame:
    """Refresh `covered` from each document's repeats and keep queries with an uncovered target."""

    def extend_coverage(covered_end: Column, span: Column) -> Column:
        return when(
            span["start"] <= covered_end, greatest(covered_end, span["end"])
        ).otherwise(covered_end)

    def is_unresolved(target: Column) -> Column:
        covered_end = aggregate("covered", target["start"], extend_coverage)
        return coalesce(covered_end, target["start"]) < target["end"]

    covered = sort_array(collect_set(struct("start", "end"))).alias("covered")
    with_coverage = queries.drop("covered").join(
        repeats.groupBy("doc_id").agg(covered), "doc_id", "left"
    )
    return with_coverage.where(exists("goals", is_unresolved))


def _probe_bands(probes: DataFrame, banded: DataFrame, rule: PassageRule) -> DataFrame:
    """Search the probed bands, salting the queries into tiles and replicating the band per salt."""
    queries = banded.join(probes, "wording").where("visited != band")
    queries = queries.withColumn("band", col("visited"))
    salt_counts = materialize(
        queries.groupBy("place", "band").agg(_tile_count().alias("lanes"))
    )
    queries, sources = (
        skew_join(side, salt_counts, ["place", "band"]) for side in (queries, banded)
    )
    queries = _assign_tile_role(
        queries, pmod(xxhash64("wording"), "lanes"), seeks=True, offers=False
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    sources = _assign_tile_role(sources, all_salts, seeks=False, offers=True)
    return _explode_repeats(_run_tile_search(queries.union(sources), rule))


def _search_tiles(rule: PassageRule, limit: int, batches: Batches) -> Iterator[tuple]:
    """Yield each query's repeats and, in its own band of an oversized bucket, its first-seen tokens."""
    for pieces in rebatch_by_group(batches, "tile", limit):
        search = TileSearch(pieces, rule)
        matches = search.repeats()
        rows, starts, ends, sources = matches[:, np.argsort(matches[0], kind="stable")]
        piece_starts = pieces["start"].to_numpy()[rows]
        doc_ids = pieces["doc_id"].to_numpy()
        fields = {
            "start": piece_starts + starts,
            "end": piece_starts + ends,
            "source_id": doc_ids[sources],
        }
        repeats = _to_struct_lists(rows, len(pieces), fields)

        is_oversized = pc.greater(pieces["bands"], 1)
        emits_tokens = pc.and_(pc.and_(pieces["seeks"], pieces["offers"]), is_oversized)
        emits_tokens = emits_tokens.to_numpy(zero_copy_only=False)
        token_idx = np.flatnonzero(emits_tokens[search.owners])
        tokens = (
            search.tokens[token_idx]
            + splitmix64(pieces["place"].to_numpy())[search.owners[token_idx]]
        )
        new_tokens = pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.diff(search.offsets) * emits_tokens),
            pa.array(tokens.view(np.int64), mask=search.is_older[token_idx]),
        )
        names = "wording", "doc_id", "start", "band", "bands"
        columns = *(pieces[name] for name in names), repeats, new_tokens
        yield [column.filter(pieces["seeks"]) for column in columns]


def _find_matchable_spans(
    rule: PassageRule,
    is_older: pa.Array,
    cross_band_positions: pa.Array,
    piece_starts: pa.Array,
) -> pa.Array:
    seen_earlier = is_older.flatten().to_numpy(zero_copy_only=False, writable=True)
    offsets = lengths_to_offsets(is_older.value_lengths().to_numpy())
    piece_idx = pc.list_parent_indices(cross_band_positions).to_numpy()
    seen_earlier[offsets[piece_idx] + cross_band_positions.flatten().to_numpy()] = True
    first, last = find_candidate_spans(seen_earlier, offsets, rule)
    rows = np.searchsorted(offsets, first, "right") - 1
    shifts = piece_starts.to_numpy()[rows] - offsets[rows]
    spans = {"start": first + shifts, "end": last + shifts + rule.shingle_words}
    return _to_struct_lists(rows, len(piece_starts), spans)


def _to_struct_lists(
    rows: np.ndarray, num_rows: int, fields: dict[str, np.ndarray]
) -> pa.Array:
    """Build a list of structs for each of `num_rows` rows. `fields` must be sorted by row index."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=num_rows)), structs
    )
