"""Exact Jaccard similarity self-join of documents on their word shingle sets.

Each bucket of the shingle index is partitioned into bands of similar set sizes, and each band into
tiles of bounded size. Within a tile, each set is represented by a bitmap in which every shingle
toggles one bit. The Hamming distance between two bitmaps never exceeds the size of the sets'
symmetric difference, so a popcount gives an upper bound on the overlap (Sandes, Teodoro and Melo,
"Bitmap filter", 2020). Only pairs that pass this filter are verified by intersecting their sorted
arrays. Shingles are compared by their 64-bit hashes.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size yields one shingle containing all its words. A null or blank text has no shingles and matches
nothing. Rows are deduplicated by id, keeping the greatest text. Rows with a null id match nothing
and belong to no class. Texts are never truncated. Empty input produces empty results. Other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from leadledger.llm.arrays import to_binary_array, find_sorted, to_utf8_buffer
from leadledger.llm.corpus import filter_by_id, deduplicate_by_id, select_id_and_text
from leadledger.llm.link_graph import connected_components
from leadledger.llm.shingle_index import build_shingle_index, compute_shingle_sets
from leadledger.llm.tasks import (
    Batches,
    with_computed_columns,
    map_batches,
    rebatch_by_text_size,
)
from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import materialize

_BITS_PER_SHINGLE = 4
_MAX_BITMAP_BITS = 1 << 16
_BAND_KEYS = ["bucket", "band"]
_TILE_MEMBER_COLUMNS = (
    "doc_id",
    "label",
    "n_shingles",
    "remaining",
    "at_home",
    "probes",
    "bitmap",
)


@dataclass(frozen=True)
class JoinSettings:
    """Jaccard join settings. Two sets match if 100 * intersection >= `percent` * union.

    `tile_side` and `crowded_bucket` only affect performance, not the results.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_side: int = 1024
    crowded_bucket: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.tile_side) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and sizes must be positive"
            )


class JaccardJoin:
    """Jaccard self-join of a corpus. The constructor builds and materializes the index."""

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        texts = deduplicate_by_id(select_id_and_text(docs))
        index = build_shingle_index(texts, settings.shingle_words, settings.percent)
        candidate_docs = filter_by_id(texts, index.buckets.select("doc_id").distinct())
        signature_fn = partial(_compute_signatures, settings.shingle_words)
        self._settings = settings
        self._buckets = index.buckets
        self._members = index.members
        self._sets = materialize(
            map_batches(
                candidate_docs,
                signature_fn,
                "doc_id bigint, shingles binary, bitmap binary",
            )
        )

    def members(self) -> DataFrame:
        """Return each document's `n_shingles` and `class_id`, the minimum id with the same set."""
        return self._members

    def links(self) -> DataFrame:
        """Return each matching class pair once (`left` < `right`) with `n_common` and `n_union`."""
        return self._verified(
            self._candidates(self._buckets.withColumn("label", col("doc_id")))
        )

    def link_counts(self) -> DataFrame:
        """Return the members with `n_links`, the number of other documents each one matches."""
        sizes = self._members.groupBy("class_id").agg(count("class_id").alias("size"))
        edges = self.links().selectExpr(
            "stack(2, left, right, right, left) AS (own, class_id)"
        )
        neighbour_sizes = skew_join(edges, sizes, ["class_id"]).select(
            col("own").alias("class_id"), "size"
        )
        n_links = greatest(F.sum("size") - 1, lit(0)).alias("n_links")
        counts = neighbour_sizes.union(sizes).groupBy("class_id").agg(n_links)
        return skew_join(self._members, counts, ["class_id"])

    def components(self) -> DataFrame:
        """Return the members with `component_id`, the minimum id in their connected component.

        Links within a known component are redundant, so the sets in a large bucket are first
        compared with the bucket's centre, and the tile comparison skips pairs that are already
        connected. This makes the cost of a large near-duplicate cluster linear in its size
        instead of quadratic.
        """
        centre_links = materialize(self._verified(self._pairs_with_centres()))
        labelled = self._buckets.join(
            connected_components(centre_links), "doc_id", "left"
        ).withColumn("label", coalesce("label", "doc_id"))
        labels = connected_components(
            centre_links.union(self._verified(self._candidates(labelled)))
        )
        class_labels = labels.withColumnRenamed("doc_id", "class_id")
        component_id = coalesce("label", "class_id").alias("component_id")
        return skew_join(self._members, class_labels, ["class_id"], "left").select(
            "doc_id", "n_shingles", component_id, "class_id"
        )

    def _pairs_with_centres(self) -> DataFrame:
        """Pair each set in a large bucket with the bucket's centre.

        The centre is the set with the smallest fraction of shingles rarer than the bucket's.
        """
        rarer_fraction = 1 - col("remaining") / col("n_shingles")
        centres = (
            self._buckets.groupBy("bucket")
            .agg(
                count("*").alias("sets"),
                F.min(struct(rarer_fraction, "doc_id")).alias("centre"),
            )
            .where(col("sets") > self._settings.crowded_bucket)
        )
        pairs = skew_join(self._buckets, centres, ["bucket"])
        return pairs.selectExpr("doc_id AS left", "centre.doc_id AS right").where(
            "left != right"
        )

    def _candidates(self, labelled: DataFrame) -> DataFrame:
        """Return pairs with different labels that share a tile and pass the bitmap filter."""
        # Matching sets are in the same or adjacent bands, so replicate each set to the band below.
        band_ratio = 100 / self._settings.percent + 0.01
        primary_band = floor(log("n_shingles") / math.log(band_ratio))
        banded = materialize(
            labelled.withColumn(
                "band", explode(array(primary_band, primary_band - 1))
            ).withColumn("at_home", col("band") == primary_band)
        )
        tile_members = (
            skew_join(
                banded,
                _compute_band_grids(banded, self._settings.tile_side),
                _BAND_KEYS,
            )
            .join(self._sets.select("doc_id", "bitmap"), "doc_id")
            .select("*", inline(_assign_tiles()))
        )
        tiles = tile_members.groupBy(*_BAND_KEYS, "row", "column").agg(
            collect_list(struct(*_TILE_MEMBER_COLUMNS)).alias("seats")
        )
        generate_pairs = partial(_generate_candidate_pairs, self._settings.percent)
        return map_batches(
            tiles.select("seats"), generate_pairs, "left bigint, right bigint"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct()
        for side in ("left", "right"):
            sets = self._sets.selectExpr(f"doc_id AS {side}", f"shingles AS {side}_set")
            pairs = skew_join(pairs, sets, [side])
        schema = "n_common bigint, n_union bigint"
        return (
            with_computed_columns(
                pairs, _compute_overlap_sizes, schema, "left_set", "right_set"
            )
            .where(100 * col("n_common") >= self._settings.percent * col("n_union"))
            .select("left", "right", "n_common", "n_union")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        JaccardJoin(docs, settings).components().where("doc_id != component_id")
    )
    return filter_by_id(docs, duplicates, keep=False)


def build_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a set's bitmap as 64-bit words. The width is a power of two that grows with the set."""
    target_bits = min(max(_BITS_PER_SHINGLE * len(shingles), 64), _MAX_BITMAP_BITS)
    width = 1 << (target_bits - 1).bit_length()
    toggle_counts = np.bincount(shingles.view(np.int64) & width - 1, minlength=width)
    return np.packbits(toggle_counts & 1).view(np.uint64)


def fold_bitmap(bitmap: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold a bitmap to `n_words` words, giving the same set's bitmap at that width."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, n_words))


def _compute_band_grids(banded: DataFrame, tile_side: int) -> DataFrame:
    """Compute the tile grid dimensions for each band that has pairs to compare.

    Grid columns cover all sets in the band. Grid rows cover only the sets that do not have its
    most frequent label, `bulk`.
    """
    label_counts = banded.groupBy(*_BAND_KEYS, "label").agg(
        count("*").alias("sets"), bool_or("at_home").alias("at_home")
    )
    return (
        label_counts.groupBy(*_BAND_KEYS)
        .agg(
            F.max(struct("sets", "label"))["label"].alias("bulk"),
            ceil((F.sum("sets") - F.max("sets")) / tile_side).alias("rows"),
            ceil(F.sum("sets") / tile_side).alias("columns"),
            bool_or("at_home").alias("inhabited"),
        )
        .where("inhabited AND rows > 0")
    )


def _assign_tiles() -> Column:
    """Assign each set to every tile in its grid column.

    Sets without the `bulk` label are also assigned to every tile in their row, as the probe side.
    """

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("probes")
        )

    row, column = (pmod(xxhash64("doc_id"), col(size)) for size in ("rows", "columns"))
    rows, columns = (sequence(lit(0), col(size) - 1) for size in ("rows", "columns"))
    build_tiles = transform(rows, lambda i: make_tile(i, column, False))
    probe_tiles = transform(columns, lambda j: make_tile(row, j, True))
    return when(col("label") == col("bulk"), build_tiles).otherwise(
        concat(build_tiles, probe_tiles)
    )


def _compute_signatures(size: int, batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_text_size(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], size)
        bitmaps = [
            build_bitmap(hashes).tobytes()
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        yield batch["doc_id"], to_binary_array(shingles, offsets), bitmaps


def _generate_candidate_pairs(percent: int, batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        tiles = batch["seats"]
        *metadata, bitmaps = tiles.flatten().flatten()
        metadata = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in metadata]
        )
        bitmaps = _binary_to_uint64_arrays(bitmaps)
        offsets = tiles.offsets.to_numpy()
        buffer, buffer_size = [], 0
        for start, end in zip(offsets - offsets[0], offsets[1:] - offsets[0]):
            buffer.append(
                _find_tile_candidates(
                    metadata[:, start:end], bitmaps[start:end], percent
                )
            )
            buffer_size += buffer[-1].size
            if buffer_size > 1 << 20 or end == len(bitmaps):
                yield tuple(np.sort(np.concatenate(buffer, axis=1), axis=0))
                buffer, buffer_size = [], 0


def _find_tile_candidates(
    metadata: np.ndarray, bitmaps: list[np.ndarray], percent: int
) -> np.ndarray:
    """Return the id pairs in one tile whose overlap upper bound meets the threshold."""
    ids, labels, sizes, remaining, is_primary, is_probe = metadata
    n_words = min(map(len, bitmaps))
    folded = np.stack([fold_bitmap(bitmap, n_words) for bitmap in bitmaps])
    pairs = [np.empty((2, 0), np.int64)]
    for i in np.flatnonzero(is_probe):
        min_overlap = -(-percent * (sizes + sizes[i]) // (100 + percent))
        eligible = (
            (is_probe == 0) & (labels != labels[i]) & (is_primary + is_primary[i] > 0)
        )
        # Positional filter: in a pair's first shared bucket, `remaining` covers all common shingles.
        candidates = np.flatnonzero(
            eligible & (np.minimum(remaining, remaining[i]) >= min_overlap)
        )
        hamming = np.bitwise_count(folded[candidates] ^ folded[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            (sizes[candidates] + sizes[i] - hamming) // 2 >= min_overlap[candidates]
        ]
        pairs.append(np.stack([np.full(len(candidates), ids[i]), ids[candidates]]))
    return np.concatenate(pairs, axis=1)


def _compute_overlap_sizes(
    left_sets: pa.Array, right_sets: pa.Array
) -> tuple[list[int], list[int]]:
    n_common, n_union = [], []
    for left, right in zip(
        _binary_to_uint64_arrays(left_sets), _binary_to_uint64_arrays(right_sets)
    ):
        n_common.append(np.count_nonzero(find_sorted(left, right) >= 0))
        n_union.append(len(left) + len(right) - n_common[-1])
    return n_common, n_union


def _binary_to_uint64_arrays(column: pa.Array) -> list[np.ndarray]:
    data, offsets = to_utf8_buffer(column)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)
