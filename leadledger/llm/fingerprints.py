"""Homomorphic fingerprints of the multiset of a text's paragraphs.

Based on Bellare and Micciancio, "A new paradigm for collision-free hashing" (1997). Each paragraph
is hashed to a wide vector of 16-bit integers, and a fingerprint is the sum of those vectors modulo
2 ** 16. As a result, paragraph order does not matter, an edit only rehashes the paragraphs it
changes, and document fingerprints sum to the fingerprint of their collection.

The leading dimensions are uniformly distributed and determine equality. In the rest, each paragraph
contributes +1 or -1, so their inner product estimates how many paragraphs two texts share (Alon,
Matias and Szegedy, 1996). A paragraph is a line stripped of leading and trailing ASCII whitespace;
blank lines are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
)

from leadledger.functions.text import or_empty
from leadledger.llm.arrays import to_binary_array, find_runs, to_utf8_buffer
from leadledger.llm.tasks import Batches, with_computed_columns, map_batches
from leadledger.operators.joins import skew_join

UNIFORM_DIMS = 64
SIGN_DIMS = 192
FINGERPRINT_DIMS = UNIFORM_DIMS + SIGN_DIMS

# The fingerprint of a text without paragraphs.
EMPTY_FINGERPRINT = bytes(2 * FINGERPRINT_DIMS)

_DIGEST_BYTES = 2 * UNIFORM_DIMS + SIGN_DIMS // 8
_PARAGRAPH_BATCH_SIZE = 1 << 14
_FINGERPRINT_DTYPE = np.dtype("<u2")


def fingerprint(docs: DataFrame, **text_cols: Column | str) -> DataFrame:
    """Add a binary `fingerprint` of `text`, or one fingerprint column per keyword argument.

    Each keyword maps an output column name to a text column. No shuffle is required. Null, empty
    or blank text yields EMPTY_FINGERPRINT, and long texts are not truncated. Rows are hashed
    independently of each other and of their ids, so duplicate rows get equal fingerprints. Other
    columns are preserved, and empty input returns no rows.
    """

    def hash_columns(*columns: pa.Array) -> list[pa.Array]:
        return [
            _vectors_to_binary(_sum_paragraph_vectors(column)) for column in columns
        ]

    text_cols = text_cols or {"fingerprint": "text"}
    return with_computed_columns(
        docs,
        hash_columns,
        ", ".join(f"{name} binary" for name in text_cols),
        *text_cols.values(),
    )


def update_fingerprints(
    docs: DataFrame,
    removed: Column | str,
    inserted: Column | str,
    fingerprint_col: str = "fingerprint",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Incrementally update fingerprints by removing and inserting paragraphs, without the full text.

    `removed` and `inserted` must contain whole paragraphs; null means none. A null fingerprint is
    treated as EMPTY_FINGERPRINT. Removing a paragraph that was never present leaves a negative
    count, which a later insert cancels out.
    """

    def apply_delta(
        removed_texts: pa.Array, inserted_texts: pa.Array, previous: pa.Array
    ) -> list[pa.Array]:
        return [
            _vectors_to_binary(
                _binary_to_vectors(previous)
                - _sum_paragraph_vectors(removed_texts)
                + _sum_paragraph_vectors(inserted_texts)
            )
        ]

    return with_computed_columns(
        docs,
        apply_delta,
        f"{output_col} binary",
        or_empty(removed),
        or_empty(inserted),
        fingerprint_col,
    )


def compare_fingerprints(
    docs: DataFrame, fingerprint_col: str, **other_cols: str
) -> DataFrame:
    """Add one column per keyword with the similarity of its fingerprint to `fingerprint_col`.

    The score is 1 for equal fingerprints and about 0 for unrelated ones. It estimates the Jaccard
    similarity of the paragraphs, with a standard error of at most 0.05. Repeated paragraphs are
    weighted as in the Tanimoto coefficient of their counts. A null fingerprint is treated as
    EMPTY_FINGERPRINT.
    """

    def estimate_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
        vectors = _binary_to_vectors(left), _binary_to_vectors(right)
        a, b = (side[:, UNIFORM_DIMS:].view("<i2").astype(np.int64) for side in vectors)
        intersection = (a * b).sum(axis=1)
        union = (a * a).sum(axis=1) + (b * b).sum(axis=1) - intersection
        estimate = np.clip(intersection / np.maximum(union, 1), 0, np.nextafter(1, 0))
        return np.where((vectors[0] == vectors[1]).all(axis=1), 1.0, estimate)

    def compare_columns(reference: pa.Array, *columns: pa.Array) -> list[np.ndarray]:
        return [estimate_similarity(reference, column) for column in columns]

    schema = ", ".join(f"{name} double" for name in other_cols)
    return with_computed_columns(
        docs, compare_columns, schema, fingerprint_col, *other_cols.values()
    )


def assign_equivalence_classes(fingerprints_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id with the same paragraphs."""
    digests_df = fingerprints_df.select(
        "doc_id", unhex(sha2("fingerprint", 256)).alias("digest")
    )
    classes_df = digests_df.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    return skew_join(digests_df, classes_df, ["digest"]).drop("digest")


def collection_fingerprints(fingerprints_df: DataFrame, by: Column | str) -> DataFrame:
    """Aggregate one `fingerprint` per `collection`, a string grouping key such as a source.

    The result does not depend on how paragraphs are distributed across documents, so it can verify
    that copying or re-splitting a corpus lost no data. Partial sums are computed map-side, and a
    null collection forms its own group.
    """
    keyed_df = fingerprints_df.select(by, "fingerprint").toDF(
        "collection", "fingerprint"
    )
    keyed_df = keyed_df.withColumn("collection", col("collection").cast("string"))
    partial_sums_df = map_batches(
        keyed_df, _sum_by_collection, "collection string, lanes array<int>"
    )
    totals_df = (
        partial_sums_df.select("collection", posexplode("lanes").alias("lane", "value"))
        .groupBy("collection", "lane")
        .agg(F.sum("value").alias("value"))
    )
    little_endian_hex = expr(
        "format_string('%02x%02x', value & 255, shiftright(value, 8) & 255)"
    )
    sorted_dims = sort_array(
        collect_list(struct("lane", little_endian_hex.alias("hex")))
    )
    fingerprint_bytes = unhex(array_join(sorted_dims["hex"], ""))
    return totals_df.groupBy("collection").agg(fingerprint_bytes.alias("fingerprint"))


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    paragraphs, counts = [], []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        text_paragraphs = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        paragraphs += text_paragraphs
        counts.append(len(text_paragraphs))
    text_indices = np.repeat(np.arange(len(texts)), counts)
    sums = np.zeros((len(texts), FINGERPRINT_DIMS), _FINGERPRINT_DTYPE)
    for offset in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = slice(offset, offset + _PARAGRAPH_BATCH_SIZE)
        starts, _ = find_runs(text_indices[batch])
        vectors = _paragraph_vectors(paragraphs[batch])
        sums[text_indices[batch][starts]] += np.add.reduceat(
            vectors, starts, dtype=np.uint16
        )
    return sums


def _paragraph_vectors(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        hashlib.shake_128(paragraph).digest(_DIGEST_BYTES) for paragraph in paragraphs
    )
    digests = np.frombuffer(digests, np.uint8).reshape(len(paragraphs), _DIGEST_BYTES)
    uniform, sign_bits = np.split(digests, [2 * UNIFORM_DIMS], axis=1)
    signs = np.unpackbits(sign_bits, axis=1).astype(_FINGERPRINT_DTYPE) * 2 - 1
    return np.hstack([uniform.view(_FINGERPRINT_DTYPE), signs])


def _sum_by_collection(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        names = batch["collection"].dictionary_encode(null_encoding="encode")
        sums = np.zeros((len(names.dictionary), FINGERPRINT_DIMS), _FINGERPRINT_DTYPE)
        np.add.at(
            sums, names.indices.to_numpy(), _binary_to_vectors(batch["fingerprint"])
        )
        yield names.dictionary, pa.FixedSizeListArray.from_arrays(
            sums.ravel(), FINGERPRINT_DIMS
        )


def _binary_to_vectors(fingerprints: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(fingerprints.fill_null(EMPTY_FINGERPRINT))
    if (np.diff(offsets) != len(EMPTY_FINGERPRINT)).any():
        raise ValueError(f"a fingerprint has {len(EMPTY_FINGERPRINT)} bytes")
    return data.view(_FINGERPRINT_DTYPE).reshape(len(fingerprints), FINGERPRINT_DIMS)


def _vectors_to_binary(vectors: np.ndarray) -> pa.Array:
    return to_binary_array(
        vectors.ravel(), np.arange(len(vectors) + 1) * FINGERPRINT_DIMS
    )
