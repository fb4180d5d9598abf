"""Detect and redact passages from benchmark test items in training texts."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sha2,
    unhex,
)

from leadledger.llm.arrays import merge_spans, replace_spans, find_runs
from leadledger.llm.automaton import SuffixAutomaton
from leadledger.llm.corpus import estimate_text_bytes
from leadledger.llm.tasks import (
    Batches,
    with_computed_columns,
    repartition_by_index,
    map_batches,
    rebatch_by_text_size,
    rebatch_by_group,
)
from leadledger.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import materialize

MAX_AUTOMATON_BYTES = 2 << 20
MAX_BROADCAST_BYTES = 256 << 20
LANE_BYTES = 64 << 20

# The ellipsis counts as a word, so the text around a redaction cannot form a new matching window.
REDACTION_MARKER = "[…]"

_PREFILTER_BITS = 22
_PREFILTER_BYTES = 1 << _PREFILTER_BITS - 3


class _Match(NamedTuple):
    """A span of contaminated words, with the longest match length and the matching item ids."""

    start: int
    end: int
    longest: int
    items: list


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_hit_share: float = 0.5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Match each text against a suffix automaton built from the benchmark's `item_id` and `text`.

    Text is split on non-alphanumeric ASCII characters, and A to Z are lowercased. A word is
    contaminated if it is part of a match of `window` words, or of a full match of a shorter item.
    The following columns are added, replacing any existing columns with the same names:

        n_words, n_hit    total and contaminated word counts
        longest_match     length in words of the longest qualifying match, or 0
        item_ids          ids of the matching items, in ascending order
        spans             contaminated spans, as (start, end) in code points
        clean_text        the text with each span replaced by REDACTION_MARKER
        kept              false if the contaminated fraction of words exceeds `max_hit_share`

    Executors build one automaton for roughly every `max_automaton_bytes` of items. If they all fit
    in `max_broadcast_bytes`, they are broadcast and applied in one pass without a shuffle.
    Otherwise only their prefilters are broadcast, and the candidate spans are shuffled to the
    corresponding automaton. The texts are never materialized between steps.

    Null or empty texts have no words and are kept unchanged. Texts are searched in full regardless
    of length. Rows are evaluated independently of their ids, and empty input returns no rows. Items
    without words match nothing, duplicate items count once, and items with a null id match but are
    omitted from `item_ids`. An empty benchmark leaves all texts unchanged.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    item_ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    schema = f"""
        n_words bigint, n_hit bigint, longest_match bigint, item_ids {item_ids_type},
        spans array<struct<start: bigint, end: bigint>>, clean_text string
    """
    parts, num_parts = _build_automaton_parts(benchmark, window, max_automaton_bytes)
    (total_bytes,) = parts.agg(F.sum(F.length("automaton") + F.length("sieve"))).first()
    if (total_bytes or 0) <= max_broadcast_bytes:
        loaded_parts = [
            tuple(map(pickle.loads, row)) for row in parts.drop("part").collect()
        ]
        scan = partial(_scan, docs.sparkSession.sparkContext.broadcast(loaded_parts))
        scanned = with_computed_columns(docs, scan, schema, "text")
    else:
        parts_per_pass = max(max_broadcast_bytes // _PREFILTER_BYTES, 1)
        matches_df = _match_partitioned(
            docs, parts, range(0, num_parts, parts_per_pass), item_ids_type
        ).alias("found")
        annotated = docs.drop("spans").alias("doc")
        annotated = annotated.join(
            matches_df, _text_digest("doc.text").eqNullSafe(col("found.digest")), "left"
        )
        annotated = annotated.select("doc.*", col("found.matches").alias("spans"))
        scanned = with_computed_columns(
            annotated, _apply_matches, schema, "text", "spans"
        )
    return scanned.withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "kept": col("n_hit") <= max_hit_share * col("n_words"),
        }
    )


class _BigramPrefilter:
    """A bitmap of hashed benchmark bigrams and single-word items.

    A match cannot span a bigram that does not occur in any item.
    """

    def __init__(self, items: TokenizedTexts, window: int):
        window_sizes = np.minimum(np.repeat(items.counts, items.counts), window)
        self._shortest = int(window_sizes[window_sizes > 1].min(initial=window))
        self._has_singles = 1 in window_sizes
        bitmap = np.zeros(1 << _PREFILTER_BITS, bool)
        bitmap[_bigram_slots(items)] = bitmap[
            _slots(items.hashes[window_sizes == 1])
        ] = True
        self._bits = np.packbits(bitmap)

    def stretches(
        self, words: TokenizedTexts, bigram_slots: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the text index, word offset and word hashes of each span that may hold a match."""
        bitmap = np.unpackbits(self._bits).view(bool)
        is_boundary = np.ones(len(words.hashes) + 1, bool)
        is_boundary[1:-1] = ~bitmap[bigram_slots]
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = np.diff(boundaries) >= self._shortest
        if self._has_singles:
            unigram_hits = np.flatnonzero(bitmap[_slots(words.hashes)])
            is_candidate[np.searchsorted(boundaries, unigram_hits, "right") - 1] = True
        starts = boundaries[:-1][is_candidate]
        stops = boundaries[1:][is_candidate]
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        for text_index, start, stop in zip(
            text_indices.tolist(), starts.tolist(), stops.tolist()
        ):
            yield text_index, start - int(words.offsets[text_index]), words.hashes[
                start:stop
            ]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _PREFILTER_BITS).view(np.int64)


def _bigram_slots(words: TokenizedTexts) -> np.ndarray:
    return _slots(words.hashes[:-1] * 3 + words.hashes[1:])


def _text_digest(column: str) -> Column:
    return unhex(sha2(column, 256))


def _build_automaton_parts(
    benchmark: DataFrame, window: int, limit: int
) -> tuple[DataFrame, int]:
    """Build a pickled prefilter (`sieve`) and `automaton` for each `part` of the benchmark.

    Also returns the exclusive upper bound of the part ids.
    """
    num_parts = estimate_text_bytes(benchmark) // limit + 1
    items = benchmark.select("item_id", "text").distinct()
    items = items.withColumn("part", pmod(F.hash("item_id", "text"), lit(num_parts)))
    schema = "part int, sieve binary, automaton binary"
    parts = map_batches(
        repartition_by_index(items, "part", num_parts),
        partial(_build_automata, window),
        schema,
    )
    return materialize(parts), num_parts


def _build_automata(window: int, batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_group(batches, "part", MAX_AUTOMATON_BYTES):
        part_ids = batch["part"].to_numpy()
        for start, length in zip(*find_runs(part_ids)):
            items = batch.slice(start, length)
            words = TokenizedTexts.of(items["text"], NON_ALPHANUMERIC)
            sequences = (
                hashes.tolist()
                for hashes in np.split(words.hashes, words.offsets[1:-1])
            )
            automaton = SuffixAutomaton(
                zip(items["item_id"].to_pylist(), sequences), window
            )
            prefilter = _BigramPrefilter(words, window)
            yield [part_ids[start]], [pickle.dumps(prefilter)], [
                pickle.dumps(automaton)
            ]


def _match_partitioned(
    docs: DataFrame, parts: DataFrame, passes: range, item_ids_type: str
) -> DataFrame:
    """Return the `matches` of each contaminated text, keyed by `digest`.

    Parts with many candidates are salted across more buckets (`lanes`) to limit skew.
    """
    texts = docs.select(_text_digest("text").alias("digest"), "text")

    def run_prefilter_pass(first_part: int) -> DataFrame:
        pass_parts = parts.where(
            col("part").between(first_part, first_part + passes.step - 1)
        ).drop("automaton")
        prefilters = {row.part: pickle.loads(row.sieve) for row in pass_parts.collect()}
        prefilters_bc = docs.sparkSession.sparkContext.broadcast(prefilters)
        schema = "part int, digest binary, base int, words binary"
        pass_candidates = materialize(
            map_batches(
                texts, partial(_prefilter_texts, prefilters_bc), schema
            ).distinct()
        )
        prefilters_bc.unpersist()
        return pass_candidates

    candidates = reduce(DataFrame.unionByName, map(run_prefilter_pass, passes))
    num_buckets = ceil(F.sum(F.length("words")) / LANE_BYTES)
    bucket_counts = candidates.groupBy("part").agg(num_buckets.alias("lanes"))
    replicated_automata = parts.join(bucket_counts, "part").selectExpr(
        "part", "explode(sequence(0, lanes - 1)) AS lane", "automaton"
    )
    salt = pmod(F.hash("digest", "base"), "lanes")
    salted_candidates = (
        skew_join(candidates, bucket_counts, ["part"])
        .withColumn("lane", salt)
        .drop("lanes")
    )
    colocated = replicated_automata.unionByName(
        salted_candidates, allowMissingColumns=True
    ).repartition("part", "lane")
    schema = f"digest binary, match struct<start: int, end: int, longest: int, items: {item_ids_type}>"
    matches_df = map_batches(
        colocated.sortWithinPartitions("part", "lane", "base"),
        _match_candidate_spans,
        schema,
    )
    return materialize(
        matches_df.groupBy("digest").agg(collect_list("match").alias("matches"))
    )


def _prefilter_texts(prefilters: Broadcast, batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_text_size(batches):
        words, digests = (
            TokenizedTexts.of(batch["text"], NON_ALPHANUMERIC),
            batch["digest"].to_pylist(),
        )
        slots = _bigram_slots(words)
        for part, prefilter in prefilters.value.items():
            candidates = prefilter.stretches(words, slots)
            if rows := [
                (part, digests[text_index], offset, hashes.tobytes())
                for text_index, offset, hashes in candidates
            ]:
                yield tuple(zip(*rows))


def _match_candidate_spans(batches: Batches) -> Iterator[tuple]:
    """Match candidate spans against the automaton of their salt bucket.

    The automaton row has a null `base`, so it sorts before the bucket's candidates.
    """
    for batch in batches:
        matches = []
        for row in batch.to_pylist():
            if row["automaton"]:
                automaton = pickle.loads(row["automaton"])
            else:
                hashes = np.frombuffer(row["words"], np.uint64)
                matches += [
                    (row["digest"], match)
                    for match in _find_matches(automaton, row["base"], hashes)
                ]
        if matches:
            yield tuple(zip(*matches))


def _find_matches(
    automaton: SuffixAutomaton, offset: int, hashes: np.ndarray
) -> list[_Match]:
    """Return the matches in a candidate span. The first match carries the item ids for all."""
    hits = list(automaton.windows_in(hashes.tolist()))
    if not hits:
        return []
    starts, ends, states, lengths = zip(*hits)
    item_ids = list(automaton.items_of(set(states)) - {None})
    longest = max(lengths)
    spans = merge_spans(
        (offset + start, offset + end) for start, end in zip(starts, ends)
    )
    return [
        _Match(*span, longest, [] if i else item_ids) for i, span in enumerate(spans)
    ]


def _scan(parts: Broadcast, texts: pa.Array) -> tuple:
    words = TokenizedTexts.of(texts, NON_ALPHANUMERIC)
    matches_by_row = defaultdict(list)
    slots = _bigram_slots(words)
    for prefilter, automaton in parts.value:
        for text_index, offset, hashes in prefilter.stretches(words, slots):
            matches_by_row[text_index] += _find_matches(automaton, offset, hashes)
    return _build_report(texts, words, matches_by_row)


def _apply_matches(texts: pa.Array, matches: pa.Array) -> tuple:
    indexed_matches = enumerate(matches.to_pylist())
    matches_by_row = {
        row: [_Match(**match) for match in row_matches]
        for row, row_matches in indexed_matches
        if row_matches
    }
    return _build_report(
        texts, TokenizedTexts.of(texts, NON_ALPHANUMERIC), matches_by_row
    )


def _build_report(
    texts: pa.Array,
    words: TokenizedTexts,
    matches_by_row: Mapping[int, Iterable[_Match]],
) -> tuple:
    n_hit = [0] * len(texts)
    longest = [0] * len(texts)
    clean_texts = [None] * len(texts)
    item_ids = [[]] * len(texts)
    spans = [[]] * len(texts)
    for row, matches in matches_by_row.items():
        if not matches:
            continue
        starts, stops = (
            np.array(merge_spans(match[:2] for match in matches)).T + words.offsets[row]
        )
        bounds = np.column_stack([words.starts[starts], words.ends[stops - 1]])
        bounds -= words.text_starts[row]
        n_hit[row], longest[row] = (stops - starts).sum(), max(
            match.longest for match in matches
        )
        item_ids[row] = sorted({item for match in matches for item in match.items})
        spans[row] = list(map(tuple, words.code_points(row, bounds).tolist()))
        clean_texts[row] = replace_spans(
            texts[row].as_py(), spans[row], REDACTION_MARKER
        )
    return words.counts, n_hit, longest, item_ids, spans, clean_texts
