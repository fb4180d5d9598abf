"""Distributed training and scoring of a hierarchical Pitman-Yor bigram model (Teh, 2006).

Every training word is both a predicted word (a "dish" in the Chinese restaurant process) and a
context. `bigrams` counts the bigrams and `gibbs` samples their table assignments. Each token is
scored at the first stage that has the statistics it needs:

1. map-side, if its bigram is one of the most frequent, whose costs are broadcast;
2. in its bigram's shard, which holds that shard's rare words and all common words;
3. in its predicted word's shard, if both words of the bigram are rare.

All three stages use the same formula and sum integers, so scores do not depend on the routing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from leadledger.llm import bigrams, parcels
from leadledger.llm.arrays import find_runs, sum_by_key
from leadledger.llm.bigrams import (
    END_CODE,
    BigramCounts,
    common_bigram_keys,
    bigram_keys,
)
from leadledger.llm.corpus import (
    deduplicate_by_id,
    estimate_text_bytes,
    select_id_and_text,
)
from leadledger.llm.gibbs import ModelSettings, ModelSpec, WordStats, sample_posterior
from leadledger.llm.parcels import (
    build_sharded_block,
    each_block,
    forward,
    unpack_records,
    cogroup_by_shard,
    pack,
    iter_cogroups,
)
from leadledger.llm.tasks import Batches, map_batches, rebatch_by_text_size
from leadledger.storage.scratch import materialize, shuffles_released

SHARD_TOKENS = 1 << 20
SHORT_CODES = bigrams.MAX_SHORT_CODES
BROADCAST_PAIRS = 1 << 19

# Each shard gets one more salted replica (a lane) for every LANE_BYTES of text it has to score.
LANE_BYTES = 16 << 20

_FIXED_POINT_SCALE = float(1 << 32)
_BASE_SMOOTHING = 0.1
_TOKEN_BATCH_SIZE = 1 << 16
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class _Tokens(NamedTuple):
    contexts: np.ndarray
    dishes: np.ndarray
    documents: np.ndarray


class _DocumentCosts(NamedTuple):
    """Partial per-document totals. Costs are negative log10 probabilities in fixed point."""

    documents: np.ndarray
    tokens: np.ndarray
    unknown: np.ndarray
    base: np.ndarray
    model: np.ndarray


@dataclass(frozen=True)
class _Predictor:
    """Broadcast model state: root customer counts by sample and common word statistics by code."""

    outline: ModelSpec
    root_customers: np.ndarray
    common: WordStats

    def price(
        self, pairs: BigramCounts, context_stats: WordStats, word_stats: WordStats
    ) -> np.ndarray:
        """Compute the `_DocumentCosts` fields, except `documents`, for each bigram."""
        spec = self.outline
        settings = self.outline.settings
        discount = settings.discount
        concentration = settings.concentration
        new_table_mass = spec.unknown_weight * (
            (word_stats.counts == 0) | (pairs.dishes == END_CODE)
        )
        weight = settings.samples * np.maximum(pairs.counts - discount, 0)
        weight -= discount * pairs.further_tables
        samples = zip(
            context_stats.context_tables, word_stats.dish_tables, self.root_customers
        )
        for tables, root_counts, root_total in samples:
            root_prob = (np.maximum(root_counts - discount, 0) + new_table_mass) / (
                concentration + root_total
            )
            weight += (concentration + discount * tables) * root_prob
        likelihood = weight / settings.samples / (concentration + context_stats.counts)
        unigram_prob = (word_stats.counts + _BASE_SMOOTHING) / (
            spec.tokens + _BASE_SMOOTHING * (spec.dishes + 1)
        )
        costs = (
            np.rint(-np.log10(prob) * _FIXED_POINT_SCALE)
            for prob in (unigram_prob, likelihood)
        )
        return np.array(
            [np.ones_like(word_stats.counts), word_stats.counts == 0, *costs], np.int64
        )


class _Lexicon:
    """Statistics lookup for common words and one shard's rare words. Other words get zeros."""

    def __init__(self, common: WordStats, word_parcels: Iterable[bytes]):
        common_block = build_sharded_block(0, common)
        block = np.hstack(
            [
                common_block,
                np.zeros_like(common_block[:, :1]),
                *map(parcels.unpack, word_parcels),
            ]
        )
        self._figures = WordStats.of(block)
        self._first_rare = len(common.words) + 1
        self._rare = pd.Index(self._figures.words[self._first_rare :])

    def __getitem__(self, words: np.ndarray) -> WordStats:
        indices, is_rare = words.copy(), words < 0
        indices[is_rare] = self._first_rare + self._rare.get_indexer(words[is_rare])
        return self._figures.take(indices)


@dataclass(frozen=True)
class _BigramCostLookup:
    keys: np.ndarray
    base: np.ndarray
    model: np.ndarray

    @cached_property
    def places(self) -> pd.Index:
        return pd.Index(self.keys)


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model. Singleton bigrams, repeated bigrams and words are materialized as parcels."""

    outline: ModelSpec
    codebook: Broadcast
    single: DataFrame
    repeated: DataFrame
    words: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> PitmanYorModel:
        """Fit on every row's full `text`. Nulls count as empty, and empty input gives the prior."""
        texts = docs.select("text")
        with shuffles_released(docs.sparkSession):
            codebook = bigrams.build_codebook(texts, SHORT_CODES, SHARD_TOKENS)
            spec = ModelSpec(
                settings, codebook.tokens, codebook.dishes, codebook.shards
            )
            codebook_bc = docs.sparkSession.sparkContext.broadcast(codebook)
            bigram_counts = bigrams.count_bigrams(texts, codebook_bc)
            singletons = bigram_counts.selectExpr("shard", "single AS parcel")
            return cls(
                spec, codebook_bc, singletons, *sample_posterior(bigram_counts, spec)
            )

    @property
    def train_tokens(self) -> int:
        return self.outline.tokens

    @cached_property
    def root_customers(self) -> np.ndarray:
        """Root customer count for each sample, equal to the total tables across all contexts."""
        samples = range(self.outline.settings.samples)
        totals = self.words.agg(
            *[F.sum(col("customers")[sample]) for sample in samples]
        ).first()
        return np.array([total or 0 for total in totals])

    @cached_property
    def common_words(self) -> WordStats:
        """Statistics for the END token and the common words, ordered by code."""
        n_fields = 3 + 2 * self.outline.settings.samples
        n_codes = 1 + len(self.codebook.value.common)
        block = np.zeros((n_fields, n_codes), np.int64)
        common_df = map_batches(
            self.words.select("parcel"), _filter_common_words, "parcel binary"
        )
        for row in common_df.collect():
            records = parcels.unpack(row.parcel)
            block[:, WordStats.of(records).words] = records
        return WordStats.of(block)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each `doc_id`, also returning `n_tokens` and `n_known` (tokens seen in training).

        `score` is the text's log10 probability, with each token's probability averaged over the
        samples, and `perplexity` is derived from it. All out-of-vocabulary words are treated as
        the same word. `base_score` is the log10 probability under a unigram baseline with add-0.1
        smoothing.

        A null or empty text is scored as just the END token, and texts are never truncated. Rows
        are deduplicated by id, keeping the greatest text, and rows with a null id are dropped.
        Other columns are ignored, and empty input produces no rows.
        """
        texts = deduplicate_by_id(select_id_and_text(docs)).where(
            col("doc_id").isNotNull()
        )
        shards = self.outline.shards
        broadcast = docs.sparkSession.sparkContext.broadcast
        copies = estimate_text_bytes(texts) // (shards * LANE_BYTES) + 1
        lanes = shards * copies

        def replicate_shards(df: DataFrame) -> DataFrame:
            first_lane = col("shard") * copies
            return df.withColumn(
                "shard", explode(sequence(first_lane, first_lane + copies - 1))
            )

        predictor = broadcast(
            _Predictor(self.outline, self.root_customers, self.common_words)
        )
        cost_lookup = broadcast(self._price_list(predictor.value))
        route = partial(_route_tokens, self.codebook, cost_lookup, copies)
        words = replicate_shards(forward(self.words, "parcel", shards))
        pairs = replicate_shards(
            self.single.union(forward(self.repeated, "parcel", shards))
        )
        by_bigram = cogroup_by_shard(
            2 * lanes, words, pairs, parcels.scatter(texts, route, 2 * lanes)
        )
        score_fn = partial(_score_at_bigram_shards, predictor, copies)
        with shuffles_released(docs.sparkSession):
            partial_scores = materialize(
                map_batches(by_bigram, score_fn, "costs binary, passed binary")
            )

        by_word = cogroup_by_shard(
            lanes, words, forward(partial_scores, "passed", lanes)
        )
        rare_costs = parcels.scatter(
            by_word, partial(_score_at_word_shards, predictor, lanes), lanes
        )
        costs = cogroup_by_shard(
            lanes, forward(partial_scores, "costs", lanes).union(rare_costs)
        )
        scored = map_batches(costs, _aggregate_document_scores, _SCORES_SCHEMA)
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _price_list(self, predictor: _Predictor) -> _BigramCostLookup:
        """Precompute costs for up to BROADCAST_PAIRS of the most frequent common-word bigrams."""
        counts = map_batches(
            self.repeated, _build_count_histogram, "count bigint, items bigint"
        )
        cutoff = bigrams.find_count_cutoff(
            *bigrams.count_histogram(counts), BROADCAST_PAIRS
        )
        rows = map_batches(
            self.repeated, partial(_filter_frequent_bigrams, cutoff), "parcel binary"
        ).collect()
        pairs = unpack_records((row.parcel for row in rows), BigramCounts)
        common = predictor.common
        *_, base_costs, model_costs = predictor.price(
            pairs, *map(common.take, (pairs.contexts, pairs.dishes))
        )
        keys = common_bigram_keys(pairs.contexts, pairs.dishes)
        return _BigramCostLookup(
            keys, np.append(base_costs, 0), np.append(model_costs, 0)
        )


def _filter_common_words(batches: Batches) -> Iterator[list]:
    for block in each_block(batches):
        if (is_common := WordStats.of(block).words >= 0).any():
            yield [[pack(block[:, is_common])]]


def _counts_if_common(block: np.ndarray) -> np.ndarray:
    pairs = BigramCounts(*block[1:])
    return pairs.counts * (common_bigram_keys(pairs.contexts, pairs.dishes) >= 0)


def _build_count_histogram(batches: Batches) -> Iterator[tuple]:
    for block in each_block(batches):
        yield np.unique(_counts_if_common(block), return_counts=True)


def _filter_frequent_bigrams(cutoff: int, batches: Batches) -> Iterator[list]:
    for block in each_block(batches):
        if (is_frequent := _counts_if_common(block) > cutoff).any():
            yield [[pack(block[:, is_frequent])]]


def _salted_shard(shards: np.ndarray, doc_ids: np.ndarray, copies: int) -> np.ndarray:
    return shards * copies + parcels.shard_of(doc_ids, copies)


def _route_costs_to_documents(
    doc_ids: np.ndarray, prices: np.ndarray, lanes: int
) -> np.ndarray:
    costs = _DocumentCosts(*sum_by_key(doc_ids, *prices))
    return build_sharded_block(parcels.shard_of(costs.documents, lanes), costs)


def _route_tokens(
    codebook: Broadcast, prices: Broadcast, copies: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Score tokens found in the broadcast lookup, and route the rest to their salted shards.

    The costs of the scored tokens are sent to a separate range of shard ids, starting at `lanes`.
    """
    codebook, prices = codebook.value, prices.value
    lanes = codebook.shards * copies
    for batch in rebatch_by_text_size(batches):
        contexts, words, rows = codebook.tokens_of(batch["text"])
        indices = prices.places.get_indexer(common_bigram_keys(contexts, words))
        ids = batch["doc_id"].to_numpy()
        sum_by_doc = partial(np.add.reduceat, indices=find_runs(rows)[0])
        base_costs = sum_by_doc(prices.base[indices])
        model_costs = sum_by_doc(prices.model[indices])
        costs = _DocumentCosts(
            ids,
            sum_by_doc((indices >= 0).astype(np.int64)),
            np.zeros_like(ids),
            base_costs,
            model_costs,
        )
        yield build_sharded_block(lanes + parcels.shard_of(ids, lanes), costs)

        misses = np.flatnonzero(indices < 0)
        misses = misses[np.argsort(bigram_keys(contexts[misses], words[misses]))]
        tokens = _Tokens(contexts[misses], words[misses], ids[rows[misses]])
        shards = codebook.shard_of(tokens.contexts, tokens.dishes)
        yield build_sharded_block(
            _salted_shard(shards, tokens.documents, copies), tokens
        )


def _score_at_bigram_shards(
    predictor: Broadcast, copies: int, batches: Batches
) -> Iterator[tuple]:
    """Score the tokens in each salted shard, deferring those whose two words are both rare.

    Deferred tokens are forwarded with all their statistics except those of the predicted word.
    """
    predictor = predictor.value
    shards = predictor.outline.shards
    for lane, word_parcels, bigram_parcels, input_parcels in iter_cogroups(batches, 3):
        if lane >= shards * copies:
            yield [
                pack(
                    build_sharded_block(
                        lane - shards * copies, _sum_costs(input_parcels)
                    )
                )
            ], [None]
            continue
        lexicon = _Lexicon(predictor.common, word_parcels)
        known = unpack_records(bigram_parcels, BigramCounts)
        index_of = pd.Index(bigram_keys(known.contexts, known.dishes)).get_indexer
        bigram_stats = np.pad([known.counts, known.further_tables], ((0, 0), (0, 1)))
        for _, *fields in parcels.iter_record_blocks(input_parcels, _TOKEN_BATCH_SIZE):
            contexts, words, doc_ids = _Tokens(*fields)
            pairs = BigramCounts(
                contexts,
                words,
                *bigram_stats[:, index_of(bigram_keys(contexts, words))],
            )
            context_stats = lexicon[contexts]
            is_local = (contexts >= 0) | (words >= 0)
            token_costs = predictor.price(pairs, context_stats, lexicon[words])
            costs = _route_costs_to_documents(
                doc_ids[is_local], token_costs[:, is_local], shards * copies
            )

            deferred = np.flatnonzero(~is_local)
            targets = _salted_shard(
                parcels.shard_of(words[deferred], shards), doc_ids[deferred], copies
            )
            payload = [doc_ids, words, pairs.counts, pairs.further_tables]
            payload += [context_stats.counts, *context_stats.context_tables]
            yield [pack(costs)], [
                pack(
                    build_sharded_block(targets, [field[deferred] for field in payload])
                )
            ]


def _score_at_word_shards(
    predictor: Broadcast, lanes: int, batches: Batches
) -> Iterator[np.ndarray]:
    for _, word_parcels, deferred in iter_cogroups(batches, 2):
        lexicon = _Lexicon(predictor.value.common.take([END_CODE]), word_parcels)
        for (
            _,
            doc_ids,
            words,
            counts,
            extra_tables,
            context_counts,
            *tables,
        ) in parcels.iter_record_blocks(deferred):
            context_stats = WordStats(
                None, context_counts, context_tables=tables, dish_tables=None
            )
            pairs = BigramCounts(None, words, counts, extra_tables)
            token_costs = predictor.value.price(pairs, context_stats, lexicon[words])
            yield _route_costs_to_documents(doc_ids, token_costs, lanes)


def _sum_costs(cost_parcels: Iterable[bytes]) -> _DocumentCosts:
    total = unpack_records([], _DocumentCosts)
    for _, *fields in parcels.iter_record_blocks(cost_parcels):
        total = _DocumentCosts(*sum_by_key(*np.hstack([total, fields])))
    return total


def _aggregate_document_scores(batches: Batches) -> Iterator[tuple]:
    for _, cost_parcels in iter_cogroups(batches, 1):
        total = _sum_costs(cost_parcels)
        scores = -total.base / _FIXED_POINT_SCALE, -total.model / _FIXED_POINT_SCALE
        yield total.documents, total.tokens, total.tokens - total.unknown, *scores
