"""Distributed blocked Gibbs sampling of table counts in a hierarchical Pitman-Yor model.

In Chinese restaurant process terms, each context has a restaurant, and each of its tables sends a
customer to a shared root restaurant. Per-word totals are partitioned by word, and bigrams by shard
group. In each sweep, the word partitions sample their auxiliary variables and send them to the
shard groups that need them. The groups then sample their bigrams' table counts and report them
back. A bigram always has at least one table, so only repeated bigrams and their words are sampled.
Every draw is seeded by sweep and partition, so a retried task produces the same samples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadledger.llm import parcels
from leadledger.llm.arrays import find_sorted, sum_by_key
from leadledger.llm.bigrams import END_CODE, BigramCounts
from leadledger.llm.parcels import (
    build_sharded_block,
    forward,
    unpack_records,
    cogroup_by_shard,
    pack,
    iter_cogroups,
    unpack,
)
from leadledger.llm.seating import sample_table_counts
from leadledger.llm.tasks import Batches, map_batches
from leadledger.storage.scratch import release_materialized, materialize

_SHARDS_PER_GROUP = 8
_SWEEP_OUTPUT_SCHEMA = "shard int, parcel binary, report binary"
_WORD_SHARD_SCHEMA = "shard int, every binary, active binary, idle binary"


@dataclass(frozen=True)
class ModelSettings:
    """Pitman-Yor hyperparameters, and the number of burn-in and sampling sweeps."""

    discount: float = 0.8
    concentration: float = 10.0
    burn_in: int = 4
    samples: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.concentration <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, the concentration above 0"
            )
        if self.samples < 1:
            raise ValueError("at least one sample is needed")


@dataclass(frozen=True)
class ModelSpec:
    """Model settings, and the number of training tokens, distinct dishes (target words) and shards."""

    settings: ModelSettings
    tokens: int
    dishes: int
    shards: int

    @property
    def homes(self) -> int:
        """The number of word partitions, which equals the number of shard groups."""
        return math.ceil(self.shards / _SHARDS_PER_GROUP)

    @property
    def unknown_weight(self) -> float:
        """The root's weight for unknown words.

        Each dish has one table in the root, and the new-table weight is split evenly between the
        end token and unknown words.
        """
        return (self.settings.concentration + self.settings.discount * self.dishes) / 2


class WordStats(NamedTuple):
    """Per-word counts, and table counts as context and as dish with one row per sample."""

    words: np.ndarray
    counts: np.ndarray
    context_tables: np.ndarray
    dish_tables: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> WordStats:
        _, words, counts, *tables = block
        return cls(words, counts, *np.split(np.array(tables), 2))

    def take(self, indices: np.ndarray) -> WordStats:
        return WordStats(*(field.take(indices, axis=-1) for field in self))


class _WordTotals(NamedTuple):
    """A word's count, its bigrams' first-table counts, and a value that is 0 unless one repeats."""

    words: np.ndarray
    counts: np.ndarray
    context_tables: np.ndarray
    dish_tables: np.ndarray
    repeated_pairs: np.ndarray


class _InactiveWords(NamedTuple):
    """A single aggregate record for the words in a partition that no sweep can change."""

    dishes: np.ndarray
    dish_tables: np.ndarray


class _ExtraTableCounts(NamedTuple):
    """A word's table counts in one shard group, excluding each bigram's first table."""

    words: np.ndarray
    context_tables: np.ndarray
    dish_tables: np.ndarray
    groups: np.ndarray


class _AuxiliaryVariables(NamedTuple):
    """A restaurant's gamma variable and a dish's root weight, stored as float32 bit patterns."""

    words: np.ndarray
    gammas: np.ndarray
    weights: np.ndarray


def sample_posterior(
    bigram_counts_df: DataFrame, spec: ModelSpec
) -> tuple[DataFrame, DataFrame]:
    """Run Gibbs sweeps over the output of `count_bigrams`, starting from one table per customer.

    Returns two materialized DataFrames with a packed `parcel` in each row. The first holds the
    BigramCounts of repeated bigrams. The second holds WordStats, along with the number of root
    `customers` those words contribute in each sample.
    """
    settings = spec.settings
    num_partitions = spec.homes
    partial_totals_df = parcels.scatter(
        bigram_counts_df, partial(_count_first_tables, num_partitions), num_partitions
    )
    word_totals_df = materialize(
        map_batches(
            cogroup_by_shard(num_partitions, partial_totals_df),
            _merge_word_totals,
            _WORD_SHARD_SCHEMA,
        )
    )
    all_words_df, active_df, inactive_df = (
        word_totals_df.withColumnRenamed(name, "parcel")
        for name in ("every", "active", "idle")
    )

    repeated_df = bigram_counts_df.selectExpr(
        f"int(shard div {_SHARDS_PER_GROUP}) shard", "repeated parcel"
    )
    init_tables = partial(_sample_bigram_tables, spec, 0, 1.0)
    sweeps = [
        materialize(
            map_batches(
                cogroup_by_shard(num_partitions, repeated_df),
                init_tables,
                _SWEEP_OUTPUT_SCHEMA,
            )
        )
    ]
    for number in range(1, settings.burn_in + settings.samples + 1):
        word_inputs_df = cogroup_by_shard(
            num_partitions,
            active_df,
            inactive_df,
            forward(sweeps[-1], "report", num_partitions),
        )
        sample_variables = partial(_sample_auxiliary_variables, spec, number)
        variables_df = materialize(
            map_batches(
                word_inputs_df, sample_variables, "parcel binary, weight double"
            )
        )
        # Sum as decimals so the result does not depend on aggregation order.
        (weight,) = variables_df.agg(
            F.sum(col("weight").cast("decimal(28,10)"))
        ).first()
        sample_tables = partial(_sample_bigram_tables, spec, number, float(weight or 0))
        bigram_inputs_df = cogroup_by_shard(
            num_partitions, sweeps[-1], forward(variables_df, "parcel", num_partitions)
        )
        sweeps.append(
            materialize(
                map_batches(bigram_inputs_df, sample_tables, _SWEEP_OUTPUT_SCHEMA)
            )
        )
        release_materialized(variables_df, *sweeps[: -settings.samples])
        del sweeps[: -settings.samples]

    samples_df = cogroup_by_shard(
        num_partitions,
        all_words_df,
        *(forward(sweep, "report", num_partitions) for sweep in sweeps),
    )
    merge_samples = partial(_merge_samples, spec)
    word_stats_df = materialize(
        map_batches(samples_df, merge_samples, "parcel binary, customers array<bigint>")
    )
    release_materialized(word_totals_df, *sweeps[:-1])
    return sweeps[-1].select("parcel"), word_stats_df


def _sum_by_word(bigrams: BigramCounts, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct words, and each column's sums by context and by dish."""
    codes, words = pd.factorize(
        np.concatenate([bigrams.contexts, bigrams.dishes]), sort=True
    )
    codes_by_role = np.split(codes, 2)
    sums = (
        np.bincount(role_codes, values, len(words))
        for values in columns
        for role_codes in codes_by_role
    )
    return [words, *(total.astype(np.int64) for total in sums)]


def _pack_sorted_by_shard(shards: np.ndarray, record: tuple) -> bytes:
    """Pack records to be forwarded later, sorted by shard for better compression."""
    return pack(
        build_sharded_block(shards, record)[:, np.argsort(shards, kind="stable")]
    )


def _count_first_tables(num_partitions: int, batches: Batches) -> Iterator[np.ndarray]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        bigrams = unpack_records([row["single"], row["repeated"]], BigramCounts)
        ones = np.ones_like(bigrams.counts)
        words, context_tables, dish_tables, *customers = _sum_by_word(
            bigrams, ones, bigrams.counts
        )
        has_repeats = sum(customers) > context_tables + dish_tables
        totals = _WordTotals(
            words, customers[1], context_tables, dish_tables, has_repeats
        )
        yield build_sharded_block(parcels.shard_of(words, num_partitions), totals)


def _merge_word_totals(batches: Batches) -> Iterator[tuple]:
    for partition_id, payloads in iter_cogroups(batches, 1):
        totals = unpack_records([], _WordTotals)
        for _, *partial_totals in parcels.iter_record_blocks(payloads):
            totals = _WordTotals(*sum_by_key(*np.hstack([totals, partial_totals])))
        all_words = build_sharded_block(partition_id, totals)
        is_inactive = (totals.repeated_pairs == 0) & (totals.words != END_CODE)
        inactive = _InactiveWords(
            [np.count_nonzero(is_inactive)], [totals.dish_tables[is_inactive].sum()]
        )
        yield [partition_id], [pack(all_words)], [pack(all_words[:, ~is_inactive])], [
            pack(build_sharded_block(partition_id, inactive))
        ]


def _add_extra_tables(
    totals: _WordTotals, extra_tables: _ExtraTableCounts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each reported word's index in `totals`, and the total context and dish table counts."""
    indices = find_sorted(totals.words, extra_tables.words)
    sum_per_word = partial(np.bincount, indices, minlength=len(totals.words))
    return (
        indices,
        totals.context_tables
        + sum_per_word(extra_tables.context_tables).astype(np.int64),
        totals.dish_tables + sum_per_word(extra_tables.dish_tables).astype(np.int64),
    )


def _sample_auxiliary_variables(
    spec: ModelSpec, number: int, batches: Batches
) -> Iterator[tuple]:
    """Sample each word partition's auxiliary variables for sweep `number`.

    Yields the variables, keyed by the shard groups that reported each word, and the partition's
    total root weight.
    """
    settings = spec.settings
    discount = spec.settings.discount
    for partition_id, active, inactive, reports in iter_cogroups(batches, 3):
        totals = unpack_records(active, _WordTotals)
        inactive = unpack_records(inactive, _InactiveWords)
        extra_tables = unpack_records(reports, _ExtraTableCounts)
        indices, context_tables, dish_tables = _add_extra_tables(totals, extra_tables)
        rng = np.random.default_rng([settings.seed, number, 1, partition_id])
        gammas = rng.gamma(settings.concentration / discount + context_tables)
        end_token_weight = spec.unknown_weight * (totals.words == END_CODE)
        weights = rng.gamma(dish_tables - discount + end_token_weight)
        inactive_weight = rng.gamma(inactive.dish_tables - discount * inactive.dishes)
        bits = np.array([gammas, weights], np.float32).view(np.int32)
        variables = _AuxiliaryVariables(extra_tables.words, *bits[:, indices])
        yield [
            _pack_sorted_by_shard(extra_tables.groups, variables)
        ], weights.sum() + inactive_weight


def _sample_bigram_tables(
    spec: ModelSpec, number: int, weight: float, batches: Batches
) -> Iterator[tuple]:
    """Sample each group's bigram table counts, accumulate them after burn-in, and emit word sums."""
    settings = spec.settings
    weight += np.random.default_rng([settings.seed, number]).gamma(spec.unknown_weight)
    for group, packed_bigrams, packed_variables in iter_cogroups(batches, 2):
        words, *bits = unpack_records(packed_variables, _AuxiliaryVariables)
        gammas, weights = np.array(bits, np.int32).view(np.float32).astype(float)
        block = np.hstack(list(map(unpack, packed_bigrams)))
        shards, *fields = block[:, np.argsort(block[0], kind="stable")]
        bigrams = BigramCounts(*fields)
        index_of = pd.Index(words).get_indexer
        tables = bigrams.counts
        if number:
            new_table_weights = (
                gammas[index_of(bigrams.contexts)]
                * weights[index_of(bigrams.dishes)]
                / weight
            )
            rng = np.random.default_rng([settings.seed, number, 2, group])
            tables = sample_table_counts(
                bigrams.counts, new_table_weights, settings.discount, rng
            )
        if number > settings.burn_in:
            bigrams = bigrams._replace(
                further_tables=bigrams.further_tables + tables - 1
            )
        words, *extra_tables = _sum_by_word(bigrams, tables - 1)
        report = _ExtraTableCounts(
            words, *extra_tables, groups=np.full(len(words), group)
        )
        report = _pack_sorted_by_shard(parcels.shard_of(words, spec.homes), report)
        yield [group], [pack(build_sharded_block(shards, bigrams))], [report]


def _merge_samples(spec: ModelSpec, batches: Batches) -> Iterator[tuple]:
    for _, all_words, *samples in iter_cogroups(batches, 1 + spec.settings.samples):
        totals = unpack_records(all_words, _WordTotals)
        _, *tables = zip(
            *(
                _add_extra_tables(totals, unpack_records(sample, _ExtraTableCounts))
                for sample in samples
            )
        )
        stats = WordStats(totals.words, totals.counts, *map(np.array, tables))
        payload = _pack_sorted_by_shard(
            parcels.shard_of(totals.words, spec.shards), stats
        )
        yield [payload], [stats.dish_tables.sum(axis=1).tolist()]
