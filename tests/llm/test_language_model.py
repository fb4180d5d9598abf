"""Test the Pitman-Yor seating sampler against enumeration, and the model against counts and held-out text.

Customers, tables and dishes are the standard Chinese restaurant process terms.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from leadledger.llm import language_model, seating
from leadledger.llm.language_model import ModelSettings, PitmanYorModel
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    words_of,
)

FAST_SAMPLER_SETTINGS = {"burn_in": 1, "samples": 2}


def enumerate_seatings(num_customers):
    """Yield the table sizes for every seating arrangement of `num_customers` distinct customers."""
    if not num_customers:
        yield ()
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield (*sizes, 1)
        for table, size in enumerate(sizes):
            yield (*sizes[:table], size + 1, *sizes[table + 1 :])


def generate_markov_texts(seed, count):
    """Generate texts from a 60-word Markov chain in which each word has three likely successors."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        states = [rng.randrange(60)]
        for _ in range(40):
            likely_state = (7 * states[-1] + rng.randrange(3)) % 60
            states.append(likely_state if rng.random() < 0.95 else rng.randrange(60))
        texts.append([f"w{state}" for state in states])
    return texts


def test_sampled_table_counts_match_enumerated_distribution():
    discount = 0.7
    table_weight = 2.5
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        seating_weight = math.prod(
            seated - discount for size in sizes for seated in range(1, size)
        )
        weights[len(sizes)] += seating_weight * (discount * table_weight) ** len(sizes)
    customers = np.tile([6, 1], 100_000)
    table_weights = np.full(200_000, table_weight)
    samples = seating.sample_table_counts(
        customers, table_weights, discount, np.random.default_rng(0)
    )
    assert set(samples[1::2]) == {1}
    assert np.bincount(samples[::2]) / 100_000 == pytest.approx(
        weights / weights.sum(), abs=0.006
    )


@cache
def stirling_row(num_customers, discount):
    """Compute the log generalized Stirling numbers log S(c, t) by recurrence, for t = 1..c and c customers."""
    row = np.zeros(1)
    for seated in range(1, num_customers):
        existing_table_terms = row + np.log(
            seated - discount * np.arange(1, seated + 1)
        )
        row = np.logaddexp(
            np.append(existing_table_terms, -np.inf), np.append(-np.inf, row)
        )
    return row


def reference_gibbs_scores(train_texts, texts, settings, sweeps):
    """Score `texts` with a standard sequential Gibbs sampler that reseats one customer at a time."""
    rng = random.Random(0)
    d = settings.discount
    theta = settings.concentration
    train_bigrams, eval_bigrams = (
        [list(pairwise([None, *text.split(), None])) for text in corpus]
        for corpus in (train_texts, texts)
    )
    counts = Counter(pair for text in train_bigrams for pair in text)
    tables = {pair: [count] for pair, count in counts.items()}
    context_tables, dish_tables = (
        Counter(pair[side] for pair in counts) for side in (0, 1)
    )
    context_counts = Counter(u for u, _ in counts.elements())
    mean_probs = Counter()

    def new_table_weight(context, dish):
        is_end_or_unknown = dish is None or dish not in dish_tables
        weight = (
            max(dish_tables[dish] - d, 0)
            + is_end_or_unknown * (theta + d * len(dish_tables)) / 2
        )
        return (
            (theta + d * context_tables[context])
            * weight
            / (theta + dish_tables.total())
        )

    def update_table_size(pair, table, delta):
        sizes = [*tables[pair], 0]
        sizes[table] += delta
        table_count_delta = sum(map(bool, sizes)) - len(tables[pair])
        tables[pair] = list(filter(None, sizes))
        context_tables[pair[0]] += table_count_delta
        dish_tables[pair[1]] += table_count_delta

    for _ in range(sweeps):
        for pair in (pair for pair in counts.elements() if counts[pair] > 1):
            update_table_size(
                pair, *rng.choices(range(len(tables[pair])), tables[pair]), -1
            )
            weights = [*(size - d for size in tables[pair]), new_table_weight(*pair)]
            update_table_size(pair, *rng.choices(range(len(weights)), weights), 1)
        for pair in set().union(*eval_bigrams):
            weight = (
                counts[pair] - d * len(tables.get(pair, ())) + new_table_weight(*pair)
            )
            mean_probs[pair] += weight / (theta + context_counts[pair[0]]) / sweeps
    return [sum(math.log10(mean_probs[pair]) for pair in text) for text in eval_bigrams]


@pytest.mark.parametrize("discount", [1e-9, 0.1, 0.5, 0.8, 0.95])
def test_integrated_stirling_numbers_match_recurrence(discount):
    for size in (1025, 3000):
        tables = np.arange(1, size + 1)
        expected = (
            stirling_row(size, discount)
            + tables * math.log(discount)
            - math.lgamma(size)
        )
        actual = seating.log_seating_weights(np.full(size, size), tables, discount)
        assert actual == pytest.approx(expected, abs=1e-7, rel=0)


def test_integrated_stirling_numbers_match_closed_form_for_a_trillion_customers():
    size = 10**12
    tables = np.array([1, 2, 50, 10**4, 10**6, 10**7])
    log_weights, next_log_weights = (
        seating.log_seating_weights(np.full(6, size), t, 0.5)
        for t in (tables, tables + 1)
    )
    ratios = 2 * (size - tables) / (2.0 * size - tables - 1) / tables
    assert next_log_weights - log_weights == pytest.approx(np.log(ratios), abs=1e-6)


@pytest.mark.parametrize("appeal", [1e-3, 2.0, 300.0, 3000.0, 1e5, 1e7, 1e12])
def test_samples_for_large_customer_counts_match_exact_distribution(appeal):
    size = 10_000
    num_samples = 4000
    rng = np.random.default_rng(1)
    log_weights = stirling_row(size, 0.8) + np.arange(size) * math.log(0.8 * appeal)
    exact_cdf = np.exp(log_weights - np.logaddexp.reduce(log_weights)).cumsum()
    samples = seating.sample_table_counts(
        np.full(num_samples, size), np.full(num_samples, appeal), 0.8, rng
    )
    empirical_cdf = np.bincount(samples - 1, minlength=size).cumsum() / num_samples
    # Kolmogorov-Smirnov critical value at a significance level of 0.001.
    assert np.abs(empirical_cdf - exact_cdf).max() < 1.95 / math.sqrt(num_samples)


def test_scores_match_sequential_gibbs_sampler_when_seating_is_stochastic(spark):
    train_texts = [" ".join(random_words(seed, 30, 40)) for seed in range(100)]
    train_texts += [" ".join(words) for words in generate_markov_texts(4, 30)]
    texts = [
        " ".join(random_words("new", 400, 45)),
        " ".join(sum(generate_markov_texts(5, 10), [])),
        train_texts[0],
    ]
    settings = ModelSettings(discount=0.5, burn_in=6, samples=4)
    model = PitmanYorModel.fit(documents(spark, enumerate(train_texts)), settings)
    scored = model.score(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    expected = reference_gibbs_scores(train_texts, texts, settings, sweeps=150)
    assert [row.score for row in scored] == pytest.approx(expected, rel=0.005)


@pytest.mark.parametrize("codes", [40, 1 << 18])
def test_counts_and_base_scores_are_exact_regardless_of_partitioning(
    spark, monkeypatch, codes
):
    monkeypatch.setattr(language_model, "SHORT_CODES", codes)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 20_000)
    monkeypatch.setattr(language_model, "LANE_BYTES", 50_000)
    texts = [
        " ".join(random_words(seed, 50, 30) + random_words(seed, 20, 3000))
        for seed in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "hot pair " * 60_000]
    train_texts = texts[::2]
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    settings = ModelSettings(**FAST_SAMPLER_SETTINGS)
    model = PitmanYorModel.fit(
        documents(spark, enumerate(train_texts), "count"), settings
    )
    rows = [*enumerate(texts), (0, texts[0]), (0, None), (None, "no id")]
    scored = collect_by_doc_id(model.score(documents(spark, rows, "score", "shard")))
    assert model.train_tokens == counts.total() and len(scored) == len(texts)
    for doc_id, row in scored.items():
        token_counts = [counts[token] for token in [*words_of(texts[doc_id]), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0

    monkeypatch.setattr(language_model, "LANE_BYTES", 1 << 30)
    monkeypatch.setattr(language_model, "BROADCAST_PAIRS", 0)
    assert (
        collect_by_doc_id(
            model.score(documents(spark, enumerate(texts)).repartition(5))
        )
        == scored
    )


def test_probabilities_sum_to_one_over_common_rare_and_unknown_words(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "SHORT_CODES", 4)
    # Every word is only ever followed by END, so P(END | word) depends only on the word's count.
    train_texts = ["a"] * 4 + ["b"] * 4 + ["rare", "scarce", "scarce", "", ""]
    settings = ModelSettings(discount=1e-9, concentration=2.0, burn_in=1, samples=1)
    model = PitmanYorModel.fit(documents(spark, enumerate(train_texts)), settings)
    scored = collect_by_doc_id(
        model.score(documents(spark, enumerate(["", "a", "b", "rare", "scarce", "?"])))
    )
    # END and the unknown word split the root's new-table probability mass; observed dishes get the rest.
    (end_tables,) = model.common_words.dish_tables[:, language_model.END_CODE]
    root_end_prob = (end_tables + 1) / (model.root_customers[0] + 2)
    end_probs = [
        1,
        *[
            (customers + 2 * root_end_prob) / (customers + 2)
            for customers in (4, 4, 1, 2, 0)
        ],
    ]
    first_word_probs = [
        10 ** scored[doc_id].score / end_prob
        for doc_id, end_prob in enumerate(end_probs)
    ]
    assert sum(first_word_probs) == pytest.approx(1, abs=1e-6)


def test_scores_match_hand_computed_values_when_seating_is_deterministic(spark):
    settings = ModelSettings(discount=0.5, concentration=1.0, **FAST_SAMPLER_SETTINGS)
    model = PitmanYorModel.fit(documents(spark, [(0, "a B")]), settings)
    # The root has a, b and END once each: each gets 0.5 / 4, and END and RARE each get an extra 1.25 / 4.
    p_word, p_end, p_unknown = 0.125, 0.4375, 0.3125
    p_seen = (0.25 + 0.75 * p_word) ** 2 * (0.25 + 0.75 * p_end)
    p_unseen = 0.75 * p_word * 0.75 * p_unknown * p_end
    scored_df = model.score(documents(spark, [(1, "A b"), (2, "b c")]))
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores == pytest.approx(np.log10([p_seen, p_unseen]))


def test_held_out_perplexity_is_close_to_source_and_shuffled_text_scores_worse(spark):
    model = PitmanYorModel.fit(
        documents(spark, enumerate(map(" ".join, generate_markov_texts(1, 500))))
    )
    held_out = generate_markov_texts(2, 50)
    shuffled = [random.Random(0).sample(words, len(words)) for words in held_out]
    scored = collect_by_doc_id(
        model.score(documents(spark, enumerate(map(" ".join, held_out + shuffled))))
    )
    held_out_rows = [scored[doc_id] for doc_id in range(50)]
    # The Markov source's true perplexity, including each text's first word and END, is about 4.9.
    assert 10 ** (-sum(row.score for row in held_out_rows) / (50 * 42)) < 5.4
    assert all(row.score > row.base_score for row in held_out_rows)
    assert max(row.perplexity for row in held_out_rows) < min(
        scored[n].perplexity for n in range(50, 100)
    )


def test_word_order_affects_score_with_large_vocabulary(spark):
    vocab_size = 270_000
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, vocab_size, 100)
    ]
    model = PitmanYorModel.fit(
        documents(spark, enumerate(texts)), ModelSettings(**FAST_SAMPLER_SETTINGS)
    )
    scored = collect_by_doc_id(
        model.score(documents(spark, enumerate(["w5 w6 w7", "w7 w6 w5"])))
    )
    # Every observed bigram has one table. An unseen bigram gets only the backoff mass from the root.
    backoff_weight = 10.8 * 0.2 / (vocab_size + len(texts) + 10)
    assert scored[0].score - scored[1].score == pytest.approx(
        2 * math.log10(1 + 0.2 / backoff_weight)
    )


def test_sharded_model_matches_unsharded_model(spark, monkeypatch):
    texts = [
        " ".join(words + random_words(n, 15, 3000))
        for n, words in enumerate(generate_markov_texts(3, 330))
    ]
    train_df = documents(spark, enumerate(texts[:300]))
    docs_df = documents(spark, enumerate(texts))
    unsharded_model = PitmanYorModel.fit(
        train_df, ModelSettings(**FAST_SAMPLER_SETTINGS)
    )
    expected = collect_by_doc_id(unsharded_model.score(docs_df))
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 800)
    monkeypatch.setattr(language_model, "SHORT_CODES", 30)
    sharded_model = PitmanYorModel.fit(train_df, ModelSettings(**FAST_SAMPLER_SETTINGS))
    assert sharded_model.outline.homes == 3
    assert sharded_model.root_customers == pytest.approx(
        unsharded_model.root_customers, rel=0.02
    )
    for doc_id, row in collect_by_doc_id(sharded_model.score(docs_df)).items():
        assert row[:4] == expected[doc_id][:4]
        assert row.score == pytest.approx(expected[doc_id].score, rel=0.02)


def test_uses_prior_without_training_data_and_handles_empty_input(spark):
    model = PitmanYorModel.fit(
        documents(spark, []), ModelSettings(**FAST_SAMPLER_SETTINGS)
    )
    scored_df = model.score(documents(spark, [(1, "a b")]))
    assert_rows_equal(scored_df, [(1, 3, 0, 0.0, 3 * math.log10(0.5), 2.0)])
    assert model.score(documents(spark, [])).isEmpty()
