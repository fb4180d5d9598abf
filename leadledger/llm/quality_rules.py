"""Document quality rules, recorded in a ledger of metrics and failure bitmasks.

The text is scanned once, using only built-in functions and no shuffle. Policies and ablations run
on the ledger's bitmasks, so evaluating another policy never rescans the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    flatten,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from leadledger.llm.tasks import with_struct_fields

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition per rule. A rule's position is its bit in stored ledgers, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "some_repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}

_RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.rules) - set(RULES)):
            raise ValueError(f"unknown rules: {', '.join(unknown)}")

    @property
    def mask(self) -> int:
        return sum(_RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return col("failed_rules").bitwiseAND(self.mask) == 0


MINIMAL_POLICY = Policy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
        "mostly_bullets",
        "trailing_ellipses",
    ),
)
STRICT_POLICY = Policy(
    3,
    (
        *STANDARD_POLICY.rules,
        "some_repeated_phrases",
        "some_repeated_lines",
        "too_long",
    ),
)
POLICIES = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the MEASUREMENTS columns and a `failed_rules` bitmask with one bit per entry in RULES.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts words covered
    by a trigram that occurs more than once in the text.

    Null or empty text gets 0 for every metric and fails `too_short`. Long text is never truncated.
    Rows are evaluated independently, regardless of id, and empty input returns no rows. Existing
    columns are preserved unless an output column has the same name.
    """
    text = coalesce(col("text"), lit(""))
    tokenized = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    metrics = _let(
        tokenized, lambda parts: _measure_text(text, parts["words"], parts["lines"])
    )
    bits = [
        when(expr(condition), _RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    ]
    failure_mask = reduce(lambda left, right: left.bitwiseOR(right), bits).cast(
        "bigint"
    )
    return with_struct_fields(docs, metrics, MEASUREMENTS).withColumn(
        "failed_rules", failure_mask
    )


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write document ids, metrics and failure bitmasks to a new Parquet directory and read it back."""
    ledger = evaluate_rules(docs).select("doc_id", *MEASUREMENTS, "failed_rules")
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` used to compute it."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule in each policy. An empty ledger returns no rows.

    `n_failed` counts the documents that fail the rule. `n_regained` and `words_regained` count the
    documents, and their words, that fail no other rule in the policy and would be kept without it.
    `fails_with` is a bitmask of the policy's other rules that fail on any of the same documents.
    """
    counts_by_mask = ledger.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            lit(_RULE_BITS[name]).cast("bigint").alias("bit"),
            lit(policy.mask & ~_RULE_BITS[name]).cast("bigint").alias("others"),
        )
        for policy in policies
        for name in policy.rules
    ]
    fails_rule = col("failed_rules").bitwiseAND(col("bit")) != 0
    other_failures = col("failed_rules").bitwiseAND(col("others"))
    is_only_failure = fails_rule & (other_failures == 0)
    return (
        counts_by_mask.select("*", inline(array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_only_failure, col("documents")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "words_regained"
            ),
            bit_or(when(fails_rule, other_failures).otherwise(0)).alias("fails_with"),
        )
    )


def _measure_text(text: Column, words: Column, lines: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return rtrim(line).endswith("...") | rtrim(line).endswith("…")

    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*[metrics[name].cast("bigint").alias(name) for name in MEASUREMENTS])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting by hash makes duplicates adjacent."""

    def hash_trigram(position: Column) -> Column:
        key = xxhash64(words[position], words[position + 1], words[position + 2])
        return struct(key.alias("key"), position.alias("place"))

    def count_covered(trigrams: Column) -> Column:
        def get_word_positions(i: Column) -> Column:
            starts = trigrams[i - 1]["place"], trigrams[i]["place"]
            return array(*[start + offset for start in starts for offset in range(3)])

        indices = sequence(lit(1), size(trigrams) - 1)
        duplicate_idx = F.filter(
            indices, lambda i: trigrams[i]["key"] == trigrams[i - 1]["key"]
        )
        return size(
            array_distinct(flatten(transform(duplicate_idx, get_word_positions)))
        )

    return _let(
        sort_array(transform(sequence(lit(0), size(words) - 3), hash_trigram)),
        count_covered,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for reuse in `body`, including inside nested lambdas."""
    return transform(array(value), body)[0]
