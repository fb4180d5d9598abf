"""Match each label to the first of its tenant's ordered tokens, for rule lists of any size.

Short token lists are joined to the rows and scanned in order. Long lists use an inverted index
that keys each token by its rarest UTF-8 byte n-gram. Each distinct label is joined to the index on
its own n-grams and tested only against the resulting candidates. Cost therefore scales with the
length of the distinct labels, and each row needs one lookup regardless of the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    contains,
    expr,
    get,
    lit,
    lower,
    pmod,
    size,
    transform,
)

from leadledger.functions.columns import reusable
from leadledger.functions.marketing import has_word
from leadledger.operators.joins import (
    fits_broadcast,
    materialize_if_small,
    get_broadcast_threshold,
    estimated_size_bytes,
    filter_to_tenants,
    skew_join,
)
from leadledger.storage.scratch import release_materialized, materialize

MAX_COMPILED_TOKENS = 100

# Rules too large to broadcast are replicated this many times for a join salted by label hash.
RULE_REPLICATION_FACTOR = 16

# Each token is indexed by an n-gram of the largest of these widths that fits in it.
_NGRAM_WIDTHS = "array(1, 2, 4)"
_LABEL_KEY = ("tenant_id", "_text")


def join_first_match(
    rows: DataFrame, rules: DataFrame, whole_words: bool
) -> tuple[DataFrame, Column]:
    """Return the rows joined to their tenant's rules, and a column for the first match's market.

    Labels of tenants with long rule lists are read and matched eagerly. The matches are broadcast
    if Spark finds them small enough, and shuffle-joined otherwise. Short lists are broadcast up to
    `get_broadcast_threshold`; above it, the join is salted by label.
    """
    max_rule_count, can_broadcast = _get_rule_stats(rules)
    rows = rows.withColumn("_text", lower("label"))
    market = _first_match_expr(
        0 if whole_words else min(max_rule_count, MAX_COMPILED_TOKENS), whole_words
    )
    if max_rule_count > MAX_COMPILED_TOKENS:
        long_lists = rules.where(size("rules") > MAX_COMPILED_TOKENS)
        matches = _materialize_for_stats(
            _match_with_index(
                filter_to_tenants(rows, long_lists), long_lists, whole_words
            )
        )
        rows = skew_join(rows, matches, _LABEL_KEY, "left")
        market = coalesce("_indexed", market)
    if can_broadcast:
        return (
            skew_join(rows, broadcast(_summarize_rules(rules)), ["tenant_id"], "left"),
            market,
        )
    salted_rows = rows.withColumn(
        "_copy", pmod(F.hash("_text"), lit(RULE_REPLICATION_FACTOR))
    )
    replicated_rules = _summarize_rules(rules).selectExpr(
        "*", f"explode(sequence(0, {RULE_REPLICATION_FACTOR - 1})) AS _copy"
    )
    return (
        skew_join(salted_rows, replicated_rules, ["tenant_id", "_copy"], "left"),
        market,
    )


def can_match_without_shuffle(rules: DataFrame) -> bool:
    """Return whether input of any size can be matched against these rules without a shuffle."""
    max_rule_count, can_broadcast = _get_rule_stats(rules)
    return can_broadcast and max_rule_count <= MAX_COMPILED_TOKENS


def build_index(rules: DataFrame) -> DataFrame:
    """Index each `rule` by its token's least frequent n-gram (`run`) within the tenant."""
    return (
        rules.selectExpr("tenant_id", "explode(rules) AS rule")
        .selectExpr("*", "binary(rule.token) AS bytes")
        .selectExpr(
            "*",
            f"array_max(filter({_NGRAM_WIDTHS}, width -> width <= length(bytes))) AS width",
        )
        .transform(_explode_ngrams)
        .selectExpr("*", "count(*) OVER (PARTITION BY tenant_id, run) AS demand")
        .groupBy("tenant_id", "rule")
        .agg(expr("min(struct(demand, run)).run AS run"))
    )


def _summarize_rules(rules: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select each tenant's `secondary_market`, plus its tokens and markets if the list is short."""
    short_list_expr = f"if(size(rules) > {MAX_COMPILED_TOKENS}, NULL, rules)"
    array_exprs = (
        f"{short_list_expr}.token AS _tokens",
        f"{short_list_expr}.market AS _markets",
    )
    return rules.selectExpr("tenant_id", "secondary_market", *array_exprs, *extra_exprs)


def _get_rule_stats(rules: DataFrame) -> tuple[int, bool]:
    """Return the maximum rule list length and whether the summarized rules can be broadcast."""
    if fits_broadcast(rules):
        lengths = rules.select(size("rules")).collect()
        return max((length or 0 for (length,) in lengths), default=0), True
    max_rule_count, size_bytes = (
        _summarize_rules(rules, "size(rules) AS n")
        .agg(F.max("n"), estimated_size_bytes())
        .first()
    )
    return max_rule_count or 0, size_bytes <= get_broadcast_threshold(
        rules.sparkSession
    )


def _match_with_index(
    rows: DataFrame, rules: DataFrame, whole_words: bool
) -> DataFrame:
    """Return each distinct matched label with its first matching rule's market as `_indexed`."""
    labels = rows.select(*_LABEL_KEY).distinct()
    ngrams = _explode_ngrams(
        labels.selectExpr("*", "binary(_text) bytes", f"explode({_NGRAM_WIDTHS}) width")
    )
    contains_token = has_word if whole_words else contains
    return (
        skew_join(
            ngrams, _materialize_for_stats(build_index(rules)), ["tenant_id", "run"]
        )
        .where(contains_token(col("_text"), col("rule.token")))
        .groupBy(*_LABEL_KEY)
        .agg(F.min("rule")["market"].alias("_indexed"))
    )


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """Explode `bytes` into one row per n-gram (`run`) of length `width`."""
    return (
        rows.where("length(bytes) >= width")
        .selectExpr("*", "explode(sequence(1, length(bytes) - width + 1)) AS start")
        .selectExpr("*", "substr(bytes, start, width) AS run")
    )


def _materialize_for_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` so its size is known. Small results (e.g. micro-batches) leave no files."""
    materialized = materialize(df)
    result = materialize_if_small(materialized)
    if result is not materialized:
        release_materialized(materialized)
    return result


@reusable
def _first_match_expr(num_unrolled: int, whole_words: bool) -> Column:
    """Build an expression that returns the market of the first matching token.

    The first `num_unrolled` checks form a compiled CASE that short-circuits on a match or at the
    end of the list. A loop handles any remaining tokens. It also keeps the checks out of the
    whole-stage codegen method, which would otherwise be too large for the JVM to compile.
    """
    when_clauses = [
        f"WHEN get(_tokens, {index}) IS NULL THEN -1 " * (index.bit_count() <= 1)
        + f"WHEN contains(_text, get(_tokens, {index})) THEN {index}"
        for index in range(num_unrolled)
    ]
    case_expr = f"CASE {' '.join(when_clauses)} WHEN get(_tokens, {num_unrolled}) IS NULL THEN -1 END"
    contains_token = has_word if whole_words else contains
    match_flags = transform(
        "_tokens", lambda token: contains_token(col("_text"), token)
    )
    fallback_index = array_position(match_flags, True).cast("int") - 1
    return get("_markets", coalesce(expr(case_expr), fallback_index))
