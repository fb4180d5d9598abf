"""Classify pages by URL, applying host and path rules first and then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import partial, reduce
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    least,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from leadledger.llm.tasks import with_computed_columns
from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import materialize

# Rule lists up to this size are evaluated as column expressions; longer lists use a join.
MAX_INLINE_RULES = 64

# An Aho-Corasick automaton uses about 40 bytes of memory per term character.
MAX_AUTOMATON_CHARACTERS = 4_000_000

# Terms for which a single match indicates an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# (term, weight) pairs for terms that also have benign uses.
SOFT_TERMS = (
    ("ads", 1.0),
    ("adult", 1.5),
    ("bet", 1.5),
    ("bets", 1.5),
    ("betting", 1.5),
    ("bonus", 1.0),
    ("cash", 1.0),
    ("cheap", 1.0),
    ("click", 0.5),
    ("crack", 1.5),
    ("dating", 1.0),
    ("download", 0.5),
    ("escort", 1.5),
    ("farm", 0.5),
    ("free", 0.5),
    ("girls", 1.0),
    ("hot", 1.0),
    ("jackpot", 1.5),
    ("loans", 1.0),
    ("nude", 1.5),
    ("payday", 1.5),
    ("pills", 1.5),
    ("poker", 1.5),
    ("replica", 1.0),
    ("sex", 1.5),
    ("slots", 1.5),
    ("spam", 1.5),
    ("torrent", 1.5),
    ("track", 1.0),
    ("win", 0.5),
)

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TERM_MATCHES_SCHEMA = (
    "soft_terms array<struct<term: string, is_strict: boolean, weight: double>>"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains a strict term, or if its distinct soft terms reach both
    `min_soft_terms` and `min_soft_weight`.

    If set, `table` (columns `term`, `is_strict` and `weight`, any size) overrides `strict` and
    `soft`. Terms are deduplicated case-insensitively, preferring strict, then the highest weight.
    """

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[tuple[str, float], ...] = SOFT_TERMS
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0
    table: DataFrame | None = None


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` (allow or block) for each `url`.

    The longest matching rule takes precedence. Ties go to the first rule in a list, or to the block
    rule in a DataFrame of `verdict`, `host` and `path`. If no rule matches, the vocabulary sets the
    verdict; its matches are reported in `strict_terms`, `soft_terms` and `soft_weight`. Terms match
    case-insensitively anywhere in the percent-decoded URL, regardless of its length, unless they
    are adjacent to a letter. No shuffle is needed for a short rule list and a vocabulary that fits
    in one automaton.

    A URL that is null or lacks `://` gets an empty host and path, and null URLs are allowed. Rows
    are classified independently, and empty input returns no rows. Other columns are preserved
    unless an output column overwrites them. Rules and terms with null fields are ignored, except
    that a null weight defaults to 0.
    """
    parsed = _with_term_matches(pages, vocabulary).withColumns(_parse_host_and_path())
    matches = coalesce("soft_terms", array())
    soft_matches = F.filter(matches, lambda match: ~match["is_strict"])
    scored = parsed.withColumns(
        {
            "strict_terms": F.filter(matches, lambda match: match["is_strict"])["term"],
            "soft_terms": soft_matches["term"],
            "soft_weight": aggregate(
                soft_matches["weight"], lit(0.0), lambda acc, x: acc + x
            ),
        }
    )
    if isinstance(rules, Sequence) and len(rules) <= MAX_INLINE_RULES:
        with_rule = scored.withColumn("rule", _match_inline_rules(rules))
    else:
        rule_matches = _match_rules_by_join(
            pages.withColumns(_parse_host_and_path()), _build_rule_table(pages, rules)
        )
        with_rule = _join_lookup_column(scored, rule_matches, ["host", "path"], "rule")
    is_flagged = (size("strict_terms") > 0) | (
        (size("soft_terms") >= vocabulary.min_soft_terms)
        & (col("soft_weight") >= vocabulary.min_soft_weight)
    )
    verdict = coalesce("rule.verdict", when(is_flagged, "block").otherwise("allow"))
    return with_rule.withColumns({"rule": col("rule.name"), "verdict": verdict})


def _parse_host_and_path() -> dict[str, Column]:
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {"host": translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}


def _join_lookup_column(
    pages: DataFrame, lookup: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Left join column `name` from `lookup` on null-safe `keys`. Skewed keys can be split."""
    join_conditions = [expr(f"page.{key} <=> found.{key}") for key in keys]
    joined = (
        pages.drop(name)
        .alias("page")
        .join(materialize(lookup).alias("found"), join_conditions, "left")
    )
    return joined.select("page.*", f"found.{name}")


def _match_inline_rules(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        fields = lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        return when(host_matches & col("path").startswith(rule.path), struct(*fields))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    no_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_rule)


def _build_rule_table(
    pages: DataFrame, rules: Sequence[UrlRule] | DataFrame
) -> DataFrame:
    """Return the rules as a DataFrame with a tie-breaking `rank` column."""
    if isinstance(rules, Sequence):
        rows = [(*astuple(rule), rank) for rank, rule in enumerate(rules)]
        schema = "verdict string, host string, path string, rank int"
        return pages.sparkSession.createDataFrame(rows, schema)
    ranked = rules.select(
        "verdict", "host", "path", expr("int(verdict = 'allow') AS rank")
    )
    return ranked.where("verdict IN ('allow', 'block')").dropna().distinct()


def _match_rules_by_join(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` per matched host and path, joining on host suffix, then path prefix.

    Candidate join keys are limited to the host depths and prefix lengths that the rules cover, so
    this scales to any number of rules per host.
    """
    depth = size(split("host", r"\."))
    (max_depth,) = rules.agg(F.max(depth)).first()
    rules = rules.withColumnsRenamed({"host": "suffix", "path": "prefix"})
    prefix_lengths = rules.groupBy("suffix").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    suffixes = (
        parsed_urls.select("host", "path")
        .distinct()
        .withColumn(
            "depth", explode(sequence(lit(1), least(depth, lit(max_depth or 1))))
        )
        .withColumn("suffix", expr("substring_index(host, '.', -depth)"))
    )
    prefixes = skew_join(suffixes, prefix_lengths, ["suffix"]).withColumn(
        "prefix",
        explode(array_distinct(transform("lengths", lambda n: left("path", n)))),
    )
    name = concat("suffix", "prefix")
    best_rule = F.min(
        struct(-length(name), "rank", name.alias("name"), "verdict")
    ).alias("rule")
    return (
        skew_join(prefixes, rules, ["suffix", "prefix"])
        .groupBy("host", "path")
        .agg(best_rule)
    )


def _with_term_matches(pages: DataFrame, vocabulary: UrlVocabulary) -> DataFrame:
    """Add each URL's sorted term matches, both strict and soft, as `soft_terms`."""
    if vocabulary.table is None:
        soft_terms = ((term, False, weight) for term, weight in vocabulary.soft)
        return _search_with_automaton(
            pages, [*soft_terms, *((term, True, 0.0) for term in vocabulary.strict)]
        )
    terms = vocabulary.table.selectExpr(
        "term", "is_strict", "coalesce(double(weight), 0)"
    ).dropna()
    (n_chars,) = terms.agg(F.sum(length("term") + 1)).first()
    n_buckets = (n_chars or 0) // MAX_AUTOMATON_CHARACTERS + 1
    if n_buckets == 1:
        return _search_with_automaton(pages, terms.collect())

    # Hash a large vocabulary into buckets and run one pass per bucket over the distinct URLs only.
    urls = materialize(pages.select("url").distinct())
    bucket = pmod(F.hash(lower("term")), lit(n_buckets))
    results = (
        _search_with_automaton(urls, terms.where(bucket == i).collect())
        for i in range(n_buckets)
    )
    bucket_matches = (materialize(df.where("size(soft_terms) > 0")) for df in results)
    matches = reduce(DataFrame.unionByName, bucket_matches)
    merged_terms = sort_array(flatten(collect_list("soft_terms"))).alias("soft_terms")
    return _join_lookup_column(
        pages, matches.groupBy("url").agg(merged_terms), ["url"], "soft_terms"
    )


def _search_with_automaton(
    pages: DataFrame, terms: Iterable[tuple[str, bool, float]]
) -> DataFrame:
    automaton = ahocorasick.Automaton()
    for entry in sorted((term.lower(), *attrs) for term, *attrs in terms if term):
        automaton.add_word(entry[0], entry)
    automaton.make_automaton()
    broadcast_automaton = pages.sparkSession.sparkContext.broadcast(
        automaton if len(automaton) else None
    )
    return with_computed_columns(
        pages, partial(_find_terms, broadcast_automaton), _TERM_MATCHES_SCHEMA, "url"
    )


def _find_terms(automaton: Broadcast, urls: pa.Array) -> list[list]:
    def match_whole_words(url: str | None) -> list[tuple]:
        padded = f" {unquote(url or '').lower()} "
        matches = {
            entry
            for end_index, entry in automaton.value.iter(padded, 1, len(padded) - 1)
            if not (
                padded[end_index - len(entry[0])].isalpha()
                or padded[end_index + 1].isalpha()
            )
        }
        return sorted(matches)

    return [
        (
            list(map(match_whole_words, urls.to_pylist()))
            if automaton.value
            else [[]] * len(urls)
        )
    ]
