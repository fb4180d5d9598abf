"""Tests for URL rules and the weighted vocabulary. All URLs are fictitious."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from leadledger.llm import url_filter
from leadledger.llm.queries import URL_RULES
from leadledger.llm.url_filter import UrlRule, UrlVocabulary, classify_urls
from tests.builders import make_df
from tests.compare import assert_rows_equal, physical_plan


def pages(spark, urls):
    df = spark.createDataFrame([(url,) for url in urls], "url string")
    return df.withColumns({name: lit(0) for name in ("host", "verdict", "soft_terms")})


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (
            "http://example.net/en/casino",
            "example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?a=/b", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "http://x.example.com/de/1",
            "x.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        ("a://É.org/fr/b://c/", "É.org", "/fr/b://c/", "org/fr/", "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(pages(spark, [case[0] for case in cases]), URL_RULES)
    assert "Exchange" not in physical_plan(classified_df)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = [
        ("http://best-CASINO24.example/", ["casino"], [], "block"),
        ("http://a.example/%63asino", ["casino"], [], "block"),
        ("casino", ["casino"], [], "block"),
        ("http://a.example/" + "b/" * 100_000 + "warez", ["warez"], [], "block"),
        ("http://specialist.example/essex/better/casinoé", [], [], "allow"),
        ("http://cheap-pills.example/", [], ["cheap", "pills"], "block"),
        ("http://free.example/?bets", [], ["bets", "free"], "block"),
        ("http://pills.example/pills/pills", [], ["pills"], "allow"),
        ("http://free.example/download/win", [], ["download", "free", "win"], "allow"),
    ]
    classified_df = classify_urls(pages(spark, [case[0] for case in cases]))
    assert_rows_equal(
        classified_df.select("url", "strict_terms", "soft_terms", "verdict"), cases
    )


def test_first_rule_wins_ties_and_empty_inputs_are_allowed(spark):
    rules = [UrlRule("block", "example", "/ab"), UrlRule("allow", "a.example", "/")]
    pages_df = pages(spark, ["http://a.example/ab", "http://casino.test/"])
    classified_df = classify_urls(pages_df, rules, UrlVocabulary(strict=(), soft=()))
    assert_rows_equal(
        classified_df.select("rule", "verdict"),
        [("example/ab", "block"), (None, "allow")],
    )
    assert classify_urls(pages(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        UrlRule("deny", "example")


def reference_verdict(url, rules, terms):
    """Return the rule, verdict, strict terms and soft terms using brute-force substring search."""
    host, path = re.search("://([^/]*)(.*)", url).groups()
    suffixes = [
        host.split(".", maxsplit)[-1] for maxsplit in range(host.count(".") + 1)
    ]
    candidates = {
        suffix + path[:end] for suffix in suffixes for end in range(len(path) + 1)
    }
    rule = min(
        candidates & rules.keys(),
        key=lambda n: (-len(n), rules[n] == "allow", n),
        default=None,
    )
    boundaries = [i for i, char in enumerate(f" {url} ") if not char.isalpha()]
    matches = sorted(
        {url[start : end - 1] for start in boundaries for end in boundaries[1:]}
        & terms.keys()
    )
    strict, soft = (
        [term for term in matches if terms[term][0] == is_strict]
        for is_strict in (True, False)
    )
    blocked_by_terms = (
        strict or len(soft) >= 2 and sum(terms[term][1] for term in soft) >= 2
    )
    return rule, rules.get(rule, "block" if blocked_by_terms else "allow"), strict, soft


@pytest.mark.parametrize("characters", [4_000_000, 400_000])
def test_large_term_and_rule_tables_match_brute_force(spark, monkeypatch, characters):
    monkeypatch.setattr(url_filter, "MAX_AUTOMATON_CHARACTERS", characters)
    rng, terms, rules = Random(1), {}, {}

    def random_text(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_host_path():
        labels = [random_text("abcd", 1, 3) for _ in range(rng.randint(2, 3))]
        host = rng.choice(["hot.test", ".".join(labels)])
        return f"{host}/{random_text('abcdé-/', 2, 8)}"

    while len(rules) < 100_000:
        rules[random_host_path()] = rng.choice(["allow", "block"])
    while len(terms) < 100_000:
        terms[random_text("abcdé-7", 4, 9)] = rng.random() < 0.1, rng.choice(
            [0.5, 1.0, 1.5]
        )
    prefixes = rng.choices(["http://x.", "http://x", "http://"], k=2000)
    urls = [
        prefix + random_host_path() + random_text("abcdé-7/", 0, 25)
        for prefix in prefixes
    ]
    rule_rows = [
        (rules[name], *re.match("([^/]*)(.*)", name).groups()) for name in rules
    ]
    rule_rows.append(("block", None, "/"))
    term_rows = [(term, *attributes) for term, attributes in terms.items()]
    classified_df = classify_urls(
        pages(spark, urls),
        make_df(spark, "verdict string, host string, path string", rule_rows),
        UrlVocabulary(
            table=make_df(
                spark, "term string, is_strict boolean, weight real", term_rows
            )
        ),
    )
    expected = [(url, *reference_verdict(url, rules, terms)) for url in urls]
    assert_rows_equal(
        classified_df.select("url", "rule", "verdict", "strict_terms", "soft_terms"),
        expected,
    )
    assert len({(rule is None, verdict) for _, rule, verdict, *_ in expected}) == 4


def test_long_rule_list_breaks_ties_by_rule_order(spark):
    rules = [UrlRule("allow", "example", "/ab"), UrlRule("block", "a.example", "/")]
    rules += [UrlRule("block", f"host{i}") for i in range(100)]
    classified_df = classify_urls(
        pages(spark, ["http://a.example/ab", "http://w.host99/", None]), rules
    )
    assert_rows_equal(
        classified_df.select("rule", "verdict"),
        [("example/ab", "allow"), ("host99/", "block"), (None, "allow")],
    )
