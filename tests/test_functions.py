"""Edge-case tests for the column expressions."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit, transform

from leadledger import Cadence
from leadledger.functions import dates, documents, marketing, numbers, text
from tests.builders import make_df
from tests.compare import collect_sorted


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, f"n int, x {data_type}", enumerate(values))
    return [value for _, value in collect_sorted(df.select("n", column_fn(col("x"))))]


def check(spark, column_fn, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_parse_number_accepts_only_plain_numeric_strings(spark):
    valid = {"07": 7, "7.": 7, ".5": 0.5, "-1e2": -100, "\t+3.7\N{NO-BREAK SPACE}": 3.7}
    invalid = [
        "NaN",
        "Infinity",
        "$5",
        "1,050",
        "5d",
        "0x1p3",
        "12abc",
        ".",
        "1e15",
        "٣",
        "",
    ]
    check(spark, numbers.parse_number, valid | dict.fromkeys([*invalid, None]))


def test_integer_or_zero_truncates_toward_zero(spark):
    check(
        spark,
        numbers.integer_or_zero,
        {"3.9": 3, "-3.9": -3, "1e3": 1000, "x": 0, None: 0},
    )


def test_micros_convert_exactly(spark):
    amounts = {
        999_999_999_999_999: Decimal("999999999.999999"),
        -1: Decimal("-0.000001"),
    }
    check(spark, numbers.micros_to_currency, amounts, "bigint")


def test_rounding_is_half_even_and_ignores_float_error(spark):
    expected = {
        2.675: 2.68,
        0.125: 0.12,
        0.1250000001: 0.12,
        -0.135: -0.14,
        1e35: 1e35,
        None: None,
    }
    check(spark, lambda x: numbers.rounded(x, 2), expected, "double")


def test_safe_ratio_is_null_for_near_zero_or_negative_denominator(spark):
    expected = {0.1 + 0.2 - 0.3: None, -2.0: None, 0.5: 2.0}
    check(spark, lambda x: numbers.safe_ratio(lit(1.0), x), expected, "double")


def test_normalized_key_trims_unicode_whitespace_and_lowercases(spark):
    check(spark, text.normalized_key, {"\N{IDEOGRAPHIC SPACE}É a\t\n": "é a", None: ""})


def test_date_parsing_requires_valid_date_in_exact_format(spark):
    invalid = [
        "20260230",
        "2026031",
        "202603011",
        "00000101",
        "20260301\n",
        "(other)",
        None,
    ]
    check(
        spark,
        dates.parse_compact_date,
        {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )
    invalid = ["2026-02-30", "2026-3-1", " 2026-03-01", "2026-03-01T00"]
    check(
        spark,
        dates.parse_iso_date,
        {"2026-03-01": date(2026, 3, 1)} | dict.fromkeys(invalid),
    )


def test_timestamp_parsing_applies_offset_and_defaults_to_utc(spark):
    expected = {
        "2026-06-08T11:00:00": datetime(2026, 6, 8, 11),
        "2026-06-08T11:00:00.25Z": datetime(2026, 6, 8, 11, 0, 0, 250000),
        "2026-06-08T11:00:00-00:30": datetime(2026, 6, 8, 11, 30),
        "2026-06-08T11:00:60Z": None,
        "2026-06-08T11:00:00.1234567Z": None,
        "2026-06-08": None,
    }
    check(spark, dates.parse_iso_time, expected)


def test_weekly_labels_use_iso_week_and_month_of_week_start(spark):
    def format_labels(day):
        start = dates.period_start(day, Cadence.WEEKLY)
        return concat_ws(" ", start, *dates.period_labels(start).values())

    expected = {
        date(2026, 1, 1): "2025-12-29 2026-W01 2025-12",
        date(2027, 1, 3): "2026-12-28 2026-W53 2026-12",
        date(2024, 12, 30): "2024-12-30 2025-W01 2024-12",
    }
    check(spark, format_labels, expected, "date")


def test_channel_mapping_uses_first_exact_group_match(spark):
    expected = {
        "Organic Search": "organic",
        "Referral": "direct",
        "paid search": "other",
    }
    check(spark, marketing.channel_of, expected | {None: "other"})


def test_non_brand_campaign_matches_is_branded_but_has_non_brand_type(spark):
    names = ["OR - BRAND", "OR - Non-Brand", "nonbrand", "Generic", None]
    assert evaluate(spark, marketing.is_branded, names) == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert (
        evaluate(spark, marketing.campaign_type, names) == ["brand"] + ["non_brand"] * 4
    )


def test_whole_word_match_treats_tokens_as_literals(spark):
    expected = {
        "x a.b\\ y": True,
        "a.b\\": True,
        "axb\\": False,
        "éa.b\\": False,
        "a.b\\1": False,
    }
    check(spark, lambda x: marketing.has_word(x, lit("a.b\\")), expected)


def test_json_parsing_accepts_only_single_well_formed_object(spark):
    # The malformed documents are synthetic.
    valid = ["{}", ' {"a": "1"}\n', '{"a": [1], "b": {"c": null}}']
    invalid = [
        '{"a": "1"',
        '{"a": "1"} x',
        "{}{}",
        "{}}",
        "[{}]",
        "null",
        "{'a': 1}",
        "",
        None,
    ]
    invalid += [
        '{"a": "1"},"x":1',
        "{},{}",
        '{}],"x":[{}',
        '{},{"_seal":1}]}',
        '"{}"',
        '{"a": NaN}',
    ]
    bodies_df = make_df(spark, "body string", [(body,) for body in valid + invalid])
    parsed_df = documents.with_json_object(bodies_df, "parsed", "body", "a string")
    assert [body for (body,) in collect_sorted(parsed_df.dropna(), "body")] == sorted(
        valid
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a é,"\\\t', max_size=6), min_size=1, max_size=5), min_size=20
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_parsing_round_trips_python_csv_output(spark, rows, quoting):
    rows.append(['""' * 50_000, "after a very long cell"])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)

    def parse_line(line):
        return transform(documents.csv_cells(line), documents.unquoted)

    def parse_csv(document):
        return transform(documents.split_csv_lines(document), parse_line)

    assert evaluate(spark, parse_csv, [buffer.getvalue()]) == [rows]
