"""DuckDB reference SQL for the expected query results, over views named after the input tables."""

from __future__ import annotations

from leadledger.llm.quality_rules import RULES, STANDARD_POLICY
from leadledger.llm.url_filter import SOFT_TERMS, STRICT_TERMS

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWERED_TEXT = f"translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS})"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

_WORD_POSITIONS_SQL = """
    SELECT doc_id, len(w) AS n_words, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM words
"""


def _ngram_sql(size: int | str, partition_keys: str = "doc_id") -> str:
    """Return SQL for the n-gram starting at the current row, truncated at the partition's end."""
    return f"""string_agg(word, ' ') OVER (
        PARTITION BY {partition_keys} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING
    )"""


NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, {_WORD_PATTERN}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, {_ngram_sql(5)} AS shingle FROM ({_WORD_POSITIONS_SQL})
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
overlaps_found AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM overlaps_found
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_TERM_ROWS = ", ".join(
    [f"('{term}', true, 0)" for term in STRICT_TERMS]
    + [f"('{term}', false, {weight})" for term, weight in SOFT_TERMS]
)

URL_VERDICTS = rf"""
WITH
rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
vocabulary(term, is_strict, weight) AS (VALUES {_TERM_ROWS}),
parsed AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
),
ruled AS (
    SELECT page_id,
        arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
        arg_max(verdict, length(r.host || r.path)) AS ruling
    FROM parsed p JOIN rules r
        ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    GROUP BY ALL
),
hits AS (
    SELECT page_id, string_agg(term, ',' ORDER BY NOT is_strict, term) AS found,
        sum(weight) AS total,
        bool_or(is_strict) OR count_if(NOT is_strict) >= 2 AND sum(weight) >= 2 AS suspect
    FROM pages JOIN vocabulary ON contains(lower(url_decode(url)), term)
    WHERE list_contains(regexp_split_to_array(lower(url_decode(url)), '\PL+'), term)
    GROUP BY page_id
)
SELECT page_id, host, path, rule,
    coalesce(ruling, CASE WHEN suspect THEN 'block' ELSE 'allow' END) AS verdict,
    coalesce(found, '') AS terms, coalesce(total, 0)::DOUBLE AS soft_weight
FROM parsed LEFT JOIN ruled USING (page_id) LEFT JOIN hits USING (page_id)
"""

BENCHMARK_OVERLAP = f"""
WITH
items AS (
    SELECT item_id, regexp_extract_all({_LOWERED_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS w,
        least(len(w), 10) AS size
    FROM benchmark WHERE size > 0
),
words AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS w FROM documents
),
item_windows AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(w) - size + 2), lambda i: array_to_string(w[i:i + size - 1], ' ')
    )) AS run
    FROM items
),
document_windows AS (
    SELECT doc_id, size, place, {_ngram_sql("size", "doc_id, size")} AS run
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM ({_WORD_POSITIONS_SQL})
    )
    QUALIFY place + size - 1 <= n_words
),
hits AS (SELECT * FROM document_windows JOIN item_windows USING (run)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word FROM hits
),
counts AS (
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        count(word) > 0 AS contaminated
    FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hit_words USING (doc_id)
    GROUP BY ALL
),
word_bounds AS (
    SELECT doc_id, word, length(own) AS width,
        sum(length(gap || own)) OVER (PARTITION BY doc_id ORDER BY word) AS stop
    FROM (
        SELECT doc_id, unnest(w) AS own, generate_subscripts(w, 1) AS word,
            unnest(regexp_split_to_array({_LOWERED_TEXT}, {_ALPHANUMERIC_WORD_PATTERN})) AS gap
        FROM documents JOIN words USING (doc_id) SEMI JOIN hits USING (doc_id)
    )
),
islands AS (
    SELECT doc_id, min(stop - width) AS start, max(stop) AS stop
    FROM (
        SELECT *, word - row_number() OVER (PARTITION BY doc_id ORDER BY word) AS island
        FROM word_bounds SEMI JOIN hit_words USING (doc_id, word)
    )
    GROUP BY doc_id, island
),
equal_words AS (
    SELECT doc_id, item_id, place, place - item_place AS diagonal,
        place - row_number() OVER (PARTITION BY doc_id, item_id, diagonal ORDER BY place) AS island
    FROM ({_WORD_POSITIONS_SQL}) SEMI JOIN hits USING (doc_id)
    JOIN (SELECT item_id, unnest(w) AS word, generate_subscripts(w, 1) AS item_place FROM items)
        USING (word)
),
longest AS (
    SELECT doc_id, max(place + size - first_place) AS matched
    FROM hits JOIN (
        SELECT doc_id, min(place) AS first_place, max(place) AS last_place
        FROM equal_words GROUP BY doc_id, item_id, diagonal, island
    ) USING (doc_id)
    WHERE place + size - 1 BETWEEN first_place AND last_place
    GROUP BY doc_id
)
SELECT counts.*, coalesce(listed, '') AS spans, coalesce(matched, 0) AS longest_match,
    2 * n_hit <= n_words AS kept
FROM counts LEFT JOIN longest USING (doc_id) LEFT JOIN (
    SELECT doc_id, string_agg(start || ':' || stop, ',' ORDER BY start) AS listed
    FROM islands GROUP BY doc_id
) USING (doc_id)
"""

_FAILURE_BITS = " + ".join(
    f"({failure_condition})::BIGINT * {1 << bit}"
    for bit, failure_condition in enumerate(RULES.values())
)

QUALITY_VERDICTS = rf"""
WITH
words AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD_PATTERN}) AS w,
        list_filter(string_split(t, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents
),
triples AS (
    SELECT doc_id, place, {_ngram_sql(3)} AS triple FROM ({_WORD_POSITIONS_SQL}) QUALIFY place + 2 <= n_words
),
repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + 3))))) AS covered
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1) GROUP BY ALL
),
measured AS (
    SELECT doc_id, len(w) AS n_words,
        length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(t, '\p{{Lu}}')) AS n_capitals,
        len(regexp_extract_all(t, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
        coalesce(covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•‣◦]\s'))) AS n_bullet_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…) *$'))) AS n_ellipsis_lines
    FROM words LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT ({" OR ".join(RULES[name] for name in STANDARD_POLICY.rules)}) AS kept,
    {_FAILURE_BITS} AS failed_rules, {STANDARD_POLICY.version} AS policy_version
FROM measured
"""

INFILLING_DIGESTS = """
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS t, length(t) AS n,
        [('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
cuts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN n = 0 OR regexp_matches(t, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || left(t, a) AS p, '<M>' || substr(t, a + 1, b - a) AS m,
        '<S>' || substr(t, b + 1) AS s
    FROM texts
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN a END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE t END)
        AS output_sha256,
    sha256(t) AS restored_sha256
FROM cuts
"""
