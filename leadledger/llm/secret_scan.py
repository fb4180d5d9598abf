"""Detect and mask credentials using known patterns and Shannon entropy."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from leadledger.llm.arrays import merge_spans, replace_spans
from leadledger.llm.tasks import with_computed_columns

_KEY_NAME_PATTERN = "password|passwd|secret|token|api_?key"

# Known secret formats as (kind, regex, minimum secret length). The last group captures the secret.
SECRET_PATTERNS = (
    (
        "assign",
        rf"""(?i)({_KEY_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)

# High-entropy strings that are not secrets: UUIDs, integrity digests, alphabets and placeholders.
ALLOWLIST_PATTERNS = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(1|256|384|512)-",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|placeholder|changeme|dummy",
)

_CANDIDATE_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_FINDINGS_SCHEMA = (
    f"secrets {_SPANS_TYPE}, secret_matches {_SPANS_TYPE}, masked_text string"
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class CharacterClass:
    """Sliding window size and entropy threshold for strings that fully match `pattern`."""

    name: str
    pattern: str
    window: int
    min_bits: float


# The first matching class applies. Each requires a character mix that ordinary words lack.
CHARACTER_CLASSES = (
    CharacterClass("hex", r"(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+", 20, 3.0),
    CharacterClass("base36", r"(?=(?:\D*\d){2})(?:[0-9A-Z]+|[0-9a-z]+)", 20, 3.6),
    CharacterClass(
        "base64", r"(?=.*\d)(?=(?:[^A-Z]*[A-Z]){4})(?=(?:[^a-z]*[a-z]){4}).+", 24, 4.1
    ),
)


@dataclass(frozen=True)
class SecretScanConfig:
    """Secret detection settings. The allowlist applies to entropy findings, not pattern matches."""

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS
    mask: str = "[SECRET]"

    def find(self, text: str) -> list[Span]:
        """Return each secret's (kind, start, end), sorted by start, pattern matches first on ties."""
        return self.search(text)[0]

    def search(self, text: str) -> tuple[list[Span], list[Span]]:
        """Return secret spans and full match spans (including assignment keys), sorted by start."""
        matches = [
            (kind, match)
            for kind, pattern, min_length in SECRET_PATTERNS
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= min_length
        ]
        pattern_spans = [
            (kind, *match.span(match.lastindex)) for kind, match in matches
        ]
        full_spans = [(kind, *match.span()) for kind, match in matches]
        covered = np.zeros(len(text), bool)
        for _, start, end in pattern_spans:
            covered[start:end] = True
        entropy_spans = [
            span
            for span in self._random_spans(text)
            if not covered[span[1] : span[2]].all()
        ]
        return sorted(pattern_spans + entropy_spans, key=itemgetter(1)), sorted(
            full_spans + entropy_spans, key=itemgetter(1)
        )

    @property
    def candidate(self) -> str:
        """Regex matching strings at least as long as the smallest entropy window."""
        return f"{_CANDIDATE_CHAR_PATTERN}{{{min((char_class.window for char_class in self.classes), default=20)},}}"

    def _random_spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.candidate, text):
            token, offset = match[0], match.start()
            char_class = next(
                (
                    char_class
                    for char_class in self.classes
                    if re.fullmatch(char_class.pattern, token)
                ),
                None,
            )
            if char_class is None or any(
                re.search(pattern, token) for pattern in self.allowed
            ):
                continue
            entropies = enumerate(window_entropies(token, char_class.window), offset)
            windows = [
                (pos, pos + char_class.window)
                for pos, bits in entropies
                if bits >= char_class.min_bits
            ]
            for start, end in merge_spans(windows):
                # A prefix or suffix shorter than a window cannot be scored alone, so include it.
                start = offset if start - offset < char_class.window else start
                end = match.end() if match.end() - end < char_class.window else end
                yield f"entropy_{char_class.name}", start, end


def window_entropies(string: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, left to right, in bits per character.

    Entropy is log2(w) - sum(c * log2(c)) / w over character counts c; each step updates two counts.
    """
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for pos, char_in in enumerate(string):
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if pos >= window_size - 1:
            yield round((terms[window_size] - total) / window_size, 9)
            char_out = string[pos - window_size + 1]
            counts[char_out] -= 1
            total += terms[counts[char_out]] - terms[counts[char_out] + 1]


def scan_secrets(
    docs: DataFrame, config: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Add `secrets`, `secret_matches` and `masked_text` columns without a shuffle.

    `secrets` lists (kind, start, end) spans in code points. Matches of one pattern are leftmost
    and non-overlapping; spans of different kinds may overlap and are merged for masking. For an
    assignment, `secrets` covers only the value, while `secret_matches` lists the same finding
    starting at the key. A high-entropy span is reported unless pattern matches fully cover it.

    Null or empty text has no secrets and is left unchanged. Long text is never truncated. Rows are
    processed independently of their ids, and empty input returns no rows. Existing columns with
    the three output names are replaced; all others are preserved.
    """
    scanned_df = with_computed_columns(
        docs, partial(_scan, config), _FINDINGS_SCHEMA, "text"
    )
    return scanned_df.withColumn("masked_text", coalesce("masked_text", "text"))


def _scan(config: SecretScanConfig, texts: pa.Array) -> tuple[list, list, list]:
    """Return each text's secret spans, full match spans and masked text (None if no secrets)."""
    secrets = [[]] * len(texts)
    matches = [[]] * len(texts)
    masked_texts = [None] * len(texts)
    # Prefilter in one native pass to skip texts with no possible pattern match or entropy candidate.
    prefilter = f"(?i:{_KEY_NAME_PATTERN})|AKIA|[0-9a-f]{{16}}|{config.candidate}"
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter)
    ).to_pylist():
        text = texts[row].as_py()
        secret_spans, full_spans = config.search(text)
        if secret_spans:
            secrets[row], matches[row] = secret_spans, full_spans
            masked_texts[row] = replace_spans(
                text, [span[1:] for span in secret_spans], config.mask
            )
    return secrets, matches, masked_texts
