"""Fill-in-the-middle (FIM): move a text's middle to the end so a causal model learns infilling.

Based on Bavarian et al., "Efficient training of language models to fill in the middle" (2022).
Split points are sampled as ranks among a text's unit boundaries, and a learned index maps them to
byte offsets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    instr,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    substr,
    substring,
    when,
)

from leadledger.functions.columns import as_column
from leadledger.functions.text import or_empty
from leadledger.llm.arrays import to_utf8_buffer
from leadledger.llm.rank_index import RankIndex
from leadledger.llm.tasks import (
    with_computed_columns,
    slice_by_size,
    with_struct_fields,
)
from leadledger.llm.words import WHITESPACE

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Bytes of text indexed per batch, small enough to keep the arrays in the CPU cache.
_INDEX_BYTES = 1 << 17


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_whitespace = np.isin(data, np.frombuffer(WHITESPACE, np.uint8))
    return ~is_whitespace & np.roll(is_whitespace, 1)


# Masks of the bytes that start a unit. Words include trailing whitespace, and lines their newline.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "code_point": lambda data: data & 0xC0 != 0x80,
    "word": _word_start_mask,
    "line": lambda data: np.roll(data, 1) == ord("\n"),
}


@dataclass(frozen=True)
class InfillingRule:
    """FIM settings: the split unit, the share of texts transformed, and the SPM share of those."""

    seed: int = 1
    unit: str = "code_point"
    percent: int = 90
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    index_error: int = 31

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"the unit must be one of {', '.join(UNITS)}")
        is_nested = any(inner in outer for inner, outer in permutations(self.marks, 2))
        pairs = product(self.marks, repeat=2)
        if is_nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError("marks that overlap could not be told apart in the output")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(docs: DataFrame, rule: InfillingRule = InfillingRule()) -> DataFrame:
    """Split each text at two points and reorder the segments. Adds or overwrites these columns:

        n_units                      number of code points, words or lines in the text
        form                         'psm' (prefix, suffix, middle), 'spm', or 'plain'
        prefix_chars, middle_chars   segment lengths in code points; null if plain
        output                       the reordered segments with sentinels, or the plain text

    Split points and form are derived from the SHA-256 of `seed:doc_id`, so they are deterministic
    across reruns and vary by seed. No shuffle is required, and long texts are not truncated. Equal
    split points give an empty middle. Null text is treated as empty. A row stays plain if its text
    is empty or contains a sentinel, or if its id is null. Duplicate rows produce identical output,
    and empty input returns no rows.
    """
    digest = sha2(concat(lit(f"{rule.seed}:"), col("doc_id").cast("string")), 256)
    draws = [conv(digest.substr(8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)]
    schema = "output struct<units: bigint, first: int, second: int>"
    offsets_df = with_computed_columns(
        docs, partial(_locate_cuts, rule), schema, "text", *draws[:2]
    )

    text = or_empty("text")
    middle_start = col("output.first")
    middle_end = col("output.second")
    prefix, middle, suffix = (
        substring(text.cast("binary"), start + 1, end - start).cast("string")
        for start, end in (
            (lit(0), middle_start),
            (middle_start, middle_end),
            (middle_end, octet_length(text)),
        )
    )
    has_sentinel = reduce(or_, map(text.contains, rule.marks))
    should_transform = (text != "") & ~has_sentinel & (draws[2] % 100 < rule.percent)
    segment_order = when(draws[3] % 100 < rule.suffix_first_percent, SPM).otherwise(PSM)
    form_df = offsets_df.withColumn(
        "form", when(should_transform, segment_order).otherwise(PLAIN)
    )

    form, (p, s, m) = col("form"), map(lit, rule.marks)
    columns = {
        "n_units": col("output.units"),
        "prefix_chars": when(form != PLAIN, length(prefix)).cast("bigint"),
        "middle_chars": when(form != PLAIN, length(middle)).cast("bigint"),
        "output": when(form == PSM, concat(p, prefix, s, suffix, m, middle))
        .when(form == SPM, concat(s, suffix, p, prefix, m, middle))
        .otherwise(text),
    }
    fields = struct(*[column.alias(name) for name, column in columns.items()])
    return with_struct_fields(form_df, fields, list(columns))


def restore_text(
    output: Column | str = "output",
    form: Column | str = "form",
    rule: InfillingRule = InfillingRule(),
) -> Column:
    """Reconstruct the original text from a FIM output and its form."""
    output, form = as_column(output), as_column(form)

    def split_segments(
        first_sentinel: str, second_sentinel: str
    ) -> tuple[Column, Column, Column]:
        second_pos = instr(output, second_sentinel)
        third_pos = instr(output, rule.middle_mark)
        return (
            substr(
                output,
                lit(len(first_sentinel) + 1),
                second_pos - len(first_sentinel) - 1,
            ),
            substr(
                output,
                second_pos + len(second_sentinel),
                third_pos - second_pos - len(second_sentinel),
            ),
            substr(output, third_pos + len(rule.middle_mark)),
        )

    prefix, suffix, middle = split_segments(rule.prefix_mark, rule.suffix_mark)
    text = when(form == PSM, concat(prefix, middle, suffix))
    suffix, prefix, middle = split_segments(rule.suffix_mark, rule.prefix_mark)
    return text.when(form == SPM, concat(prefix, middle, suffix)).otherwise(output)


def _locate_cuts(
    rule: InfillingRule, texts: pa.Array, *draws: pa.Array
) -> list[pa.Array]:
    """Return each text's unit count and the byte offsets of its two split points."""
    data, text_offsets = to_utf8_buffer(texts)
    draw_matrix = np.stack([draw.fill_null(0).to_numpy() for draw in draws])
    result = np.empty((3, len(texts)), np.int64)
    for batch in slice_by_size(text_offsets, _INDEX_BYTES):
        batch_offsets = (
            text_offsets[batch.start : batch.stop + 1] - text_offsets[batch.start]
        )
        is_boundary = np.append(
            UNITS[rule.unit](
                data[text_offsets[batch.start] : text_offsets[batch.stop]]
            ),
            True,
        )
        is_boundary[batch_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        index = RankIndex.fit(boundaries, rule.index_error)

        first_ranks = np.searchsorted(boundaries, batch_offsets)
        unit_counts = np.diff(first_ranks)
        ranks = first_ranks[:-1] + np.sort(
            draw_matrix[:, batch] % (unit_counts + 1), axis=0
        )
        result[:, batch] = unit_counts, *(index.select(ranks) - batch_offsets[:-1])
    return [pa.StructArray.from_arrays(list(result), ["units", "first", "second"])]
