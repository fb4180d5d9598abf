"""Detect faults in chat transcripts and repair their structure at minimum edit cost.

Conversations are processed in parts of bounded size, and nearly all fit in one part. Longer ones
are ranked with a distributed sort. Each part is summarized by its path cost between every pair of
states, and the summaries are combined hierarchically to find the entry and exit state of each part
on the cheapest path. No task holds more than one part of a conversation at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_subtract,
    try_sum,
    unhex,
    upper,
    when,
    zip_with,
)

from leadledger.functions.text import or_empty
from leadledger.llm import auction
from leadledger.llm.auction import CLOSE, OPENING, UNUSABLE, PathSummary
from leadledger.llm.tasks import with_computed_columns, make_arrow_udf
from leadledger.llm.words import WHITESPACE
from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import materialize

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
SENTENCE_TERMINATORS = (".", "!", "?")

_PART_KEYS = ["conv_id", "part"]
_SORT_COLUMNS = ["turn", "role", "text"]
_ROLE_BY_STATE = {auction.ASKED: "user", auction.ANSWERED: "assistant"}
_PATH_SUMMARIES_TYPE = "array<struct<entry: int, exit: int, cost: bigint, rank: int>>"
_PLAN_SCHEMA = "cost bigint, audit string, sources array<int>, new_roles array<string>"


def repair_conversations(df: DataFrame, part_rows: int = 1024) -> DataFrame:
    """Repair a table of `conv_id`, `turn`, `role` and `text`, returning one row per part.

    Rows are ordered by turn (nulls first), then by role and text. Each row is assigned the first
    fault that applies: blank, duplicate (same role and text as an earlier row) or truncated (no
    sentence terminator at the end). A repaired conversation is either empty or an optional system
    row followed by user/assistant pairs. Rows are kept, assigned another role, deleted (always for
    blanks and duplicates) or inserted with empty text, at the costs in `auction.EDIT_COSTS`. Ties
    go to the repair whose audit string sorts first.

        conv_id, part, parts    zero-based part index and number of parts in the conversation
        gaps                    number of skipped turn numbers
        blank, duplicate, truncated
        illegal                 adjacent row pairs whose role initials are not su, ua or au
        cost, audit             total edit cost, and the initial of each edit in order
        messages                the repaired rows, as (role, text)

    Summing the counts and concatenating the audits and messages of a conversation's parts gives
    the same result for any `part_rows`. A null role or text is treated as empty, and rows with a
    null `conv_id` form one conversation. Texts are compared in full regardless of length, repeated
    rows count as duplicates, other columns are ignored, and empty input returns no rows.
    """
    if part_rows < 2:
        raise ValueError("a part must have room for two rows")
    df = df.select(
        "conv_id",
        col("turn").cast("bigint"),
        *[or_empty(name).alias(name) for name in ("role", "text")],
    )
    long_df = materialize(df.groupBy("conv_id").count().where(col("count") > part_rows))
    (max_rows,) = long_df.agg(F.max("count")).first()
    if not max_rows:
        return _repair_parts(_group_short_conversations(df))
    short_df, long_df = (
        skew_join(df, long_df, ["conv_id"], how) for how in ("anti", "semi")
    )
    parts = _split_long_conversations(long_df, part_rows, max_rows)
    return _repair_parts(_group_short_conversations(short_df).unionByName(parts))


def conversation_report(repaired: DataFrame) -> DataFrame:
    """Sum the fault counts and repair cost over all parts of each conversation."""
    return repaired.groupBy("conv_id").agg(
        *[try_sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def _group_short_conversations(df: DataFrame) -> DataFrame:
    """Group conversations that fit in one part, using a single shuffle."""
    message_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    assigned_df = df.repartition("conv_id").withColumns(
        {
            "seen": row_number().over(message_window) > 1,
            "part": lit(0).cast("bigint"),
            "parts": lit(1).cast("bigint"),
        }
    )
    previous_row = lit(None).cast("struct<turn: bigint, initial: string>")
    boundary_columns = {
        "before": previous_row,
        "entry": lit(OPENING),
        "exit": lit(OPENING),
    }
    return _collect_parts(assigned_df).withColumns(boundary_columns)


def _split_long_conversations(
    df: DataFrame, part_rows: int, max_rows: int
) -> DataFrame:
    """Split long conversations into parts, each with the row `before` it, `entry` and `exit`."""
    ranked = _rank_rows(df)
    first_occurrences = ranked.groupBy("conv_id", "message").agg(
        F.min("place").alias("first_place")
    )
    assigned_df = skew_join(
        ranked, first_occurrences, ["conv_id", "message"]
    ).withColumns(
        {
            "seen": col("first_place") < col("place"),
            "part": expr(f"place div {part_rows}"),
            "parts": expr(f"(places - 1) div {part_rows} + 1"),
        }
    )
    parts = materialize(_collect_parts(assigned_df))

    summarize_udf = make_arrow_udf(
        df.sparkSession, _summarize_parts, _PATH_SUMMARIES_TYPE
    )
    summaries = parts.select(*_PART_KEYS, summarize_udf("kinds").alias("crossings"))
    last_row = _turn_role_struct(element_at("rows", -1)).alias("before")
    previous_rows = parts.select("conv_id", (col("part") + 1).alias("part"), last_row)
    boundaries = skew_join(
        _resolve_boundary_states(summaries, part_rows, -(-max_rows // part_rows)),
        previous_rows,
        _PART_KEYS,
        "left",
    )
    return skew_join(parts, boundaries, _PART_KEYS)


def _rank_rows(df: DataFrame) -> DataFrame:
    """Add each row's rank (`place`), conversation length (`places`) and `message` digest."""
    sort_keys = ["conv_id", *_SORT_COLUMNS]
    # Identical rows are interchangeable, so salt with the input partition id to spread them too.
    partitioned = df.withColumn("slice", spark_partition_id()).repartitionByRange(
        *sort_keys, "slice"
    )
    numbered = materialize(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(
            {
                "slice": spark_partition_id(),
                "serial": monotonically_increasing_id(),
                "message": unhex(
                    sha2(concat_ws(":", length("role"), "role", "text"), 256)
                ),
            }
        )
    )
    partition_stats = numbered.groupBy("conv_id", "slice").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    conversation_window = Window.partitionBy("conv_id")
    last_rank = F.sum("size").over(conversation_window.orderBy("slice")) - 1
    partition_stats = partition_stats.select(
        "conv_id",
        "slice",
        (last_rank - col("last_serial")).alias("shift"),
        F.sum("size").over(conversation_window).alias("places"),
    )
    joined = skew_join(numbered, materialize(partition_stats), ["conv_id", "slice"])
    return joined.withColumn("place", col("serial") + col("shift"))


def _resolve_boundary_states(
    summaries: DataFrame, group_size: int, max_parts: int
) -> DataFrame:
    """Compute each part's `entry` and `exit` state from the path summaries in `crossings`."""
    spark = summaries.sparkSession
    members = sort_array(collect_list(struct("part", "crossings"))).alias("members")
    groups = summaries.groupBy(
        "conv_id", expr(f"part div {group_size}").alias("group")
    ).agg(members)
    groups = groups.withColumnRenamed("group", "part")
    if max_parts <= group_size:
        resolved_groups = groups.withColumns(
            {"entry": lit(OPENING), "exit": lit(OPENING)}
        )
    else:
        groups = materialize(groups)
        combine_udf = make_arrow_udf(spark, _combine_summaries, _PATH_SUMMARIES_TYPE)
        group_summaries = groups.select(
            *_PART_KEYS, combine_udf("members.crossings").alias("crossings")
        )
        resolved_groups = skew_join(
            groups,
            _resolve_boundary_states(
                group_summaries, group_size, -(-max_parts // group_size)
            ),
            _PART_KEYS,
        )
    select_paths_udf = make_arrow_udf(spark, _select_paths, _PATH_SUMMARIES_TYPE)
    group_paths = resolved_groups.select(
        "conv_id",
        "members.part",
        select_paths_udf("members.crossings", "entry", "exit").alias("way"),
    )
    part_paths = group_paths.select("conv_id", inline(arrays_zip("part", "way")))
    return part_paths.select(*_PART_KEYS, "way.entry", "way.exit")


def _collect_parts(assigned_df: DataFrame) -> DataFrame:
    """Collect each part's sorted `rows` with their faults, and encode `kinds` for path search."""
    last_char = right(rtrim("text", lit(WHITESPACE.decode())), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
    )
    initial = left("role", lit(1))
    role_code = when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = (
        when(isnull("fault"), role_code)
        .when(col("fault") == TRUNCATED, upper(role_code))
        .otherwise(UNUSABLE)
    )
    end_marker = when(col("part") == col("parts") - 1, CLOSE)
    return (
        assigned_df.withColumn("fault", fault)
        .groupBy(*_PART_KEYS, "parts")
        .agg(
            collect_list(
                struct(*_SORT_COLUMNS, "seen", "fault", kind.alias("kind"))
            ).alias("rows")
        )
        .withColumn("rows", sort_array("rows"))
        .withColumn("kinds", concat_ws("", "rows.kind", end_marker))
    )


def _turn_role_struct(row: Column) -> Column:
    return struct(row["turn"].alias("turn"), left(row["role"], lit(1)).alias("initial"))


def _repair_parts(parts: DataFrame) -> DataFrame:
    def build_message(source_index: Column, new_role: Column) -> Column:
        row = get("rows", source_index)
        role = coalesce(new_role, row["role"])
        text = or_empty(row["text"])
        return struct(role.alias("role"), text.alias("text"))

    def is_illegal_transition(row: Column, index: Column) -> Column:
        transition = concat(get("outlines", index - 1)["initial"], row["initial"])
        return ~transition.isin(*VALID_ROLE_TRANSITIONS)

    def count_fault(fault: str) -> Column:
        return size(F.filter("rows.fault", lambda row_fault: row_fault == fault)).cast(
            "bigint"
        )

    turn_roles = array_compact(
        concat(array("before"), transform("rows", _turn_role_struct))
    )
    turns = array_distinct(array_compact("outlines.turn"))
    gaps = try_subtract(array_max(turns), array_min(turns)) - size(turns) + 1
    planned = with_computed_columns(
        parts, _plan_repairs, _PLAN_SCHEMA, "kinds", "entry", "exit"
    )
    return planned.withColumn("outlines", turn_roles).select(
        *_PART_KEYS,
        "parts",
        when(size(turns) > 0, gaps).otherwise(0).alias("gaps"),
        *[count_fault(fault).alias(fault) for fault in FAULTS],
        size(F.filter("outlines", is_illegal_transition))
        .cast("bigint")
        .alias("illegal"),
        "cost",
        "audit",
        zip_with("sources", "new_roles", build_message).alias("messages"),
    )


def _plan_repairs(*columns: pa.Array) -> list[tuple]:
    return list(
        zip(*map(_plan_part_edits, *(column.to_pylist() for column in columns)))
    )


@lru_cache(maxsize=1 << 12)
def _plan_part_edits(kinds: str, entry: int, exit: int) -> tuple:
    """Return the cost, the audit string, and each output row's source index and new role, if any."""
    path = auction.find_cheapest_path(kinds, entry, exit)
    row_index = 0
    sources = []
    roles = []
    for arc in path:
        if arc.edit in (auction.KEEP, auction.REROLE, auction.INSERT):
            sources.append(row_index if arc.rows else None)
            roles.append(
                None if arc.edit == auction.KEEP else _ROLE_BY_STATE[arc.state]
            )
        row_index += arc.rows
    return (
        sum(arc.cost for arc in path),
        "".join(arc.edit for arc in path),
        sources,
        roles,
    )


def _summarize_parts(kinds: pa.Array) -> list:
    return [auction.summarize_paths(part) for part in kinds.to_pylist()]


def _chain_summaries(
    groups: pa.Array,
) -> Iterator[dict[PathSummary, list[PathSummary]]]:
    for members in groups:
        yield auction.chain(
            [
                [PathSummary(**summary) for summary in summaries]
                for summaries in members.as_py()
            ]
        )


def _combine_summaries(groups: pa.Array) -> list:
    return [list(paths) for paths in _chain_summaries(groups)]


def _select_paths(groups: pa.Array, entries: pa.Array, exits: pa.Array) -> list:
    boundaries = zip(entries.to_pylist(), exits.to_pylist())
    return [
        next(
            steps
            for summary, steps in paths.items()
            if (summary.entry, summary.exit) == boundary
        )
        for paths, boundary in zip(_chain_summaries(groups), boundaries)
    ]
