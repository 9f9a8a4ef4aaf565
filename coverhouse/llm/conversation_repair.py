"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Each row is assigned the first fault that applies: `blank` if it is empty or only ASCII whitespace,
`duplicate` if an earlier row has the same role and text, and `truncated` if it does not end in one
of `.!?`. Keeping a row costs 0, changing its role or inserting an empty row costs 2, and deleting
it costs 3. Blank and duplicate rows are always deleted, and retaining a truncated row adds 1.
`edit_scripts` finds the minimum-cost edits and receives only a one-character symbol per row.

Conversations larger than `segment_bytes` are range-sorted into segments of that size. Each segment
is reduced to a small transition matrix, the matrices determine the boundary states, and all
segments are then repaired in parallel. The result is independent of the segment size.

Rows are ordered by `turn` (nulls first), then by role and text. Null text is treated as blank, a
null or empty role matches none of the three roles, and rows with a null `conv_id` form a single
conversation.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    every,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    try_sum,
    when,
)

from coverhouse.llm import edit_scripts
from coverhouse.llm.corpus import text_or_empty, with_tiebreaker
from coverhouse.llm.tasks import (
    map_partitions,
    memoized_udf,
    shuffle_partitions,
    slice_batches,
)
from coverhouse.operators.lookups import lookup
from coverhouse.operators.ordered import RunningAggregate, add_preceding_aggregates
from coverhouse.storage.scratch import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
MEASURES = ("gaps", *FAULT_TYPES, "illegal", "cost")

_ORDER = ("turn", "role", "text")
_BYTES_PER_ROW = 64
_SOLUTION_SCHEMA = "cost long, audit string, outcome array<struct<edit string, place int, role string>>"


def repair_segments(turns: DataFrame, segment_bytes: int = 1 << 20) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text`, returning one row per `segment`.

    Each row has the counts of each fault type, of `gaps` in the turn numbers (null on 64-bit
    overflow) and of `illegal` role transitions, plus the `cost`, the edit script as `audit`, and
    the `repaired` rows. `is_whole` is true if the conversation was not split.
    """
    df = turns.select(
        *[col(name).cast("long") for name in ("conv_id", "turn")],
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
    )
    sizes = df.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(_estimate_row_bytes()).alias("size")
    )
    oversized = materialize(sizes.filter(col("size") > segment_bytes))
    if oversized.isEmpty():
        return _apply_repairs(_whole(df))
    small_df, large_df = (
        df.join(oversized, expr("conv_id <=> long_id"), how) for how in ("anti", "semi")
    )
    return _apply_repairs(_whole(small_df)).union(
        materialize(_apply_repairs(_split(large_df, segment_bytes)))
    )


def repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode segments into training rows.

    `segment` and `place` define the row order. Inserted rows have a null `turn`.
    """
    exploded = segments.select(
        "conv_id", "segment", posexplode("repaired").alias("place", "row")
    )
    return exploded.select("conv_id", "segment", "place", "row.*")


def repair_report(segments: DataFrame) -> DataFrame:
    """Return each conversation's metrics, `audit` script and the SHA-256 of its `role:text` lines.

    Partial digests cannot be combined, so split conversations are hashed incrementally in order.
    """
    lines = transform(
        "repaired", lambda row: concat(row["role"], lit(":"), row["text"])
    )
    df = segments.withColumn("text", array_join(lines, "\n"))
    unsplit_df = df.filter("is_whole").withColumn("repaired_sha256", sha2("text", 256))

    split_df = df.filter("NOT is_whole")
    partitioned = split_df.select("conv_id", "segment", "audit", "text").repartition(
        "conv_id"
    )
    schema = "digested long, audit string, repaired_sha256 string"
    digests = map_partitions(
        partitioned.sortWithinPartitions("conv_id", "segment"),
        _hash_conversations,
        schema,
    )
    totals = split_df.groupBy("conv_id").agg(
        *[when(every(isnotnull(name)), try_sum(name)).alias(name) for name in MEASURES]
    )
    joined = totals.join(digests, expr("conv_id <=> digested"))
    columns = ("conv_id", *MEASURES, "audit", "repaired_sha256")
    return unsplit_df.select(*columns).union(joined.select(*columns))


def _estimate_row_bytes() -> Column:
    return octet_length("text").cast("long") + octet_length("role") + _BYTES_PER_ROW


def _whole(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single segment using one shuffle."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged = turns.repartition("conv_id").withColumn(
        "is_repeat", row_number().over(dedup_window) > 1
    )
    return _aggregate_segments(flagged, "conv_id").withColumns(
        {
            "segment": lit(0).cast("long"),
            **dict.fromkeys(["is_whole", "is_last"], lit(True)),
            **dict.fromkeys(["start", "end"], lit(edit_scripts.START)),
        }
    )


def _split_into_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Split turns into bounded-size segments, using an aggregation to flag duplicates across them."""
    aggregates = {"place": RunningAggregate.sum(_estimate_row_bytes())}
    with_offsets = add_preceding_aggregates(
        with_tiebreaker(turns), "conv_id", [*_ORDER, "copy"], aggregates
    )
    content_hash = sha2(to_json(struct("conv_id", "role", "text")), 256)
    with_offsets = materialize(with_offsets.withColumn("content", content_hash))
    first_offsets = with_offsets.groupBy("content").agg(
        F.min("place").alias("first_place")
    )
    flagged = lookup(with_offsets, first_offsets, "content").selectExpr(
        "*", f"place div {segment_bytes} AS segment", "place > first_place AS is_repeat"
    )
    join_key = to_json(struct("conv_id", "segment"))
    return materialize(
        _aggregate_segments(flagged, "conv_id", "segment").withColumn("key", join_key)
    )


def _split(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Build segments with their start and end states and the preceding turn number and role."""
    segments = _split_into_segments(turns, segment_bytes)
    window = Window.partitionBy("conv_id").orderBy("segment")
    boundaries = segments.select(
        "key",
        lead("segment").over(window).isNull().alias("is_last"),
        lag(array_max("numbers")).over(window).alias("number_before"),
        lag(substring("initials", -1, 1), 1, "").over(window).alias("initial_before"),
    )
    # Set the partition count explicitly, or Spark would coalesce these small, CPU-heavy partitions.
    n_partitions = shuffle_partitions(turns.sparkSession)
    boundaries = materialize(boundaries)
    symbols_df = segments.select("key", "conv_id", "segment", "symbols").join(
        boundaries, "key"
    )
    states = boundaries.join(
        _compute_boundary_states(
            symbols_df.repartition(n_partitions, "conv_id", "segment")
        ),
        "key",
    )
    with_states = segments.repartition(n_partitions, "key").join(states, "key")
    return with_states.withColumns(
        {
            "is_whole": lit(False),
            "numbers": array_union("numbers", array_compact(array("number_before"))),
            "initials": concat("initial_before", "initials"),
        }
    )


def _aggregate_segments(turns: DataFrame, *keys: str) -> DataFrame:
    """Aggregate turns into one row per segment.

    Each has its `rows`, fault counts, distinct turn `numbers`, role `initials` and `symbols`.
    """
    text = col("text")
    first_char = substring("role", 1, 1)
    fault = (
        when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    initial = when(first_char.isin("s", "u", "a"), first_char).otherwise("o")
    symbol = (
        when(isnull("fault"), col("initial"))
        .when(col("fault") == "truncated", translate("initial", "suao", "SUAO"))
        .otherwise(edit_scripts.FORCED_DELETE)
    )
    row = struct(*_ORDER, "is_repeat", "initial", symbol.alias("symbol"))
    return (
        turns.withColumns({"fault": fault, "initial": initial})
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(row)).alias("rows"),
            *[count_if(col("fault") == name).alias(name) for name in FAULT_TYPES],
        )
        .withColumns(
            {
                "numbers": array_distinct(array_compact("rows.turn")),
                "initials": array_join("rows.initial", ""),
                "symbols": array_join("rows.symbol", ""),
            }
        )
    )


def _compute_boundary_states(segments: DataFrame) -> DataFrame:
    """Return each segment's `start` and `end` state on its conversation's minimum-cost path."""

    def solve_partition(batches: Iterator[pa.RecordBatch]):
        for _, rows in _group_by_conversation(batches, "transition"):
            keys = []

            def parse_transition(row: dict) -> edit_scripts.Transition:
                keys.append(row["key"])
                return json.loads(row["transition"])

            _, states = edit_scripts.find_optimal_states(map(parse_transition, rows))
            yield keys, states[:-1], states[1:]

    transition_udf = memoized_udf(
        segments.sparkSession,
        lambda *args: json.dumps(edit_scripts.compute_transition(*args)),
        "string",
    )
    transitions = segments.withColumn(
        "transition", transition_udf("symbols", "is_last")
    ).drop("symbols")
    sorted_df = transitions.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_partitions(sorted_df, solve_partition, "key string, start int, end int")


def _solve_segment(symbols: str, is_last: bool, start: int, end: int) -> tuple:
    cost, script = edit_scripts.find_min_cost_script(symbols, is_last, start, end)
    return cost, script, [*edit_scripts.outcome(symbols, script, start)]


def _apply_repairs(segments: DataFrame) -> DataFrame:
    def apply_edit(step: Column) -> Column:
        source_row = get("rows", step["place"])
        return struct(
            source_row["turn"].alias("turn"),
            coalesce(step["role"], source_row["role"]).alias("role"),
            coalesce(source_row["text"], lit("")).alias("text"),
            step["edit"].alias("edit"),
        )

    solve_udf = memoized_udf(segments.sparkSession, _solve_segment, _SOLUTION_SCHEMA)
    n_missing_turns = expr(
        "try_subtract(array_max(numbers) - (size(numbers) - 1), array_min(numbers))"
    )
    n_valid_transitions = regexp_count("initials", lit("s(?=u)|u(?=a)|a(?=u)"))
    return segments.withColumn(
        "solution", solve_udf("symbols", "is_last", "start", "end")
    ).select(
        "conv_id",
        "segment",
        "is_whole",
        when(size("numbers") > 0, n_missing_turns).otherwise(0).alias("gaps"),
        *FAULT_TYPES,
        (length("initials") - 1 - n_valid_transitions).cast("long").alias("illegal"),
        "solution.cost",
        "solution.audit",
        transform("solution.outcome", apply_edit).alias("repaired"),
    )


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch], payload_col: str
) -> Iterator[tuple]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, payload_col)
    )
    return groupby(rows, itemgetter("conv_id"))


def _hash_conversations(batches: Iterator[pa.RecordBatch]):
    for conv_id, segments in _group_by_conversation(batches, "text"):
        digest = hashlib.sha256()
        separator = b""
        scripts = []
        for segment in segments:
            scripts.append(segment["audit"])
            if segment["text"]:
                digest.update(separator + segment["text"].encode())
                separator = b"\n"
        yield [conv_id], ["".join(scripts)], [digest.hexdigest()]
