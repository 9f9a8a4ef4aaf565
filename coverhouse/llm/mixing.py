"""Curriculum data mixing: sample sources to target weights that vary over the course of training.

Training progress is a position from 0 to 1. A source's `schedule` gives its weight at evenly spaced
positions and is linearly interpolated between them. The integral of the schedule is the source's
overall weight and determines its target. Its documents are queued in a seeded order that repeats
every epoch, and each is placed where the source's cumulative demand reaches the document's
midpoint. The sampled word count therefore stays within half a document of the demand at any
position. If that error would exceed the tolerance, e.g. for a source with a few long texts, the
source's final sample is truncated to meet the target.

Sizes are word counts. Texts with no words, including nulls, are never sampled. A null source is
treated as a separate source, and duplicate rows are counted individually. Only built-in Spark
functions are used, and no single task has to hold all documents of a source, or all sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    expr,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from coverhouse.llm.arrays import let, prefix_scan, total
from coverhouse.llm.corpus import text_or_empty, with_text
from coverhouse.operators.lookups import lookup
from coverhouse.operators.ordered import RunningAggregate, add_preceding_aggregates
from coverhouse.storage.scratch import materialize

# A transform that adds a `schedule` column to a DataFrame with one row per `source`.
Schedules = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _schedule_literal(weights: Sequence[float]) -> Column:
    if len(weights) < 2 or min(weights) < 0:
        raise ValueError(
            "A schedule needs weights for the start and the end, and none below 0."
        )
    return array(*[lit(float(weight)) for weight in weights])


def schedules_by_name(
    schedules: Mapping[str, Sequence[float]], default: Sequence[float] = (0, 0)
) -> Schedules:
    """Assign schedules by source name. By default, unlisted sources are excluded from the mix."""

    def assign(sources_df: DataFrame) -> DataFrame:
        cases = [
            when(col("source") == name, _schedule_literal(schedules[name]))
            for name in schedules
        ]
        return sources_df.withColumn(
            "schedule", coalesce(*cases, _schedule_literal(default))
        )

    return assign


def round_robin_schedules(schedules: Sequence[Sequence[float]]) -> Schedules:
    """Assign schedules round-robin to the sources, ordered by name with nulls last."""

    def assign(sources_df: DataFrame) -> DataFrame:
        ranked_df = _exclusive_prefix_sums(
            sources_df, [asc_nulls_last("source")], rank=lit(1)
        )
        schedule_index = (col("rank") % len(schedules)).cast("int")
        schedule = get(array(*map(_schedule_literal, schedules)), schedule_index)
        return ranked_df.select(*sources_df.columns, schedule.alias("schedule"))

    return assign


def _exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], **values: Column
) -> DataFrame:
    sums = {name: RunningAggregate.sum(value) for name, value in values.items()}
    return add_preceding_aggregates(
        df.withColumn("whole", lit(0)), "whole", order_by, sums
    )


def _cumulative_demand(schedule: Column) -> Column:
    """Integrate a schedule from position 0 to each of its points using the trapezoidal rule."""
    n_segments = size(schedule) - 1
    areas = transform(
        schedule,
        lambda weight, i: when(i == 0, 0.0).otherwise(
            (get(schedule, i - 1) + weight) / 2 / n_segments
        ),
    )
    return prefix_scan(areas)


def _invert_cumulative_demand(
    demand: Column, schedule: Column, cumulative: Column
) -> Column:
    """Find the position where the integral reaches `demand` by solving that segment's quadratic."""
    n_segments = size(schedule) - 1

    def solve_in_segment(segment: Column) -> Column:
        start = get(schedule, segment)
        end = get(schedule, segment + 1)
        residual = (demand - get(cumulative, segment)) * n_segments
        weight = sqrt(greatest(start * start + 2 * (end - start) * residual, lit(0.0)))
        return (
            segment + coalesce(try_divide(2 * residual, start + weight), lit(0))
        ) / n_segments

    n_points_reached = size(F.filter(cumulative, lambda area: area <= demand))
    return let(least(n_points_reached, n_segments) - 1, solve_in_segment)


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources saturate in order of cap / weight. Assuming that exactly the sources before a given one
    are saturated yields a candidate number of words per unit weight; the true value is the maximum.
    """
    weighted_df = (
        sources_df.withColumn("curve", _cumulative_demand(col("schedule")))
        .withColumn("weight", element_at("curve", -1))
        .withColumn("most", when(col("weight") > 0, max_epochs * col("source_size")))
    )
    weighted_df = materialize(weighted_df)
    total_words, total_weight = weighted_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    prefix_sums_df = _exclusive_prefix_sums(
        weighted_df.filter("weight > 0").select("source", "most", "weight"),
        [try_divide("most", "weight"), col("source")],
        words_before=col("most"),
        weight_before=col("weight"),
    )
    remaining_words = budget * (total_words or 0) - col("words_before")
    remaining_weight = greatest(lit(total_weight) - col("weight_before"), "weight")
    (words_per_weight,) = prefix_sums_df.agg(
        F.max(remaining_words / remaining_weight)
    ).first()
    return weighted_df.withColumn(
        "target", least(col("weight") * (words_per_weight or 0.0), "most")
    )


def _row_key() -> Column:
    """Build the row key. Rows with the same id, source and text are interchangeable in the mix."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        xxhash64("text").alias("text_hash"),
    )


def _count_words(text: Column) -> Column:
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")


def _first_words(text: Column, n_words: Column) -> Column:
    suffix = element_at(split(text, _WORD_PATTERN, n_words.cast("int") + 1), -1)
    return left(text, length(text) - length(suffix))


def plan_mix(
    docs: DataFrame,
    assign_schedules: Schedules,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute the training `positions` for each (`doc_id`, `source`, `text`) row.

    The mix contains `budget` times the corpus word count and samples each document at most
    `max_epochs` times. A source deviates from its target by at most the relative `tolerance`, or by
    half a word; a tolerance of 1 disables truncation. The result also includes `size`, `taken` (the
    sampled word count), the source's `source_size` and `target`, and `queued_at` (the document's
    word offset in its source's queue).
    """
    word_count = _count_words(text_or_empty())
    doc_sizes_df = materialize(
        docs.select(_row_key().alias("identity"), word_count.alias("size")).select(
            "identity.*", "size"
        )
    )
    sources_df = doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = _with_targets(assign_schedules(sources_df), budget, max_epochs)

    order_by = [xxhash64(lit(seed), "doc_id", "text_hash"), "doc_id", "text_hash"]
    queued_df = add_preceding_aggregates(
        doc_sizes_df,
        "source",
        order_by,
        {"queued_at": RunningAggregate.sum(col("size"))},
    )
    joined_df = queued_df.join(
        targets_df.withColumnRenamed("source", "name"), expr("source <=> name")
    )

    def build_sample(epoch: int) -> Column:
        start = epoch * col("source_size") + col("queued_at")
        remaining = col("target") - start
        untruncated_words = when(col("size") / 2 < remaining, col("size")).otherwise(0)
        within_tolerance = F.abs(untruncated_words - remaining) <= tolerance * col(
            "target"
        )
        words = when(within_tolerance, untruncated_words).otherwise(
            least("size", F.round(remaining))
        )
        return struct(start.alias("start"), words.cast("long").alias("words"))

    def compute_position(sample: Column) -> Column:
        demand = (sample["start"] + sample["words"] / 2) / col("target") * col("weight")
        return _invert_cumulative_demand(demand, col("schedule"), col("curve"))

    samples = F.filter(
        array(*map(build_sample, range(max_epochs))), lambda sample: sample["words"] > 0
    )
    return joined_df.withColumn("uses", samples).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        total(col("uses.words")).alias("taken"),
        "source",
        transform("uses", compute_position).alias("positions"),
        "text_hash",
        "queued_at",
    )


def training_order(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return one row per sample, range-sorted, with `position`, `epoch`, `queued_at` and `document`.

    Ties on position are broken by `doc_id`. The text of a source's final sample is truncated to
    the planned word count.
    """
    # A single string join key lets the join reuse the deduplication shuffle.
    samples_df = plan_df.select(
        to_json(struct("doc_id", "source", "text_hash")).alias("key"),
        posexplode("positions").alias("epoch", "position"),
        "queued_at",
        "size",
        "taken",
    )
    keyed_docs_df = docs.select(
        to_json(_row_key()).alias("key"), struct("*").alias("document")
    )
    document = col("document")
    remaining_words = expr("taken - epoch * size")
    truncated = with_text(
        document, _first_words(document["text"], remaining_words), docs.schema
    )
    return (
        materialize(samples_df)
        .join(keyed_docs_df.dropDuplicates(["key"]), "key")
        .orderBy("position", "document.doc_id", "key")
        .withColumn(
            "document",
            when(remaining_words < col("size"), truncated).otherwise(document),
        )
        .select("position", "epoch", "queued_at", "document")
    )


def count_sampled_words(plan_df: DataFrame, ordered_df: DataFrame) -> DataFrame:
    """Return the plan's rows with `taken` recomputed from the texts in its training order.

    Rows are sorted by their first sample, found at `first_position`, with unsampled rows last.
    """
    steps_df = ordered_df.select(
        expr("struct(string(document.source) AS source, queued_at) AS place"),
        _count_words(col("document.text")).alias("words"),
        monotonically_increasing_id().alias("step"),
        "position",
    )
    steps_by_doc = materialize(steps_df).groupBy("place")
    counts_df = steps_by_doc.agg(
        F.sum("words").alias("taken"),
        F.min("step").alias("first_step"),
        min_by("position", "step").alias("first_position"),
    )
    join_key = when(col("size") > 0, struct("source", "queued_at"))
    return (
        lookup(plan_df.drop("taken").withColumn("place", join_key), counts_df, "place")
        .fillna(0, "taken")
        .orderBy(asc_nulls_last("first_step"), "doc_id", "text_hash")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_position",
        )
    )
