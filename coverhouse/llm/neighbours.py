"""Pair each document with the next one without sorting the corpus in a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    percentile_approx,
    sha2,
    when,
)

from coverhouse.llm.arrays import array_literal
from coverhouse.llm.corpus import select_texts, with_tiebreaker
from coverhouse.llm.tasks import shuffle_partitions
from coverhouse.operators.ordered import add_row_numbers

_RANGES_PER_TASK = 8


def with_following_text(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `following`, the next text by `doc_id`, wrapping around at the end.

    Null ids sort last, and ties are broken by the SHA-256 of the text. The window is partitioned
    into ranges of similar size. The first row of each range is copied to the end of the previous
    range so that `lead` works across boundaries.
    """
    texts_df = _with_sort_index(select_texts(docs))
    n_ranges = _RANGES_PER_TASK * shuffle_partitions(docs.sparkSession)
    quantiles = array_literal([i / n_ranges for i in range(n_ranges)], "double")
    (lower_bounds,) = texts_df.agg(
        percentile_approx("place", quantiles, 10 * n_ranges)
    ).first()
    lower_bounds = sorted(set(lower_bounds or [0]))

    bounds_array = array_literal(lower_bounds, "long")
    sort_index = col("place")
    range_index = aggregate(
        lit([1 << power for power in reversed(range(len(lower_bounds).bit_length()))]),
        lit(0),
        lambda low, step: when(
            get(bounds_array, low + step) <= sort_index, low + step
        ).otherwise(low),
    )
    copy_flags = when(bounds_array[col("range")] == sort_index, lit([0, 1])).otherwise(
        lit([0])
    )
    window = Window.partitionBy("range").orderBy("is_guest", "place")
    return (
        texts_df.withColumn("range", range_index)
        .withColumn("is_guest", explode(copy_flags))
        .withColumn("range", expr(f"pmod(range - is_guest, {len(lower_bounds)})"))
        .withColumn("following", lead("text").over(window))
        .filter("is_guest = 0")
        .select("doc_id", "text", "following")
    )


def _with_sort_index(texts_df: DataFrame) -> DataFrame:
    """Add `place`, a unique, increasing index that is exact as a double, as percentiles require.

    Ids are used directly if they are unique, non-null and below 2^53 in magnitude. Otherwise rows
    are numbered with a range sort, which spreads a skewed or null id across all tasks.
    """
    id_counts_df = texts_df.groupBy("doc_id").count()
    if id_counts_df.filter(
        "count > 1 OR doc_id IS NULL OR abs(double(doc_id)) >= pow(2, 53)"
    ).isEmpty():
        return texts_df.withColumn("place", col("doc_id"))
    order_by = [asc_nulls_last("doc_id"), "digest", "copy"]
    return add_row_numbers(
        with_tiebreaker(texts_df.withColumn("digest", sha2("text", 256))),
        "place",
        order_by,
    )
