"""Sample labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Mapping
from statistics import median

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from coverhouse.llm.corpus import sample_by_hash, select_texts
from coverhouse.session import create_literal_df
from coverhouse.storage.scratch import materialize, staged


def is_held_out(n_folds: int = 4, fold: int = 2) -> Column:
    """Return whether `doc_id` is in the evaluation fold. Null ids are never held out."""
    return pmod(crc32(col("doc_id").cast("string")), lit(n_folds)).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Draw a hash-based stratified sample of at most `per_class` distinct texts per label (0, 1).

    Returns `text`, `label`, the inverse sampling probability `weight`, and a pseudorandom sort key
    `turn`. Other label values, labels with no matching document and empty texts are dropped.
    Conflicting labels resolve to 1.
    """
    valid_labels = materialize(
        labels.filter(col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        total = class_counts.get(label, 0)
        ids = sample_by_hash(
            valid_labels.filter(col("label") == label), "doc_id", per_class, total
        )
        return ids.withColumn("weight", lit(max(1.0, total / per_class)))

    sampled = select_texts(docs).join(
        broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )
    return (
        sampled.filter("text != ''")
        .groupBy("text")
        .agg(F.max("label").alias("label"), max_by("weight", "label").alias("weight"))
        .withColumn("turn", xxhash64("text"))
    )


def collect_within_budget(
    sample: DataFrame, row_size: Column, per_class: int
) -> pa.Table:
    """Collect whole rows to the driver, up to a total `row_size` of `per_class` for each label.

    If no row of a label fits, its smallest row is collected anyway so every label is represented.
    Weights are rescaled to compensate for the dropped rows.
    """
    with staged(sample) as df:
        size_rows, fractions = (
            df.select("label", "turn", row_size.alias("size")).collect(),
            [],
        )
        for label in {row.label for row in size_rows}:
            sizes = {row.turn: row.size for row in size_rows if row.label == label}
            selected_keys = _select_within_budget(sizes, per_class) or [
                min(sorted(sizes), key=sizes.get)
            ]
            fractions += [
                (key, len(selected_keys) / len(sizes)) for key in selected_keys
            ]
        selected = create_literal_df(
            df.sparkSession, fractions, "turn long, share double"
        )
        weighted = df.join(selected, "turn").withColumn(
            "weight", expr("weight / share")
        )
        return weighted.drop("share").toArrow().sort_by("turn")


def _select_within_budget(sizes: Mapping[int, int], budget: int) -> list[int]:
    """Greedily select row keys in priority order, skipping rows that exceed the remaining budget.

    Rows are ranked by key, then moved back by their size relative to the median, so that one very
    large row does not consume the budget ahead of the others.
    """
    median_size = median(sizes.values())
    selected_keys = []
    priorities = {
        key: rank * median_size + sizes[key] for rank, key in enumerate(sorted(sizes))
    }
    for key in sorted(priorities, key=priorities.get):
        if sizes[key] <= budget:
            budget -= sizes[key]
            selected_keys.append(key)
    return selected_keys
