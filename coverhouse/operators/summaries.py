"""Union and aggregation helpers shared by reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from coverhouse.functions.numbers import percent
from coverhouse.session import create_literal_df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def summarize_dataframes(
    dfs: Mapping[str, DataFrame], label_col: str, **measures: Column
) -> DataFrame:
    """Return one row per DataFrame, even if empty, with its name, `row_count` and `measures`."""
    combined_df = union_by_name(
        df.withColumn(label_col, lit(name)) for name, df in dfs.items()
    )
    totals_df = combined_df.groupBy(label_col).agg(
        count("*").alias("row_count"),
        *[value.alias(name) for name, value in measures.items()],
    )
    labels_df = create_literal_df(
        combined_df.sparkSession, [(name,) for name in dfs], f"{label_col} string"
    )
    return labels_df.join(totals_df, label_col, "left").fillna(0, "row_count")


def add_percent_of_total(
    df: DataFrame, measure: str, output_col: str = "share_pct"
) -> DataFrame:
    """Add each row's `measure` as a percentage of the total over all rows."""
    return df.withColumn(output_col, percent(measure, df.agg(F.sum(measure)).scalar()))
