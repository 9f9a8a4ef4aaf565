"""Many-to-one joins that tolerate skewed join keys.

No broadcast hints are used. Spark broadcasts a lookup table when its measured size allows it;
otherwise both sides are shuffled and adaptive query execution (AQE) splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def _force_shuffle_key(key: str) -> Column:
    """Wrap the join key in an equivalent expression that matches no existing partitioning.

    AQE splits a skewed partition only when both join inputs come directly from a shuffle. A table
    that was just grouped by the key would reuse its partitioning, which prevents the split.
    """
    return expr(f"CASE WHEN {key} IS NOT NULL THEN {key} END")


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df`, which must have one row per join key. Null keys never match."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: _force_shuffle_key(key) for key in keys}), keys, how
    )


def valid_on(as_of: str, start: str = "valid_from", end: str = "valid_to") -> Column:
    """Check whether the SQL date expression `as_of` is in [start, end). A null bound is unbounded."""
    return expr(
        f"coalesce({start}, {as_of}) <= {as_of} AND ({end} IS NULL OR {as_of} < {end})"
    )


def lookup_version(
    df: DataFrame, versions_df: DataFrame, key: str, as_of: str
) -> DataFrame:
    """Left join each row to the version of `key` valid on its `as_of` date (point-in-time join).

    `as_of` is a column name or SQL expression. The versions of a key must not overlap; their
    `valid_from` and `valid_to` columns are not included in the result.
    """
    candidates_df = (
        versions_df.withColumn("_key", _force_shuffle_key(key))
        .drop(key)
        .withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    )
    join_condition = (col(key) == col("_key")) & valid_on(as_of, "_from", "_to")
    return df.join(candidates_df, join_condition, "left").drop("_key", "_from", "_to")
