"""Deduplication of records that are delivered more than once.

These operators use aggregations rather than windows, so partial aggregation runs before the
shuffle and each task emits at most one row per key, however many duplicates there are.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright


def get_latest_per_key(
    df: DataFrame, key: str, columns: Iterable[str], order_by: str = "extract_date"
) -> DataFrame:
    """Return `columns` from each key's latest row. Rows tied on `order_by` must be duplicates."""
    return _pick_per_key(df, key, columns, "max_by", order_by)


def get_earliest_per_key(
    df: DataFrame, key: str, columns: Iterable[str], order_by: str = "extract_date"
) -> DataFrame:
    """Return `columns` from each key's earliest row. Rows tied on `order_by` must be duplicates."""
    return _pick_per_key(df, key, columns, "min_by", order_by)


def _pick_per_key(
    df: DataFrame, key: str, columns: Iterable[str], agg_func: str, order_by: str
) -> DataFrame:
    agg_exprs = [expr(f"{agg_func}({name}, {order_by}) AS {name}") for name in columns]
    return df.groupBy(key).agg(*agg_exprs)


def collect_extract_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct extract dates. At most one row per calendar day is collected."""
    return sorted(
        row.extract_date for row in df.select("extract_date").distinct().collect()
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so a null flag per column is included."""
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return expr(f"xxhash64({hash_inputs})")


def hash_sum(hashes: Column) -> Column:
    """Sum 64-bit values exactly, in three separate bit chunks because wide decimals are slow."""
    low, middle = (
        shiftright(hashes, shift).bitwiseAND((1 << 22) - 1) for shift in (0, 22)
    )
    chunks = {0: low, 22: middle, 44: shiftright(hashes, 44)}
    return sum(
        F.sum(chunk).cast("decimal(20,0)") * (1 << shift)
        for shift, chunk in chunks.items()
    )


def compute_daily_checksums(df: DataFrame) -> dict[date, str]:
    """Return an order-independent checksum per extract date, to avoid row-by-row comparisons."""
    checksum = hash_sum(row_hash(df.columns)).cast("string")
    return dict(df.groupBy("extract_date").agg(checksum).collect())
