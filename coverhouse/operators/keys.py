"""Surrogate key generation for new dimension versions, without a counter shared between tasks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

KEYS_PER_EXTRACT = 10**12
_NUM_HASH_BUCKETS = 100_000


def add_surrogate_keys(
    versions_df: DataFrame,
    key: str,
    business_key: str,
    extract_dates: Sequence[date],
    above: int,
) -> DataFrame:
    """Add a unique surrogate `key` that is greater than `above` and increases with `valid_from`.

    Each extract date reserves a block of `KEYS_PER_EXTRACT` keys. Versions are hashed into buckets
    and numbered within each, and the buckets' sequences are interleaved. Keys have gaps but are
    deterministic, so task retries are safe. For consecutive keys, see `ordered.add_row_numbers`.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY _slot, valid_from ORDER BY {business_key})"
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(extract_dates))
    block_index = f"array_position(array({date_literals}), valid_from) - 1"
    key_expr = (
        f"IF(_place <= {KEYS_PER_EXTRACT}, {above} + ({block_index}) * {KEYS_PER_EXTRACT} + _place,"
        " raise_error('One extract opens more versions than it has keys'))"
    )
    return (
        versions_df.withColumn(
            "_slot", expr(f"pmod(xxhash64({business_key}), {_NUM_HASH_BUCKETS})")
        )
        .withColumn(
            "_place",
            expr(f"(bigint({row_number}) - 1) * {_NUM_HASH_BUCKETS} + _slot + 1"),
        )
        .withColumn(key, expr(key_expr))
        .drop("_slot", "_place")
    )
