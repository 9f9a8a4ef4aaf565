"""Bloom-style prefilters that find candidate rows for a costly step without shuffling the table.

The target keys are hashed into a bitmap of bounded size, which is broadcast. There are no false
negatives, and rows with equal keys get the same result. False positives increase as the bitmap
fills, so the downstream step must be exact: a prefilter changes its cost, never its result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, shiftrightunsigned, xxhash64

# Maximum bitmap size in 64-bit words. Only non-zero words are broadcast.
_WORDS = 1 << 19


def _hash(key: Sequence[str]) -> Column:
    """Hash the key to 40 bits, which is enough for billions of keys and reduces shuffle size."""
    return shiftrightunsigned(xxhash64(*key), 24).alias("_hash")


def _flag_bitmap_matches(
    df: DataFrame, key: Sequence[str], hashes_df: DataFrame, flag_col: str
) -> DataFrame:
    word_index = expr(f"shiftright(_hash, 6) & {_WORDS - 1}").alias("_word")
    bit_mask = "shiftleft(1L, int(_hash & 63))"
    bitmap_df = hashes_df.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS _bits"))
    probe_df = df.select("*", _hash(key)).select("*", word_index)
    is_set = expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0").alias(flag_col)
    return probe_df.join(broadcast(bitmap_df), "_word", "left").select(
        *df.columns, is_set
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows matching `keys_df`, plus any false positives. Key column types must match."""
    flagged_df = _flag_bitmap_matches(
        df, keys_df.columns, keys_df.select(_hash(keys_df.columns)), "_is_wanted"
    )
    return flagged_df.filter("_is_wanted").drop("_is_wanted")


def flag_possible_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a `may_repeat` flag that is false only if the row's key is unique.

    Only key hashes are shuffled. `df` is evaluated twice, so it must be deterministic.
    """
    duplicate_hashes_df = df.groupBy(_hash(key)).count().filter("count > 1")
    return _flag_bitmap_matches(df, key, duplicate_hashes_df, "may_repeat")
