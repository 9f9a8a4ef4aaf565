"""Incremental merge operators whose cost scales with the batch rather than the stored table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, isnotnull, lit

from coverhouse.operators.lookups import lookup
from coverhouse.storage.table import MetadataUpdate, Table, TableVersion

# Trailing characters to drop when grouping keys by prefix, from a single group to one per key.
_IGNORED_SUFFIX_LENGTHS = (1 << 30, 9, 6, 4, 3, 2, 1, 0)


def filter_new_rows(batch_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `batch_df` whose key is not in `stored_df`.

    A semi join first narrows the stored keys to those in the batch. Spark broadcasts a small batch
    for that join, so the table is scanned but never shuffled.
    """
    existing_keys_df = stored_df.select(key).join(
        batch_df.select(key), key, "left_semi"
    )
    return batch_df.join(existing_keys_df, key, "left_anti")


def get_affected_partitions(df: DataFrame, table: Table) -> list:
    """Collect the partition values in `df`. Partitions are coarse (e.g. months), so there are few."""
    return [row[0] for row in df.select(table.layout.partition_by).distinct().collect()]


def compute_key_ranges(
    df: DataFrame, key: str, max_ranges: int = 32, most_keys: int = 512
) -> list[tuple]:
    """Return (min, max) ranges that cover every non-null key.

    Returns up to `max_ranges` ranges, or up to `most_keys` if each holds a single key. Keys are
    grouped by prefix at the finest granularity within the limit, so one old id does not widen the
    range of many new ones. A sample of the first keys rules out groupings that are too fine; all
    keys are then aggregated once and rolled up into the coarser groups.
    """

    def key_prefix(column: str, suffix_len: int | str) -> Column:
        return expr(
            f"left(string({column}), length(string({column})) - {suffix_len})"
        ).alias("stem")

    def sample_fits_limit(suffix_len: int) -> bool:
        prefixes = {text[: max(len(text) - suffix_len, 0)] for (text,) in sample_keys}
        return len(prefixes) <= (
            max_ranges if suffix_len else max(max_ranges, most_keys)
        )

    non_null_df = df.filter(isnotnull(key))
    sample_keys = non_null_df.selectExpr(f"string({key})").take(
        4 * max(max_ranges, most_keys)
    )
    if not sample_keys:
        return []
    suffix_lengths = list(filter(sample_fits_limit, _IGNORED_SUFFIX_LENGTHS))
    coarsest_first = (
        non_null_df.groupBy(key_prefix(key, min(suffix_lengths)))
        .agg(F.min(key).alias("lowest"), F.max(key).alias("highest"))
        .select("lowest", "highest", explode(lit(suffix_lengths)).alias("ignored"))
        .groupBy("ignored", key_prefix("lowest", "ignored"))
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
        .orderBy(desc("ignored"))
        .take(max(max_ranges, most_keys) * len(_IGNORED_SUFFIX_LENGTHS) + 1)
    )
    ranges = []
    for suffix_len, groups in groupby(coarsest_first, lambda group: group.ignored):
        finer_ranges = [(group.lowest, group.highest) for group in groups]
        if len(finer_ranges) > max(max_ranges, most_keys):
            break
        if len(finer_ranges) <= max_ranges or not suffix_len:
            ranges = finer_ranges
    return sorted(ranges)


def filter_matching_rows(
    df: DataFrame, batches: Iterable[DataFrame], or_where: Iterable[Column] = ()
) -> DataFrame:
    """Return rows that match any batch on all of its columns, or any `or_where` predicate."""
    joined_df = df
    predicate = reduce(or_, or_where, lit(False))
    for index, batch_df in enumerate(batches):
        flagged_df = batch_df.distinct().withColumn(f"_in_{index}", lit(True))
        joined_df = lookup(joined_df, flagged_df, batch_df.columns)
        predicate |= col(f"_in_{index}")
    return joined_df.filter(predicate).select(df.columns)


def scan_matching_rows(
    stored_df: DataFrame, batches: Iterable[DataFrame], or_where: Sequence[Column] = ()
) -> DataFrame:
    """Apply `filter_matching_rows` to a table that is too large for a full scan.

    All predicates and the batches' key ranges are pushed down into a single scan. Parquet then
    skips data using statistics and page indexes, plus Bloom filters for single keys.
    """
    non_empty_batches = []
    scan_filter = reduce(or_, or_where, lit(False))
    for batch_df in batches:
        ranges = {key: compute_key_ranges(batch_df, key) for key in batch_df.columns}
        if all(ranges.values()):
            non_empty_batches.append(batch_df)
            scan_filter |= reduce(
                and_, [_in_key_ranges(key, ranges[key]) for key in ranges]
            )
    return filter_matching_rows(
        stored_df.filter(scan_filter), non_empty_batches, or_where
    )


def _in_key_ranges(key: str, ranges: Sequence[tuple]) -> Column:
    range_filters = [
        col(key).between(lower, upper) for lower, upper in ranges if lower < upper
    ]
    single_keys = [lower for lower, upper in ranges if lower == upper]
    return reduce(or_, range_filters + [col(key).isin(single_keys)] * bool(single_keys))


def apply_inserts_and_deletes(
    table: Table,
    inserts_df: DataFrame,
    deletes_df: DataFrame,
    base_version: TableVersion,
    metadata: MetadataUpdate = None,
) -> None:
    """Insert `inserts_df` and delete the stored rows whose key and partition are in `deletes_df`.

    Only partitions with deletes are rewritten; the others are appended to. The commit is atomic,
    so a row that moves between partitions is never duplicated or missing.
    """
    keys = deletes_df.drop(table.layout.partition_by).columns
    partitions = get_affected_partitions(deletes_df, table)
    retained_df = table.read(partitions).join(
        deletes_df.select(keys), keys, "left_anti"
    )
    table.replace(
        retained_df.unionByName(inserts_df.to(table.schema)),
        partitions,
        metadata,
        base_version,
    )
    table.compact()
