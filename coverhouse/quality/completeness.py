"""Completeness and uniqueness checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from coverhouse.functions.numbers import percent
from coverhouse.operators.summaries import union_by_name, summarize_dataframes
from coverhouse.session import create_literal_df
from coverhouse.sources.catalog import SourceLocation, Sources, open_sources
from coverhouse.sources.schemas import (
    NIGHTLY_TABLES,
    SOURCE_TABLES,
    DeliveryMode,
    SourceTable,
)

NIGHTLY_NAMES = tuple(table.name for table in NIGHTLY_TABLES)

# Premium payments are expected with the nightly delivery, though no load reads them yet.
EXPECTED_SOURCES = (*NIGHTLY_NAMES, "premium_payments")


def _delivery_date(df: DataFrame) -> Column:
    has_extract_date = "extract_date" in df.columns
    return expr(
        "extract_date" if has_extract_date else "CAST(NULL AS date) AS extract_date"
    )


def _undeclared(name: str) -> SourceTable:
    return SourceTable(name, DeliveryMode.COPIES, {"extract_date": "date"})


def check_sources_present(
    spark: SparkSession, source: SourceLocation, names: Sequence[str] = EXPECTED_SOURCES
) -> DataFrame:
    """Report each source's presence, row count and freshness to check readiness for a refresh."""
    sources = open_sources(spark, source)
    source_dfs = {
        name: store.read(spark, SOURCE_TABLES.get(name) or _undeclared(name))
        for name in names
        if (store := sources.locate(name))
    }
    missing = [(name, False, None, None) for name in names if name not in source_dfs]
    ddl = (
        "source_name string, is_present boolean, row_count bigint, newest_extract date"
    )
    report_df = create_literal_df(spark, missing, ddl)
    if source_dfs:
        summary_df = summarize_dataframes(
            {name: df.select(_delivery_date(df)) for name, df in source_dfs.items()},
            "source_name",
            newest_extract=F.max("extract_date"),
        )
        report_df = report_df.unionByName(
            summary_df.withColumn("is_present", lit(True))
        )
    return report_df.withColumn("is_ready", expr("is_present AND row_count > 0"))


def report_source_stores(sources: Sources, names: Iterable[str]) -> DataFrame:
    """Report each source's store type ('none' if missing), counts and latest extract date.

    This shows whether a load is using a fallback copy, and whether that copy is stale.
    """
    stores = {name: sources.locate(name) for name in names}
    missing = [
        (name, "none", None, None, None) for name, store in stores.items() if not store
    ]
    ddl = "source_name string, read_from string, row_count bigint, id_count bigint"
    reports = [create_literal_df(sources.spark, missing, f"{ddl}, newest_extract date")]
    for name, store in stores.items():
        if store:
            df = sources.read(name)
            reports.append(
                df.select(col(df.columns[0]).alias("id"), _delivery_date(df)).agg(
                    lit(name).alias("source_name"),
                    lit(store.kind).alias("read_from"),
                    count("*").alias("row_count"),
                    count_distinct("id").alias("id_count"),
                    F.max("extract_date").alias("newest_extract"),
                )
            )
    return union_by_name(reports)


def profile_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Count nulls and blank strings in every column in a single scan."""
    count_exprs = [
        f"struct('{name}', count({name}), "
        + (f"count_if(trim({name}) = ''))" if dtype == "string" else "0L)")
        for name, dtype in df.dtypes
    ]
    totals_df = df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(count_exprs)}) AS counts"
    )
    profile_df = totals_df.selectExpr(
        "*", "inline(counts) AS (column_name, filled, blank_count)"
    )
    return profile_df.select(
        lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        expr("row_count - filled AS null_count"),
        "blank_count",
        percent("filled", "row_count").alias("completeness"),
    )


def check_not_null(
    spark: SparkSession, source: SourceLocation, names: Sequence[str] = NIGHTLY_NAMES
) -> DataFrame:
    """Report the completeness of every source column across all raw rows."""
    sources = open_sources(spark, source)
    return union_by_name(profile_nulls(sources.read(name), name) for name in names)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate values of `key` with their row count in `copies`."""
    return df.groupBy(*key).agg(expr("count(*) AS copies")).filter("copies > 1")


def check_unique(
    spark: SparkSession, source: SourceLocation, names: Sequence[str] = NIGHTLY_NAMES
) -> DataFrame:
    """Report source records that were delivered more than once."""
    sources = open_sources(spark, source)

    def report_duplicates(name: str) -> DataFrame:
        key = SOURCE_TABLES[name].key
        duplicates_df = find_duplicate_keys(sources.read(name), key)
        return duplicates_df.select(
            lit(name).alias("table_name"),
            expr(f"string({key[0]}) AS id_value"),
            _delivery_date(duplicates_df),
            "copies",
        )

    return union_by_name(map(report_duplicates, names))
