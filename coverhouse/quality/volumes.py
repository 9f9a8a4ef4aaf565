"""Volume anomaly detection for daily source deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    percentile,
    posexplode,
    sort_array,
    when,
    zeroifnull,
)

from coverhouse.operators.lookups import lookup
from coverhouse.operators.summaries import union_by_name
from coverhouse.plans.dimensions import DIMENSIONS
from coverhouse.sources.catalog import SourceLocation, Sources, open_sources
from coverhouse.sources.schemas import NIGHTLY_TABLES, SourceTable
from coverhouse.storage.scratch import materialize

_MASTER_SOURCES = [dimension.source.name for dimension in DIMENSIONS]
_SOURCE_DATE_KEY = ["source_name", "extract_date"]


def monitor_source_volumes(
    spark: SparkSession,
    source: SourceLocation,
    history: int = 28,
    tolerance: float = 2.0,
) -> DataFrame:
    """Flag missing deliveries and anomalous record counts by source and extract date.

    All five master tables are expected on any date when one of them arrives. Event sources are
    expected daily, from their first delivery through the latest extract date across all sources.
    `baseline` is the median count over the preceding `history` expected dates. A date is 'low' or
    'high' if its count differs from the baseline by more than a factor of `tolerance`.
    """
    sources = open_sources(spark, source)
    tables = [table for table in NIGHTLY_TABLES if "extract_date" in table.columns]
    # Cheap to materialize: one row per source and day, regardless of source size.
    volumes = materialize(
        union_by_name(_daily_volumes(sources, table) for table in tables)
    )
    window = (
        Window.partitionBy("source_name")
        .orderBy("extract_date")
        .rowsBetween(-history, -1)
    )
    record_count = col("records")
    baseline = col("baseline")
    status = (
        when(zeroifnull(baseline) == 0, "unknown")
        .when(record_count == 0, "missing")
        .when(record_count * tolerance < baseline, "low")
        .when(record_count > baseline * tolerance, "high")
        .otherwise("normal")
    )
    return (
        lookup(_expected_days(volumes), volumes, _SOURCE_DATE_KEY)
        .fillna(0)
        .withColumn("baseline", percentile(record_count, 0.5).over(window))
        .withColumn("status", status)
    )


def _daily_volumes(sources: Sources, table: SourceTable) -> DataFrame:
    """Count distinct IDs and first-seen IDs per extract date.

    Map-side aggregation collects each ID's distinct dates before the only large shuffle.
    """
    grouped_by_id = sources.read(table.name).groupBy(table.id_column)
    return (
        grouped_by_id.agg(sort_array(collect_set("extract_date")).alias("days"))
        .select(posexplode("days").alias("earlier_days", "extract_date"))
        .groupBy(lit(table.name).alias("source_name"), "extract_date")
        .agg(count("*").alias("records"), expr("count_if(earlier_days = 0) AS new_ids"))
    )


def _expected_days(volumes: DataFrame) -> DataFrame:
    is_master = col("source_name").isin(_MASTER_SOURCES)
    master_dates = volumes.filter(is_master).select("extract_date").distinct()
    start_dates = (
        volumes.filter(~is_master)
        .groupBy("source_name")
        .agg(expr("min(extract_date) start"))
    )
    periods = start_dates.withColumn(
        "newest", volumes.agg(F.max("extract_date")).scalar()
    )
    return union_by_name(
        [
            master_dates.withColumn("source_name", explode(lit(_MASTER_SOURCES))),
            periods.selectExpr(
                "source_name", "explode(sequence(start, newest)) AS extract_date"
            ),
        ]
    )
