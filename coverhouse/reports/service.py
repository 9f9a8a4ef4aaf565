"""Customer service KPIs: complaint mix, channel performance and service level."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    to_date,
    trunc,
    when,
)

from coverhouse.functions.dates import exact_hours
from coverhouse.functions.insurance import RESOLUTION_LIMIT_HOURS, is_complaint
from coverhouse.functions.numbers import percent
from coverhouse.functions.text import blank_to_null
from coverhouse.operators.summaries import add_percent_of_total
from coverhouse.settings import DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation, open_sources


def kpi_complaint_mix(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return the complaint count and percentage per category, with null for uncategorized."""
    complaint_counts = (
        open_sources(spark, source)
        .records("service_interactions", "interaction_type", "complaint_category")
        .filter(is_complaint())
        .groupBy(blank_to_null("complaint_category").alias("complaint_category"))
        .agg(count("*").alias("complaints"))
    )
    return add_percent_of_total(complaint_counts, "complaints")


def kpi_channel_performance(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return volume, closure rate, and average resolution hours and satisfaction per channel."""
    interactions = open_sources(spark, source).records(
        "service_interactions",
        "channel",
        "status",
        "interaction_date",
        "resolution_time",
        "satisfaction_rating",
    )
    return interactions.groupBy("channel").agg(
        count("*").alias("interactions"),
        percent(count_if(col("status") == "Closed"), count("*")).alias("closure_rate"),
        avg(exact_hours("interaction_date", "resolution_time")).alias(
            "avg_resolution_hours"
        ),
        avg("satisfaction_rating").alias("avg_satisfaction"),
    )


def kpi_service_level(
    spark: SparkSession,
    source: SourceLocation,
    run_date: date = DEFAULT_RUN_DATE,
    sla_hours: float = RESOLUTION_LIMIT_HOURS,
) -> DataFrame:
    """Return the percentage of interactions resolved within the SLA, by month and type.

    Unlike mean resolution time, this accounts for unresolved interactions. They count as breaches
    if they exceed the SLA at the start of the run date, and are excluded from the rate until then.
    Interactions with a negative duration are counted as `impossible` and also excluded.
    Interactions and resolutions dated after the run date are ignored.
    """
    interactions = open_sources(spark, source).records(
        "service_interactions",
        "interaction_type",
        "interaction_date",
        "resolution_time",
    )
    resolved_at = when(to_date("resolution_time") <= run_date, col("resolution_time"))
    resolution_hours = exact_hours("interaction_date", resolved_at)
    age_hours = exact_hours("interaction_date", lit(run_date).cast("timestamp_ntz"))
    return (
        interactions.filter(to_date("interaction_date") <= run_date)
        .withColumn("month_start", trunc(to_date("interaction_date"), "month"))
        .groupBy("month_start", "interaction_type")
        .agg(
            count("*").alias("interactions"),
            count_if(resolution_hours.between(0, sla_hours)).alias("in_time"),
            count_if(resolution_hours > sla_hours).alias("late"),
            count_if(resolved_at.isNull() & (age_hours > sla_hours)).alias("overdue"),
            count_if(resolution_hours < 0).alias("impossible"),
        )
        .withColumn(
            "service_level", percent("in_time", expr("in_time + late + overdue"))
        )
    )
