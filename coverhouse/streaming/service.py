"""Maintain daily service metrics and contact episodes (sessions) from streaming interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    floor,
    lit,
    size,
    to_date,
    year,
)

from coverhouse.functions.dates import exact_hours, month_key
from coverhouse.functions.insurance import is_complaint
from coverhouse.functions.numbers import ratio
from coverhouse.operators.merges import (
    apply_inserts_and_deletes,
    get_affected_partitions,
)
from coverhouse.operators.summaries import union_by_name
from coverhouse.sources.schemas import SERVICE_INTERACTIONS
from coverhouse.storage.scratch import staged
from coverhouse.storage.table import TableSpec, Metadata, Table, Warehouse
from coverhouse.streaming.ledger import IncrementalAggregate

EPISODE_GAP_HOURS = 72

_DAILY_MEASURES = ("interactions", "complaints", "closed", "ratings", "rating_points")
SERVICE_DAILY = TableSpec(
    "service_daily",
    {
        "interaction_day": "date",
        "channel": "string",
        **dict.fromkeys(_DAILY_MEASURES, "bigint"),
        "year": "int",
    },
    partition_by="year",
    rebalance=True,
)

EPISODES = TableSpec(
    "service_episodes",
    {
        "customer_id": "bigint",
        "first_contact": "timestamp_ntz",
        "last_contact": "timestamp_ntz",
        "contacts": "bigint",
        "complaints": "bigint",
        "channel_names": "array<string>",
        "last_month": "int",
    },
    partition_by="last_month",
    rebalance=True,
)


def _update_daily_totals(table: Table, contacts: DataFrame, bookmark: Metadata) -> None:
    increments_df = contacts.select(
        to_date("interaction_date").alias("interaction_day"),
        "channel",
        lit(1).alias("interactions"),
        is_complaint().cast("int").alias("complaints"),
        expr("int(status = 'Closed')").alias("closed"),
        expr("int(satisfaction_rating IS NOT NULL)").alias("ratings"),
        col("satisfaction_rating").alias("rating_points"),
        year("interaction_date").alias("year"),
    )
    affected_years = get_affected_partitions(increments_df, table)
    daily_totals_df = (
        union_by_name([table.read(affected_years), increments_df])
        .groupBy("year", "interaction_day", "channel")
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in _DAILY_MEASURES])
    )
    table.replace(daily_totals_df, affected_years, bookmark)


def _merge_episodes(table: Table, contacts: DataFrame, bookmark: Metadata) -> None:
    """Sessionize new contacts together with existing episodes, rewriting only affected episodes."""
    new_intervals_df = _preaggregate_contacts(
        contacts.filter("customer_id IS NOT NULL")
    ).withColumn("is_new", lit(True))
    base_version = table.version()
    if not base_version.loads_by_partition:
        table.append(
            _aggregate_episodes(_assign_episode_numbers(new_intervals_df)), bookmark
        )
        return
    customer_ids_df = contacts.select("customer_id").distinct()
    lookback_start = F.min("interaction_date") - expr(
        f"INTERVAL {EPISODE_GAP_HOURS} HOURS"
    )
    (first_month,) = contacts.agg(month_key(lookback_start)).first()
    candidates_df = table.read(
        month for month in table.partitions() if int(month) >= first_month
    )
    existing_df = candidates_df.drop("last_month").join(
        customer_ids_df, "customer_id", "left_semi"
    )
    intervals_df = _assign_episode_numbers(
        new_intervals_df.unionByName(existing_df.withColumn("is_new", lit(False)))
    )
    has_new_contacts = bool_or("is_new").over(
        Window.partitionBy("customer_id", "episode")
    )
    with staged(
        intervals_df.withColumn("has_news", has_new_contacts).filter("has_news")
    ) as affected_df:
        last_month = month_key("last_contact").alias("last_month")
        deletes_df = affected_df.filter("NOT is_new").select(
            "customer_id", "first_contact", last_month
        )
        apply_inserts_and_deletes(
            table, _aggregate_episodes(affected_df), deletes_df, base_version, bookmark
        )


def _preaggregate_contacts(contacts: DataFrame) -> DataFrame:
    """Aggregate contacts into tumbling windows as long as the gap, so none spans two episodes.

    This limits skew: the window function then sees at most one row per customer per three days.
    """
    hours = exact_hours(expr("TIMESTAMP_NTZ '2000-01-01 00:00:00'"), "interaction_date")
    time_bucket = floor(hours / EPISODE_GAP_HOURS).alias("stretch")
    return (
        contacts.groupBy("customer_id", time_bucket)
        .agg(
            F.min("interaction_date").alias("first_contact"),
            F.max("interaction_date").alias("last_contact"),
            count("*").alias("contacts"),
            count_if(is_complaint()).alias("complaints"),
            collect_set("channel").alias("channel_names"),
        )
        .drop("stretch")
    )


def _assign_episode_numbers(intervals_df: DataFrame) -> DataFrame:
    """Number episodes, starting a new one when all prior intervals ended more than the gap earlier."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_contact", "is_new"
    )
    previous_end = F.max("last_contact").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = col("first_contact") > previous_end + expr(
        f"INTERVAL {EPISODE_GAP_HOURS} HOURS"
    )
    episode_number = count_if("starts").over(customer_window)
    return intervals_df.withColumn("starts", is_episode_start).withColumn(
        "episode", episode_number
    )


def _aggregate_episodes(intervals_df: DataFrame) -> DataFrame:
    episodes_df = intervals_df.groupBy("customer_id", "episode").agg(
        F.min("first_contact").alias("first_contact"),
        F.max("last_contact").alias("last_contact"),
        F.sum("contacts").alias("contacts"),
        F.sum("complaints").alias("complaints"),
        array_distinct(flatten(collect_set("channel_names"))).alias("channel_names"),
    )
    return episodes_df.withColumn("last_month", month_key("last_contact"))


def read_daily_metrics(warehouse: Warehouse) -> DataFrame:
    daily_totals_df = warehouse.table(SERVICE_DAILY).read()
    avg_satisfaction = ratio("rating_points", "ratings").alias("avg_satisfaction")
    return daily_totals_df.select(
        "interaction_day",
        "channel",
        "interactions",
        "complaints",
        "closed",
        avg_satisfaction,
    )


def read_episodes(warehouse: Warehouse) -> DataFrame:
    episodes_df = warehouse.table(EPISODES).read()
    channel_count = size("channel_names").cast("bigint")
    return episodes_df.withColumn("channels", channel_count).drop(
        "channel_names", "last_month"
    )


DAILY_FEED = IncrementalAggregate(
    SERVICE_DAILY,
    SERVICE_INTERACTIONS,
    event_time="interaction_date",
    measures=("channel", "interaction_type", "status", "satisfaction_rating"),
    fold=_update_daily_totals,
).feed

EPISODE_FEED = IncrementalAggregate(
    EPISODES,
    SERVICE_INTERACTIONS,
    event_time="interaction_date",
    measures=("customer_id", "channel", "interaction_type"),
    fold=_merge_episodes,
).feed
