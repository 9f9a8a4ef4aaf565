"""Streaming ingestion of Parquet files from a landing directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from coverhouse.operators.records import compute_daily_checksums, collect_extract_dates
from coverhouse.sources.schemas import SourceTable
from coverhouse.storage import files
from coverhouse.storage.table import Warehouse

BATCH_BYTES = 16 << 30


@dataclass(frozen=True)
class Feed:
    """A streaming source table and its micro-batch handler.

    Spark replays a batch after a failure, so `apply` must be idempotent. Only `columns` are read,
    because Spark cannot prune columns inside `foreachBatch`. With `in_date_order`, files must
    arrive in extract date order.
    """

    name: str
    source: SourceTable
    columns: Sequence[str]
    apply: Callable[[Warehouse, DataFrame], None]
    in_date_order: bool = False


def start_stream(
    feed: Feed,
    warehouse: Warehouse,
    landing_dir: str,
    trigger_interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start a streaming query over the files that have not been processed yet.

    The query stops once caught up, unless given a `trigger_interval` such as '5 minutes'. Its
    checkpoint is stored in the warehouse, next to the target tables. A backlog is processed in
    batches of about `batch_bytes`, oldest files first, so a failure replays only one batch.
    """
    if not files.exists(warehouse.spark, landing_dir):
        raise FileNotFoundError(f"There is no landing folder {landing_dir}")
    # By default Spark ignores files over a week older than the newest, which may skip restored files.
    reader = warehouse.spark.readStream.schema(feed.source.ddl).option(
        "maxFileAge", "36500d"
    )
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    stream_df = reader.parquet(landing_dir).select(*feed.columns)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch, _: feed.apply(warehouse, batch)
        )
        .option("checkpointLocation", f"{warehouse.root}/_progress/{feed.name}")
        .trigger(**trigger)
        .start()
    )


def process_available(feed: Feed, warehouse: Warehouse, landing_dir: str) -> None:
    """Process all available files, blocking until the query finishes."""
    start_stream(feed, warehouse, landing_dir).awaitTermination()


def land_new_rows(feed: Feed, df: DataFrame, landing_dir: str) -> None:
    """Append the rows of `df` that are not yet in the landing directory as new files."""
    spark, df = df.sparkSession, df.select(
        *dict.fromkeys([*feed.columns, "extract_date"])
    )
    if files.exists(spark, landing_dir):
        landed_df = spark.read.schema(df.schema).parquet(landing_dir)
        source_checksums = compute_daily_checksums(df)
        landed_checksums = compute_daily_checksums(
            landed_df.filter(col("extract_date") >= min(source_checksums, default=None))
        )
        unchanged_dates = [
            day
            for day in source_checksums
            if source_checksums[day] == landed_checksums.get(day)
        ]
        if len(unchanged_dates) == len(source_checksums):
            return
        df = df.filter(~col("extract_date").isin(unchanged_dates))
        if partial_dates := [
            day
            for day in source_checksums
            if landed_checksums.get(day) not in (None, source_checksums[day])
        ]:
            df = df.subtract(landed_df.filter(col("extract_date").isin(partial_dates)))
    extract_dates = collect_extract_dates(df) if feed.in_date_order else []
    for extract_df in [
        df.filter(col("extract_date") == day) for day in extract_dates
    ] or [df]:
        extract_df.write.mode("append").parquet(landing_dir)
