"""Jobs that backfill a stream from the rows delivered so far.

Rows are written to the landing folder in batches. The stream stops after each batch and resumes
from its checkpoint, just as it does when a scheduler triggers it for a new day's files. A rerun
writes only the rows that are not already in the landing folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverhouse.jobs.dimensions import VALIDITY_COLUMNS
from coverhouse.jobs.workspace import Workspace
from coverhouse.plans.dimensions import CUSTOMER, all_versions, load_dimensions
from coverhouse.plans.facts import SALES_ACTIVITY, read_fact_with_rejects
from coverhouse.settings import DEFAULT_CUTOFFS, DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation
from coverhouse.streaming import service
from coverhouse.streaming.arrivals import Feed, process_available, land_new_rows
from coverhouse.streaming.claims import CLAIM_FEED, CLAIM_STATES
from coverhouse.streaming.customers import CUSTOMER_FEED
from coverhouse.streaming.sales import build_sales_feed

MICRO_BATCH_CUTOFFS = DEFAULT_CUTOFFS[-1:]


def _backfill(workspace: Workspace, feed: Feed, cutoffs: Sequence[date]) -> None:
    landing_folder = f"{workspace.folder}/landing/{feed.name}"
    for batch in workspace.sources.batches(cutoffs):
        land_new_rows(feed, batch.read(feed.source.name), landing_folder)
        process_available(feed, workspace.warehouse, landing_folder)


def stream_dim_customer(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = MICRO_BATCH_CUTOFFS,
) -> DataFrame:
    """Merge customer extracts as their files arrive and return all versions of each customer."""
    workspace = Workspace.open(spark, source, folder)
    _backfill(workspace, CUSTOMER_FEED, cutoffs)
    versions_df = all_versions(workspace.warehouse, CUSTOMER)
    return versions_df.select(
        CUSTOMER.key, *CUSTOMER.tracking.columns, *VALIDITY_COLUMNS
    )


def stream_fact_claim(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = MICRO_BATCH_CUTOFFS,
) -> DataFrame:
    """Stream claims and return the latest state of each, including those with an unknown policy."""
    workspace = Workspace.open(spark, source, folder)
    _backfill(workspace, CLAIM_FEED, cutoffs)
    return (
        workspace.warehouse.table(CLAIM_STATES).read().drop(CLAIM_STATES.partition_by)
    )


def stream_fact_sales_activity(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = MICRO_BATCH_CUTOFFS,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Stream sales activities; return each once, accepted or quarantined with a `reject_reason`."""
    workspace = Workspace.open(spark, source, folder)
    load_dimensions(
        workspace.warehouse, workspace.sources, SALES_ACTIVITY.dimensions, run_date
    )
    _backfill(workspace, build_sales_feed(run_date), cutoffs)
    return read_fact_with_rejects(workspace.warehouse, SALES_ACTIVITY).select(
        "activity_id",
        "employee_id",
        "customer_id",
        "product_id",
        "activity_date",
        "status",
        "resulted_in_sale",
        "reject_reason",
    )


def stream_service_daily(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = MICRO_BATCH_CUTOFFS,
) -> DataFrame:
    """Aggregate interactions, complaints, closures and satisfaction by day and channel.

    Late-arriving events are always included.
    """
    workspace = Workspace.open(spark, source, folder)
    _backfill(workspace, service.DAILY_FEED, cutoffs)
    return service.read_daily_metrics(workspace.warehouse)


def stream_service_episodes(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = MICRO_BATCH_CUTOFFS,
) -> DataFrame:
    """Sessionize each customer's contacts (72-hour maximum gap), with complaints and channels."""
    workspace = Workspace.open(spark, source, folder)
    _backfill(workspace, service.EPISODE_FEED, cutoffs)
    return service.read_episodes(workspace.warehouse)
