"""Jobs that build a table incrementally by replaying the nightly batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from coverhouse.jobs.workspace import Workspace
from coverhouse.operators.lookups import lookup
from coverhouse.operators.records import collect_extract_dates
from coverhouse.plans import incremental
from coverhouse.plans.dimensions import load_dimensions
from coverhouse.plans.facts import CLAIM, SALES_ACTIVITY, accepted_rows, loaded_for
from coverhouse.session import create_literal_df, run_concurrently
from coverhouse.settings import DEFAULT_CUTOFFS, DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation


def upsert_fact_claim(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert the claim fact in batches, producing the same result as a full reload.

    `last_batch` is the number of the latest batch that contained the claim. A rerun resumes from
    the last applied batch.
    """
    workspace = Workspace.open(spark, source, folder)
    load_dimensions(
        workspace.warehouse,
        workspace.sources,
        CLAIM.dimensions,
        calendar_around=run_date,
    )
    batch_dates = [
        *sorted(cutoff for cutoff in set(cutoffs) if cutoff < run_date),
        run_date,
    ]
    for batch, batch_date in zip(
        workspace.sources.batches(batch_dates[:-1]), batch_dates
    ):
        if batch_date >= min(run_date, loaded_for(workspace.warehouse, CLAIM)):
            incremental.upsert_fact(workspace.warehouse, batch, CLAIM, batch_date)
    batches_df = create_literal_df(
        spark, enumerate(batch_dates, 1), "last_batch int, day date"
    ).select(CLAIM.stamp.batch_id("day").alias("batch_id"), "last_batch")
    return lookup(
        accepted_rows(workspace.warehouse, CLAIM), batches_df, "batch_id"
    ).select(
        "claim_id",
        "policy_id",
        "claim_date",
        "event_month",
        "status",
        "claim_amount",
        "approved_amount",
        "last_batch",
    )


def insert_new_claims(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Build the first-notice register: each claim as first reported, with its batch number."""
    workspace = Workspace.open(spark, source, folder)
    for batch_number, batch in enumerate(workspace.sources.batches(cutoffs), 1):
        incremental.register_new_claims(
            workspace.warehouse, batch.read("claims"), batch_number
        )
    return workspace.warehouse.table(incremental.CLAIM_REGISTER).read()


def assign_surrogate_keys(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS[-1:],
) -> DataFrame:
    """Assign gapless surrogate keys from 1 to sales activities, ordered by batch and then id."""
    workspace = Workspace.open(spark, source, folder)
    for batch_number, batch in enumerate(workspace.sources.batches(cutoffs), 1):
        incremental.assign_activity_keys(
            workspace.warehouse, batch.read("sales_activities"), batch_number
        )
    return workspace.warehouse.table(incremental.ACTIVITY_KEYS).read()


def retry_parked_claims(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Try to load claims after each policy extract, reporting how often each was deferred."""
    workspace = Workspace.open(spark, source, folder)
    for extract_date in collect_extract_dates(workspace.sources.read("policies")):
        incremental.load_or_defer_claims(
            workspace.warehouse, workspace.sources, extract_date
        )
    return (
        workspace.warehouse.table(incremental.CLAIM_INTAKE)
        .read()
        .drop("extract_date", "is_parked")
    )


def snapshot_sales_activity(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    days: Sequence[date] = (*DEFAULT_CUTOFFS, DEFAULT_RUN_DATE),
    restated: Sequence[date] = DEFAULT_CUTOFFS[-1:],
) -> DataFrame:
    """Snapshot sales activities on `days`, rebuild the `restated` snapshots, and return totals."""
    workspace = Workspace.open(spark, source, folder)
    load_dimensions(
        workspace.warehouse, workspace.sources, SALES_ACTIVITY.dimensions, max(days)
    )
    take_snapshot = partial(
        incremental.take_sales_snapshot, workspace.warehouse, workspace.sources
    )
    for snapshot_dates in (days, restated):
        run_concurrently(spark, [partial(take_snapshot, day) for day in snapshot_dates])
    snapshots_df = workspace.warehouse.table(incremental.SALES_SNAPSHOTS).read()
    return snapshots_df.groupBy("snapshot_date", "event_month").agg(
        count("*").alias("activities"),
        count_if("resulted_in_sale").alias("sales_count"),
        F.sum("duration_minutes").alias("total_minutes"),
    )
