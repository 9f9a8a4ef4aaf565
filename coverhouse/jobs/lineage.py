"""Jobs that refresh the warehouse incrementally and report the lineage of its rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverhouse.jobs.workspace import Workspace
from coverhouse.plans.lineage import (
    get_delivery_usage,
    get_latest_run_number,
    get_row_lineage,
)
from coverhouse.plans.refresh import refresh
from coverhouse.settings import DEFAULT_CUTOFFS, DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation, Sources
from coverhouse.sources.schemas import NIGHTLY_TABLES
from coverhouse.sources.stores import DataFrameStore


def record_load_lineage(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    first_date: date = DEFAULT_CUTOFFS[-1],
    run_date: date = DEFAULT_RUN_DATE,
    late_method: str = "Cash",
) -> DataFrame:
    """Run three refreshes and report each delivery's target tables and derived row counts.

    The first run receives all rows through `first_date`. The second receives the rest, except for
    policies paid by `late_method`, which arrive in a third run on the same day. Every run receives
    all investments. A record counts as used if it created a dimension version, supplies a fact row
    or contributes to an investment's return.
    """
    workspace = Workspace.open(spark, source, folder)
    _refresh_in_three_runs(workspace, first_date, run_date, late_method)
    return get_delivery_usage(workspace.warehouse).select(
        "run_number",
        "source_name",
        "extract_date",
        "table_name",
        "rows_received",
        "records",
        "records_used",
        "records_rejected",
        "fingerprint",
    )


def trace_warehouse_rows(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    first_date: date = DEFAULT_CUTOFFS[-1],
    run_date: date = DEFAULT_RUN_DATE,
    late_method: str = "Cash",
) -> DataFrame:
    """Return the source run and extract of every dimension version and fact row, including rejects.

    Uses the same runs as `record_load_lineage`, so one policy extract arrives in two parts.
    """
    workspace = Workspace.open(spark, source, folder)
    _refresh_in_three_runs(workspace, first_date, run_date, late_method)
    lineage_columns = ("source_name", "extract_date", "run_number", "run_date")
    return get_row_lineage(workspace.warehouse).select(
        "table_name", "record_id", "reject_reason", *lineage_columns
    )


def _refresh_in_three_runs(
    workspace: Workspace, first_date: date, run_date: date, late_method: str
) -> None:
    """Run three incremental refreshes. A rerun resumes from the last started run."""
    first_batch, remaining_batch = workspace.sources.batches([first_date])
    policies_df = remaining_batch.read("policies")
    is_late = col("payment_method").eqNullSafe(late_method)
    undated_sources = remaining_batch.delivered(through=first_date)
    runs = (
        (first_batch, first_date),
        (_with_policies(remaining_batch, policies_df.filter(~is_late)), run_date),
        (_with_policies(undated_sources, policies_df.filter(is_late)), run_date),
    )
    for run_number, (batch, batch_date) in enumerate(runs, 1):
        if run_number >= get_latest_run_number(workspace.warehouse):
            refresh(
                batch,
                workspace.warehouse,
                workspace.exports,
                batch_date,
                incremental=True,
                run_id=str(run_number),
            )


def _with_policies(sources: Sources, policies_df: DataFrame) -> Sources:
    source_dfs = {table.name: sources.read(table.name) for table in NIGHTLY_TABLES}
    return Sources(
        sources.spark, (DataFrameStore(source_dfs | {"policies": policies_df}),)
    )
