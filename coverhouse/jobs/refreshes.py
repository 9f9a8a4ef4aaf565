"""Jobs that initialize or refresh the whole warehouse and report on its contents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull

from coverhouse.functions.numbers import money_sum
from coverhouse.jobs.dashboards import compute_file_control_totals
from coverhouse.jobs.facts import load_star_schemas
from coverhouse.jobs.workspace import Workspace
from coverhouse.operators.lookups import lookup
from coverhouse.operators.records import collect_extract_dates
from coverhouse.operators.summaries import union_by_name, summarize_dataframes
from coverhouse.plans.audit import AUDIT
from coverhouse.plans.backfill import backfill
from coverhouse.plans.calendar import CALENDAR
from coverhouse.plans.dashboards import export
from coverhouse.plans.dimensions import DIMENSIONS, load_dimensions
from coverhouse.plans.facts import FACTS, read_fact_with_rejects, loaded_for
from coverhouse.plans.refresh import RunMode, initialize, refresh, star_schema_tables
from coverhouse.quality.reconciliation import reconcile
from coverhouse.settings import DEFAULT_CUTOFFS, DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation, Sources
from coverhouse.storage.table import TableSpec, Warehouse

# The measure in each fact table whose sum is reconciled with the source system after a load.
CONTROL_MEASURES = {
    "fact_registration": "premium_amount",
    "fact_claim": "claim_amount",
    "fact_sales_activity": "duration_minutes",
    "fact_investment": "amount",
    "fact_customer_service": "duration_minutes",
}

CONTROL_TOTALS = TableSpec(
    "control_totals",
    {
        "run_date": "date",
        "output_name": "string",
        "row_count": "bigint",
        "current_rows": "bigint",
        "control_total": "decimal(38,2)",
        "customers": "bigint",
        "rejected_rows": "bigint",
        "counted_total": "bigint",
    },
    partition_by="run_date",
    rebalance=True,
)


def init_warehouse(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Initialize the warehouse for the latest policy extract and list its tables.

    Initialization runs twice as a check: the second pass must find nothing left to create.
    """
    workspace = Workspace.open(spark, source, folder)
    run_date = max(
        collect_extract_dates(workspace.sources.read("policies")),
        default=DEFAULT_RUN_DATE,
    )
    initialize(workspace.warehouse, run_date)
    if missing_tables := initialize(workspace.warehouse, run_date):
        raise RuntimeError(f"Tables vanished after they were created: {missing_tables}")
    tables = _select_measures(
        star_schema_tables(workspace.warehouse), {CALENDAR.name: "date_actual"}
    )
    return summarize_dataframes(
        tables,
        "table_name",
        first_day=F.min("date_actual"),
        last_day=F.max("date_actual"),
    )


def refresh_warehouse(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    run_mode: RunMode | str = RunMode.FULL,
    skip_init: bool = False,
) -> DataFrame:
    """Run the nightly refresh; return row counts and control totals of its tables and files."""
    workspace = Workspace.open(spark, source, folder)
    paths = refresh(
        workspace.sources,
        workspace.warehouse,
        workspace.exports,
        run_date,
        run_mode=run_mode,
        skip_init=skip_init,
    )
    totals_df = _control_totals(workspace.warehouse, paths)
    return totals_df.select("output_name", "row_count", "current_rows", "control_total")


def backfill_warehouse(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    missed_date: date = DEFAULT_CUTOFFS[0],
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh without one day's master data extracts, backfill them, and return control totals.

    The totals match those of `refresh_warehouse` without rereading any events from the source.
    """
    workspace = Workspace.open(spark, source, folder)
    on_time_sources = workspace.sources.without_extracts_of(missed_date)
    refresh(
        on_time_sources, workspace.warehouse, workspace.exports, run_date, dashboards=[]
    )
    load_dimensions(workspace.warehouse, workspace.sources)
    backfill(workspace.warehouse, workspace.sources, [missed_date])
    totals_df = _control_totals(
        workspace.warehouse, export(workspace.warehouse, workspace.exports, run_date)
    )
    return totals_df.select("output_name", "row_count", "current_rows", "control_total")


def refresh_incrementally(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh incrementally on each cutoff and the run date, and return control totals per run.

    Each run produces the same records and dashboards as a full refresh. A rerun resumes from the
    last started run; totals from earlier runs are persisted in the warehouse.
    """
    workspace = Workspace.open(spark, source, folder)
    warehouse = workspace.warehouse
    totals_table = workspace.warehouse.table(CONTROL_TOTALS)
    run_dates = _run_dates(cutoffs, run_date)
    for batch, batch_date in _iter_pending_runs(workspace, run_dates):
        paths = refresh(
            batch, warehouse, workspace.exports, batch_date, incremental=True
        )
        totals_df = lookup(
            _control_totals(warehouse, paths),
            _compute_fact_coverage(warehouse),
            "output_name",
        )
        totals_table.replace(
            totals_df.withColumn("run_date", lit(batch_date)), [batch_date]
        )
    return totals_table.read(run_dates)


def audit_incremental_loads(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the load audit for each incremental run, maintained without scanning the fact tables.

    Each audit covers all records received so far and matches the audit of a full reload of them.
    """
    workspace = Workspace.open(spark, source, folder)
    run_dates = _run_dates(cutoffs, run_date)
    for batch, batch_date in _iter_pending_runs(workspace, run_dates):
        refresh(
            batch,
            workspace.warehouse,
            workspace.exports,
            batch_date,
            incremental=True,
            dashboards=[],
        )
    return workspace.warehouse.table(AUDIT).read(run_dates)


def _run_dates(cutoffs: Sequence[date], run_date: date) -> list[date]:
    return [*sorted(cutoff for cutoff in set(cutoffs) if cutoff < run_date), run_date]


def _iter_pending_runs(
    workspace: Workspace, run_dates: Sequence[date]
) -> Iterator[tuple[Sources, date]]:
    """Iterate over each run's batch and date, beginning with the last started run."""
    resume_date = min(
        run_dates[-1], max(loaded_for(workspace.warehouse, fact) for fact in FACTS)
    )
    return (
        run
        for run in zip(workspace.sources.batches(run_dates[:-1]), run_dates)
        if run[1] >= resume_date
    )


def _control_totals(warehouse: Warehouse, paths: Mapping[str, str]) -> DataFrame:
    dimension_names = [dimension.name for dimension in DIMENSIONS]
    measure_exprs = dict.fromkeys(dimension_names, "is_current")
    measure_exprs |= {
        fact: f"{measure} AS control" for fact, measure in CONTROL_MEASURES.items()
    }
    table_totals_df = summarize_dataframes(
        _select_measures(star_schema_tables(warehouse), measure_exprs),
        "output_name",
        current_rows=count_if("is_current"),
        control_total=money_sum("control"),
    )
    current_rows = when(
        col("output_name").isin(dimension_names), zeroifnull("current_rows")
    )
    export_totals_df = compute_file_control_totals(warehouse.spark, paths).selectExpr(
        "concat('dashboard_', dashboard) AS output_name", "row_count", "counted_total"
    )
    return union_by_name(
        [table_totals_df.withColumn("current_rows", current_rows), export_totals_df]
    )


def _compute_fact_coverage(warehouse: Warehouse) -> DataFrame:
    """For each fact, count the distinct customers in accepted rows and the rows still rejected."""
    columns = ("customer_id", "reject_reason")
    counts_df = summarize_dataframes(
        {
            fact.name: read_fact_with_rejects(warehouse, fact).select(*columns)
            for fact in FACTS
        },
        "output_name",
        customers=expr("count(DISTINCT IF(reject_reason IS NULL, customer_id, NULL))"),
        rejected_rows=count("reject_reason"),
    )
    return counts_df.drop("row_count").fillna(0)


def refresh_by_run_mode(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    dimension_date: date = DEFAULT_CUTOFFS[-1],
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run a dimension-only refresh, then a later fact-only one; return row counts after each."""
    workspace = Workspace.open(spark, source, folder)

    def refresh_and_count(
        sources: Sources, day: date, mode: RunMode, skip_init: bool
    ) -> DataFrame:
        refresh(
            sources,
            workspace.warehouse,
            workspace.exports,
            day,
            run_mode=mode,
            skip_init=skip_init,
        )
        counts_df = summarize_dataframes(
            _select_measures(star_schema_tables(workspace.warehouse), {}), "table_name"
        )
        return counts_df.select(lit(mode.value).alias("run_mode"), "*")

    dimension_sources = workspace.sources.delivered(through=dimension_date)
    dimension_run_df = refresh_and_count(
        dimension_sources, dimension_date, RunMode.DIMENSION_ONLY, skip_init=False
    )
    fact_run_df = refresh_and_count(
        workspace.sources, run_date, RunMode.FACT_ONLY, skip_init=True
    )
    return dimension_run_df.unionByName(fact_run_df)


def reconcile_facts_with_sources(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    loaded_on: date = DEFAULT_CUTOFFS[-1],
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """List the fact rows that are missing, extra or stale compared with the sources.

    If the folder has no fact tables yet, they are first loaded as of `loaded_on`.
    """
    workspace = Workspace.open(spark, source, folder)
    if not any(workspace.warehouse.table(fact.layout).exists() for fact in FACTS):
        as_of_workspace = replace(
            workspace, sources=workspace.sources.delivered(through=loaded_on)
        )
        load_star_schemas(as_of_workspace, loaded_on, *FACTS)
    return reconcile(
        workspace.warehouse, workspace.sources, run_date, f"{workspace.folder}/checks"
    )


def count_rows_per_batch(warehouse: Warehouse) -> DataFrame:
    """Count stored rows and current dimension versions per table and load batch."""
    tables = star_schema_tables(warehouse)
    del tables[CALENDAR.name]
    batch_rows_df = union_by_name(
        df.select(lit(name).alias("table_name"), df.colRegex("`batch_id|is_current`"))
        for name, df in tables.items()
    )
    return batch_rows_df.groupBy("table_name", "batch_id").agg(
        count("*").alias("row_count"),
        expr("sum(int(is_current))").alias("current_rows"),
    )


def _select_measures(
    tables: Mapping[str, DataFrame], measure_exprs: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Select each table's measure expression, or no columns if it has none."""
    return {
        name: (
            df.selectExpr(measure_exprs[name]) if name in measure_exprs else df.select()
        )
        for name, df in tables.items()
    }
