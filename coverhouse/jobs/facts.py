"""Jobs that fully reload fact tables after loading the dimensions they reference."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverhouse.jobs.workspace import Workspace
from coverhouse.operators.summaries import summarize_dataframes
from coverhouse.plans import facts
from coverhouse.plans.audit import AUDIT, write_audit
from coverhouse.plans.dimensions import load_dimensions
from coverhouse.quality.star_schema import constraint_report, quarantine
from coverhouse.session import create_literal_df, run_concurrently
from coverhouse.settings import DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation


def load_star_schemas(
    workspace: Workspace, run_date: date, *selected_facts: facts.Fact
) -> None:
    """Load the selected fact tables and only the dimensions they reference."""
    dimensions = [dimension for fact in selected_facts for dimension in fact.dimensions]
    load_dimensions(
        workspace.warehouse, workspace.sources, dimensions, calendar_around=run_date
    )
    facts.load_facts(workspace.warehouse, workspace.sources, run_date, selected_facts)


def _reload_fact(workspace: Workspace, fact: facts.Fact, run_date: date) -> DataFrame:
    load_star_schemas(workspace, run_date, fact)
    return facts.accepted_rows(workspace.warehouse, fact).select(
        *fact.columns, "batch_id"
    )


def load_fact_registration(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load one row per policy in the run date's extract, with its term and referral flag."""
    return _reload_fact(
        Workspace.open(spark, source, folder), facts.REGISTRATION, run_date
    )


def load_fact_claim(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load one row per claim in its latest state, with the policyholder and outcome."""
    return _reload_fact(Workspace.open(spark, source, folder), facts.CLAIM, run_date)


def load_fact_sales_activity(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load one row per sales activity. The program is optional; a missing outcome means no sale."""
    return _reload_fact(
        Workspace.open(spark, source, folder), facts.SALES_ACTIVITY, run_date
    )


def load_fact_investment(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load one row per investment, with age, maturity and compounded return as of the run date."""
    return _reload_fact(
        Workspace.open(spark, source, folder), facts.INVESTMENT, run_date
    )


def load_fact_customer_service(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load one row per service interaction, with hours to resolution at whole-day granularity."""
    return _reload_fact(
        Workspace.open(spark, source, folder), facts.CUSTOMER_SERVICE, run_date
    )


def load_audit(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Reload all facts and return the audit of accepted records and rejects by failed lookup."""
    workspace = Workspace.open(spark, source, folder)
    load_star_schemas(workspace, run_date, *facts.FACTS)
    write_audit(workspace.warehouse, run_date)
    return workspace.warehouse.table(AUDIT).read([run_date]).drop("run_date")


def gate_fact_loads(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    max_rejected_pct: float = 10,
) -> DataFrame:
    """Reload all facts, publish those within the rejection threshold, and report each outcome.

    For a fact that is not published, `rows_stored` reflects its previous load.
    """
    workspace = Workspace.open(spark, source, folder)
    load_dimensions(workspace.warehouse, workspace.sources, calendar_around=run_date)

    def try_load_fact(fact: facts.Fact) -> tuple:
        gated_fact = replace(fact, max_rejected_pct=max_rejected_pct)
        try:
            facts.load_fact(
                workspace.warehouse, workspace.sources, gated_fact, run_date
            )
            counts, published = (
                facts.get_stored_metrics(workspace.warehouse, fact),
                True,
            )
            accepted_count = (
                0 if facts.kept_old_rows(workspace.warehouse, fact) else counts["kept"]
            )
        except facts.TooManyRejectedError as error:
            counts, published, accepted_count = (
                error.counts,
                False,
                error.counts["kept"],
            )
        return (
            fact.name,
            accepted_count + counts["rejected"],
            counts["rejected"],
            published,
        )

    results = run_concurrently(
        spark, [partial(try_load_fact, fact) for fact in facts.FACTS]
    )
    ddl = "table_name string, rows_in bigint, rows_rejected bigint, published boolean"
    stored_dfs = {
        fact.name: facts.accepted_rows(workspace.warehouse, fact).select()
        for fact in facts.FACTS
    }
    counts_df = summarize_dataframes(stored_dfs, "table_name").withColumnRenamed(
        "row_count", "rows_stored"
    )
    return create_literal_df(spark, results, ddl).join(counts_df, "table_name")


def list_rejected_records(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Reload all facts and return the quarantined records for the source owners to fix."""
    workspace = Workspace.open(spark, source, folder)
    load_star_schemas(workspace, run_date, *facts.FACTS)
    return quarantine(workspace.warehouse)


def check_warehouse_constraints(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Reload all facts and check unique, not-null and foreign key constraints on stored rows."""
    workspace = Workspace.open(spark, source, folder)
    load_star_schemas(workspace, run_date, *facts.FACTS)
    return constraint_report(workspace.warehouse)
