"""Jobs that load a dashboard's upstream tables, export it to CSV and return its metrics."""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from coverhouse.jobs.facts import load_star_schemas
from coverhouse.jobs.workspace import Workspace
from coverhouse.operators.summaries import union_by_name
from coverhouse.plans import dashboards
from coverhouse.plans.dashboards import DASHBOARDS, DEFAULT_LOOKBACK_MONTHS, Dashboard
from coverhouse.session import create_literal_df
from coverhouse.settings import DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation
from coverhouse.storage import files
from coverhouse.storage.scratch import materialize

HALF_YEAR = 6


def _publish_dashboard(
    workspace: Workspace, dashboard: Dashboard, run_date: date, months_lookback: int
) -> DataFrame:
    load_star_schemas(workspace, run_date, dashboard.fact)
    metrics_df = materialize(
        dashboard.compute(workspace.warehouse, run_date, months_lookback)
    )
    dashboards.write_dashboard_csv(metrics_df, dashboard, workspace.exports, run_date)
    return metrics_df


def dashboard_registration(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months_lookback: int = DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    """Report new policies, premium and referrals by month and product."""
    workspace = Workspace.open(spark, source, folder)
    return _publish_dashboard(
        workspace, dashboards.REGISTRATION, run_date, months_lookback
    )


def dashboard_customer(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report all-time customer, policy, premium and tenure metrics by age group."""
    workspace = Workspace.open(spark, source, folder)
    return _publish_dashboard(
        workspace, dashboards.CUSTOMERS, run_date, DEFAULT_LOOKBACK_MONTHS
    )


def dashboard_sales(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months_lookback: int = DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    """Report sales activities and conversion by month, staff role and product."""
    workspace = Workspace.open(spark, source, folder)
    return _publish_dashboard(workspace, dashboards.SALES, run_date, months_lookback)


def dashboard_claims(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months_lookback: int = DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    """Report claims, amounts, processing time and rejections by month, claim type and product."""
    workspace = Workspace.open(spark, source, folder)
    return _publish_dashboard(workspace, dashboards.CLAIMS, run_date, months_lookback)


def dashboard_customer_service(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months_lookback: int = DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    """Report volume, satisfaction and resolution time by month, type, channel and category."""
    workspace = Workspace.open(spark, source, folder)
    return _publish_dashboard(
        workspace, dashboards.CUSTOMER_SERVICE, run_date, months_lookback
    )


def dashboard_investment(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months_lookback: int = DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    """Report investment count, amount, return and age by month, fund and maturity."""
    workspace = Workspace.open(spark, source, folder)
    return _publish_dashboard(
        workspace, dashboards.INVESTMENT, run_date, months_lookback
    )


def export_dashboards(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months_lookback: int = HALF_YEAR,
    names: Iterable[str] | None = None,
) -> DataFrame:
    """Export dashboards (six-month lookback by default) and return the files' control totals."""
    workspace = Workspace.open(spark, source, folder)
    selected = {
        dashboard.name: dashboard.fact
        for dashboard in dashboards.select_dashboards(names)
    }
    load_star_schemas(workspace, run_date, *dict.fromkeys(selected.values()))
    paths = dashboards.export(
        workspace.warehouse, workspace.exports, run_date, months_lookback, selected
    )
    return compute_file_control_totals(spark, paths)


def compute_file_control_totals(
    spark: SparkSession, paths: Mapping[str, str]
) -> DataFrame:
    """Return each exported file's row count and the sum of its first measure, which is a count."""
    totals = []
    for name, path in paths.items():
        export_df = dashboards.read_dashboard_csv(spark, DASHBOARDS[name], path)
        count_col = export_df.columns[len(DASHBOARDS[name].group_by)]
        totals.append(
            export_df.agg(
                lit(name).alias("dashboard"),
                lit(path.rpartition("/")[2]).alias("file_name"),
                count("*").alias("row_count"),
                expr(f"coalesce(sum(bigint({count_col})), 0)").alias("counted_total"),
            )
        )
    return union_by_name(totals)


def get_latest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dashboard's latest file name, header and row count, or nulls if it has none."""
    file_names = files.list_directory(spark, folder)
    paths = {}
    headers = []
    for name in DASHBOARDS:
        header_line = None
        if matching_files := fnmatch.filter(file_names, f"{name}_metrics_????????.csv"):
            paths[name] = f"{folder}/{max(matching_files)}"
            (header_line,) = spark.read.text(paths[name]).first()
        headers.append((name, header_line))
    headers_df = create_literal_df(
        spark, headers, "dashboard string, header_line string"
    )
    if not paths:
        return headers_df.selectExpr(
            "*", "string(NULL) AS file_name", "bigint(NULL) AS row_count"
        )
    return headers_df.join(
        compute_file_control_totals(spark, paths).drop("counted_total"),
        "dashboard",
        "left",
    )
