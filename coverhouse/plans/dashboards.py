"""The six dashboard extracts, computed from the stored star schema and exported as CSV files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    count_if,
    element_at,
    lit,
    split,
    to_date,
)

from coverhouse.functions.dates import months_before
from coverhouse.functions.insurance import age_group
from coverhouse.functions.numbers import money_sum, percent, ratio
from coverhouse.operators.lookups import lookup
from coverhouse.plans import facts
from coverhouse.plans.dimensions import (
    CUSTOMER,
    EMPLOYEE,
    POLICY,
    PRODUCT,
    Dimension,
    get_current_versions,
    get_latest_versions,
)
from coverhouse.session import run_concurrently
from coverhouse.sources.stores import CSV_OPTIONS, CSV_WRITE_OPTIONS
from coverhouse.storage import files
from coverhouse.storage.scratch import get_checkpoint_dir
from coverhouse.storage.table import Warehouse

log = logging.getLogger(__name__)

DEFAULT_LOOKBACK_MONTHS = 12
MONTH_COLUMNS = ("year_actual", "month_name")
_MONTH_NAMES = "January February March April May June July August September October November December"

# Column headers used in the operational system's reports, where they differ from the warehouse's.
NATIVE_HEADERS = {
    "product_name": "nama_product",
    "product_type": "jenis_product",
    "premium_tier": "kategori_premi",
    "job_title": "jabatan",
}


@dataclass(frozen=True)
class Dashboard:
    """An aggregation of `rows(warehouse, since)` by `group_by`, which is also the CSV sort order."""

    name: str
    fact: facts.Fact
    rows: Callable[[Warehouse, date], DataFrame]
    group_by: tuple[str, ...]
    measures: Callable[[], dict[str, Column]]

    def compute(
        self,
        warehouse: Warehouse,
        run_date: date,
        months_lookback: int = DEFAULT_LOOKBACK_MONTHS,
    ) -> DataFrame:
        """Aggregate rows from `months_lookback` months before `run_date`, with no upper bound."""
        df = self.rows(warehouse, months_before(run_date, months_lookback))
        measures = [expr.alias(name) for name, expr in self.measures().items()]
        return df.groupBy(*self.group_by).agg(*measures)

    def file_name(self, run_date: date) -> str:
        return f"{self.name}_metrics_{run_date:%Y%m%d}.csv"


def _read_fact_with_month(
    warehouse: Warehouse, since: date, fact: facts.Fact
) -> DataFrame:
    year = F.expr("int(event_month DIV 100)")
    month = F.expr("event_month % 100")
    month_name = element_at(split(lit(_MONTH_NAMES), " "), month)
    return facts.accepted_rows(warehouse, fact, since).withColumns(
        dict(zip(MONTH_COLUMNS, (year, month_name)))
    )


def _join_dimension_attributes(
    df: DataFrame, warehouse: Warehouse, dimension: Dimension, *columns: str
) -> DataFrame:
    """Inner join `columns` from each business key's latest version, regardless of fact load time."""
    versions_df = get_latest_versions(warehouse, dimension, *columns)
    return lookup(df, versions_df, dimension.business_key, "inner")


def _registration_rows(warehouse: Warehouse, since: date) -> DataFrame:
    df = _read_fact_with_month(warehouse, since, facts.REGISTRATION)
    return _join_dimension_attributes(
        df, warehouse, PRODUCT, "product_name", "product_type", "premium_tier"
    )


REGISTRATION = Dashboard(
    "registration",
    facts.REGISTRATION,
    _registration_rows,
    (*MONTH_COLUMNS, "product_name", "product_type", "premium_tier"),
    lambda: {
        "total_registrations": count("*"),
        "total_premium": money_sum("premium_amount"),
        "total_sum_assured": money_sum("sum_assured"),
        "avg_premium": ratio(F.sum("premium_amount"), count("premium_amount")),
        "referral_count": count_if("referral_flag"),
    },
)


def _customer_rows(warehouse: Warehouse, since: date) -> DataFrame:
    """Return every current customer with their all-time registration totals, ignoring `since`."""
    totals_df = (
        facts.accepted_rows(warehouse, facts.REGISTRATION)
        .groupBy("customer_id")
        .agg(
            count("*").alias("policies"),
            count("premium_amount").alias("priced_policies"),
            F.sum("premium_amount").alias("premium"),
            F.sum("sum_assured").alias("sum_assured"),
        )
    )
    customers_df = get_current_versions(warehouse, CUSTOMER).join(
        totals_df, "customer_id", "left"
    )
    tenure_weight = F.expr("IF(tenure_days IS NULL, 0, coalesce(policies, 1))")
    return customers_df.withColumns(
        {"age_group": age_group("age"), "tenure_weight": tenure_weight}
    )


# Both averages are per registration: despite its name, `avg_premium_per_customer` is per policy,
# and tenure is weighted by policy count, with a weight of 1 for customers who have no policies.
CUSTOMERS = Dashboard(
    "customer",
    facts.REGISTRATION,
    _customer_rows,
    ("age_group",),
    lambda: {
        "customer_count": count("*"),
        "policy_count": F.expr("sum(coalesce(policies, 0))"),
        "total_premium": money_sum("premium"),
        "avg_premium_per_customer": ratio(F.sum("premium"), F.sum("priced_policies")),
        "total_sum_assured": money_sum("sum_assured"),
        "avg_customer_tenure_days": ratio(
            F.expr("sum(tenure_days * tenure_weight)"), F.sum("tenure_weight")
        ),
    },
)


def _sales_rows(warehouse: Warehouse, since: date) -> DataFrame:
    df = _read_fact_with_month(warehouse, since, facts.SALES_ACTIVITY)
    df = _join_dimension_attributes(df, warehouse, EMPLOYEE, "department", "job_title")
    return _join_dimension_attributes(
        df, warehouse, PRODUCT, "product_name", "product_type"
    )


SALES = Dashboard(
    "sales",
    facts.SALES_ACTIVITY,
    _sales_rows,
    (*MONTH_COLUMNS, "department", "job_title", "product_name", "product_type"),
    lambda: {
        "total_activities": count("*"),
        "total_sales": count_if("resulted_in_sale"),
        "conversion_rate": percent(count_if("resulted_in_sale"), count("*")),
        "avg_activity_duration": avg("duration_minutes"),
    },
)


def _claim_rows(warehouse: Warehouse, since: date) -> DataFrame:
    df = _join_dimension_attributes(
        _read_fact_with_month(warehouse, since, facts.CLAIM),
        warehouse,
        POLICY,
        "product_id",
    )
    return _join_dimension_attributes(
        df, warehouse, PRODUCT, "product_name", "product_type"
    )


# The rejection rate is a share of all claims, undecided ones included.
CLAIMS = Dashboard(
    "claims",
    facts.CLAIM,
    _claim_rows,
    (*MONTH_COLUMNS, "claim_type", "product_name", "product_type"),
    lambda: {
        "total_claims": count("*"),
        "total_claim_amount": money_sum("claim_amount"),
        "total_approved_amount": money_sum("approved_amount"),
        "avg_processing_days": avg("processing_days"),
        "rejected_claims": count_if("rejection_flag"),
        "rejection_rate": percent(count_if("rejection_flag"), count("*")),
    },
)

CUSTOMER_SERVICE = Dashboard(
    "customer_service",
    facts.CUSTOMER_SERVICE,
    partial(_read_fact_with_month, fact=facts.CUSTOMER_SERVICE),
    (*MONTH_COLUMNS, "interaction_type", "channel", "complaint_category"),
    lambda: {
        "total_interactions": count("*"),
        "avg_duration": avg("duration_minutes"),
        "avg_satisfaction": avg("satisfaction_rating"),
        "follow_ups_required": count_if("follow_up_required"),
        "avg_resolution_time": avg("resolution_time_hours"),
    },
)

INVESTMENT = Dashboard(
    "investment",
    facts.INVESTMENT,
    partial(_read_fact_with_month, fact=facts.INVESTMENT),
    (*MONTH_COLUMNS, "investment_type", "investment_status"),
    lambda: {
        "total_investments": count("*"),
        "total_investment_amount": money_sum("amount"),
        "avg_return": avg("return_percentage"),
        "avg_investment_age": avg("days_since_investment"),
    },
)

DASHBOARDS = {
    dashboard.name: dashboard
    for dashboard in (
        REGISTRATION,
        CUSTOMERS,
        SALES,
        CLAIMS,
        CUSTOMER_SERVICE,
        INVESTMENT,
    )
}


def select_dashboards(names: Iterable[str] | None) -> list[Dashboard]:
    """Return the named dashboards, or all of them if `names` is None."""
    selected_names = list(DASHBOARDS if names is None else dict.fromkeys(names))
    if unknown := [name for name in selected_names if name not in DASHBOARDS]:
        raise ValueError(
            f"Unknown dashboards {unknown}; choose from {list(DASHBOARDS)}"
        )
    return [DASHBOARDS[name] for name in selected_names]


def export(
    warehouse: Warehouse,
    folder: str,
    run_date: date,
    months_lookback: int = DEFAULT_LOOKBACK_MONTHS,
    dashboards: Iterable[str] | None = None,
    calendar_order: bool = False,
    native_headers: bool = False,
) -> dict[str, str]:
    """Export the selected dashboards as CSV files and return their paths by dashboard name."""

    def export_dashboard(dashboard: Dashboard) -> tuple[str, str]:
        metrics_df = dashboard.compute(warehouse, run_date, months_lookback)
        path = write_dashboard_csv(
            metrics_df, dashboard, folder, run_date, calendar_order, native_headers
        )
        return dashboard.name, path

    tasks = [
        partial(export_dashboard, dashboard)
        for dashboard in select_dashboards(dashboards)
    ]
    return dict(run_concurrently(warehouse.spark, tasks))


def write_dashboard_csv(
    metrics_df: DataFrame,
    dashboard: Dashboard,
    folder: str,
    run_date: date,
    calendar_order: bool = False,
    native_headers: bool = False,
) -> str:
    """Write a single sorted CSV file, overwriting any existing export for the same run date.

    Months sort alphabetically unless `calendar_order` is set, and nulls sort last. Writing one
    file requires a single partition, but only the aggregated rows pass through it.
    """
    spark = metrics_df.sparkSession
    path = f"{folder}/{dashboard.file_name(run_date)}"
    sort_exprs = {name: asc_nulls_last(name) for name in dashboard.group_by}
    if calendar_order and "month_name" in sort_exprs:
        sort_exprs["month_name"] = to_date("month_name", "MMMM")
    sorted_df = metrics_df.repartition(1).sortWithinPartitions(*sort_exprs.values())
    if native_headers:
        sorted_df = sorted_df.withColumnsRenamed(NATIVE_HEADERS)
    with files.TemporaryFolder(spark, get_checkpoint_dir(spark)) as temp_dir:
        sorted_df.write.options(
            **CSV_WRITE_OPTIONS, maxRecordsPerFile=0, compression="none"
        ).csv(temp_dir)
        (part_file,) = [
            name
            for name in files.list_directory(spark, temp_dir)
            if name.startswith("part-")
        ]
        files.copy_file(spark, f"{temp_dir}/{part_file}", path)
    log.info("Exported %s", path)
    return path


def read_dashboard_csv(
    spark: SparkSession, dashboard: Dashboard, path: str
) -> DataFrame:
    """Read an exported dashboard CSV with all columns as strings."""
    schema = ", ".join(
        f"{name} string" for name in (*dashboard.group_by, *dashboard.measures())
    )
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema, multiLine=True, lineSep="\n"
    )
