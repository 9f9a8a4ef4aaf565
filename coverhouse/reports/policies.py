"""Policy reports: pricing, maturities, new business and in-force coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    quarter,
    trunc,
    when,
    year,
)

from coverhouse.functions.insurance import DAYS_PER_YEAR, policy_status, term_in_years
from coverhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum, truncate
from coverhouse.operators.lookups import lookup
from coverhouse.plans.calendar import horizon_years
from coverhouse.settings import DEFAULT_REPORTING_START, DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation, open_sources
from coverhouse.sources.views import policies_by_product_type

DEFAULT_BASE_PREMIUM = 1_000_000

# Bounds on the sum assured that can be offered, as multiples of the list premium.
MIN_COVER_MULTIPLE = 100
MAX_COVER_MULTIPLE = 500


def price_policies(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compute each policy's list premium, sum assured range and booked-versus-list premium gap.

    The list premium is the product's base premium plus 10% of it for each year of the term.
    """
    sources = open_sources(spark, source)
    policies = sources.records(
        "policies", "product_id", "start_date", "end_date", "premium"
    )
    pricing_inputs = lookup(
        policies, sources.records("products", "base_premium"), "product_id"
    ).withColumns(
        {
            "term_years": term_in_years(),
            "base_premium": coalesce("base_premium", lit(DEFAULT_BASE_PREMIUM)),
        }
    )
    list_premium = expr("base_premium * (1 + 0.1 * term_years)")

    def truncate_money(amount: Column) -> Column:
        return truncate(amount).cast(MONEY_TOTAL_TYPE)

    return pricing_inputs.select(
        "policy_id",
        "term_years",
        "base_premium",
        truncate_money(list_premium).alias("list_premium"),
        truncate_money(list_premium * MIN_COVER_MULTIPLE).alias("min_sum_assured"),
        truncate_money(list_premium * MAX_COVER_MULTIPLE).alias("max_sum_assured"),
        (col("premium") - truncate(list_premium))
        .cast(MONEY_TOTAL_TYPE)
        .alias("premium_gap"),
    )


def policy_maturity(
    spark: SparkSession, source: SourceLocation, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each policy's maturity date and flag matured policies with a stale booked status."""
    policies = open_sources(spark, source).records(
        "policies", "start_date", "end_date", "status"
    )
    maturity_date = date_add("start_date", col("term_years") * DAYS_PER_YEAR)
    expected_status = when(maturity_date < run_date, "Matured").otherwise(col("status"))
    return policies.withColumn("term_years", term_in_years()).select(
        "policy_id",
        "term_years",
        maturity_date.alias("maturity_date"),
        expected_status.alias("due_status"),
        (~expected_status.eqNullSafe(col("status"))).alias("needs_update"),
    )


def policy_status_reconciliation(
    spark: SparkSession, source: SourceLocation, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate policy count and sum assured by booked and date-derived status on the run date.

    Quantifies two common exposure errors: expired policies still booked as active, and lapsed
    policies that appear in force based on their dates alone.
    """
    policies = open_sources(spark, source).records(
        "policies", "status", "start_date", "end_date", "sum_assured"
    )
    return policies.groupBy(
        col("status").alias("booked_status"),
        policy_status(lit(run_date)).alias("dated_status"),
    ).agg(
        count("*").alias("policy_count"),
        money_sum("sum_assured").alias("total_sum_assured"),
    )


def premium_rollup(
    spark: SparkSession, source: SourceLocation, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up new business within the calendar horizon by product type, year and quarter.

    `grain` distinguishes subtotal rows from groups with a null product type.
    """
    years = horizon_years(run_date)
    sources = open_sources(spark, source)
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'type'"
        " ELSE 'total' END"
    )
    totals = (
        policies_by_product_type(sources, "customer_id", "start_date", "premium")
        .withColumn("year_actual", year("start_date"))
        .withColumn("quarter_actual", quarter("start_date"))
        .filter(col("year_actual").between(years[0], years[-1]))
        .rollup("product_type", "year_actual", "quarter_actual")
        .agg(
            grain.alias("grain"),
            count("*").alias("policy_count"),
            count_distinct("customer_id").alias("customers"),
            money_sum("premium").alias("total_premium"),
        )
    )
    series_window = Window.partitionBy("grain", "product_type", "quarter_actual")
    prior_year_window = series_window.orderBy("year_actual").rangeBetween(-1, -1)
    prior_year_premium = F.max("total_premium").over(prior_year_window)
    return totals.select(
        "grain",
        *totals.drop("grain").columns,
        when(isnotnull("year_actual"), prior_year_premium).alias("prior_year_premium"),
    )


def policies_in_force_monthly(
    spark: SparkSession,
    source: SourceLocation,
    run_date: date = DEFAULT_RUN_DATE,
    since: date = DEFAULT_REPORTING_START,
) -> DataFrame:
    """Report in-force policies, customers and sum assured at each past month end by product type.

    Policies are pre-aggregated by their span of covered months, and only those aggregates are
    exploded to months. To count each customer once per month, a span contributes to the customer
    count only in months not covered by that customer's earlier spans.
    """

    def last_complete_month(as_of_date: Column) -> Column:
        return add_months(trunc(date_add(as_of_date, 1), "month"), -1)

    sources = open_sources(spark, source)
    coverage_spans = (
        policies_by_product_type(
            sources, "customer_id", "start_date", "end_date", "sum_assured"
        )
        .filter("start_date IS NOT NULL AND end_date IS NOT NULL")
        .withColumns(
            {
                "first_month": trunc(greatest("start_date", lit(since)), "month"),
                "last_month": last_complete_month(least("end_date", lit(run_date))),
            }
        )
        .filter("first_month <= last_month")
        .groupBy("product_type", "customer_id", "first_month", "last_month")
        .agg(count("*").alias("policies"), F.sum("sum_assured").alias("sum_assured"))
    )
    prior_spans_window = (
        Window.partitionBy("product_type", "customer_id")
        .orderBy("first_month", "last_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        coverage_spans.withColumn(
            "counted_through", F.max("last_month").over(prior_spans_window)
        )
        .groupBy("product_type", "first_month", "last_month", "counted_through")
        .agg(
            F.sum("policies").alias("policies"),
            count("customer_id").alias("customers"),
            F.sum("sum_assured").alias("sum_assured"),
        )
        .withColumn(
            "month",
            expr("explode(sequence(first_month, last_month, INTERVAL 1 MONTH))"),
        )
        .groupBy(last_day("month").alias("month_end"), "product_type")
        .agg(
            F.sum("policies").alias("policy_count"),
            expr("sum(IF(month <= counted_through, 0, customers))").alias("customers"),
            money_sum("sum_assured").alias("total_sum_assured"),
        )
    )
