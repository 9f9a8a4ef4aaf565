"""Investment reports: allocation, reporting periods, net asset value (NAV) and returns."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    stddev_samp,
    trunc,
    try_divide,
    when,
)

from coverhouse.functions.insurance import DAYS_PER_YEAR
from coverhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    growth_factor,
    money_sum,
    percent,
    truncate,
    zero_if_total_loss,
)
from coverhouse.operators.lookups import lookup
from coverhouse.operators.ordered import RunningAggregate, add_preceding_aggregates
from coverhouse.operators.summaries import union_by_name, add_percent_of_total
from coverhouse.settings import DEFAULT_REPORTING_START, DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation, Sources, open_sources
from coverhouse.sources.views import investment_growth, reported_returns
from coverhouse.storage.scratch import materialize

PERIOD_DAYS = 30

# Annual growth factor bounds and iteration count for the rate-of-return bisection search.
LOWEST_GROWTH = 0.01
HIGHEST_GROWTH = 100.0
BISECTION_ITERATIONS = 48


def allocate_investments(
    spark: SparkSession, source: SourceLocation, share: Decimal = Decimal("0.7")
) -> DataFrame:
    """Allocate `share` of the policy premium to fund units and compare with the booked amount."""
    sources = open_sources(spark, source)
    premiums = sources.records("policies", "premium")
    allocated_amount = truncate(col("premium") * lit(share)).cast("decimal(15,2)")
    units = F.round(
        try_divide(allocated_amount.cast("decimal(20,7)"), "initial_nav"), 4
    )
    return lookup(sources.read("investments"), premiums, "policy_id").select(
        "investment_id",
        "premium",
        allocated_amount.alias("allocated_amount"),
        units.cast("decimal(20,4)").alias("allocated_units"),
        (col("amount") - allocated_amount).cast(MONEY_TOTAL_TYPE).alias("amount_gap"),
    )


def expand_return_periods(
    spark: SparkSession,
    source: SourceLocation,
    run_date: date = DEFAULT_RUN_DATE,
    periods: int = 5,
) -> DataFrame:
    """Flag whether a return was reported on each investment's first `periods` due dates.

    Due dates after the run date are excluded.
    """
    if periods < 1:
        raise ValueError("periods must be at least 1")
    sources = open_sources(spark, source)
    due_periods = (
        sources.read("investments")
        .withColumn("period_number", explode(sequence(lit(1), lit(periods))))
        .withColumn(
            "due_date", date_add("investment_date", col("period_number") * PERIOD_DAYS)
        )
        .filter(col("due_date") <= run_date)
    )
    reported_dates = (
        sources.read("investment_returns")
        .selectExpr("investment_id", "return_date AS due_date", "true AS reported")
        .distinct()
    )
    return due_periods.join(
        reported_dates, ["investment_id", "due_date"], "left"
    ).selectExpr(
        "investment_id", "period_number", "due_date", "reported IS TRUE AS reported"
    )


def nav_series(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compound each investment's returns into an opening and closing unit NAV for every period.

    Values are not rounded. The cumulative return is measured from purchase and never resets.
    """
    return _compute_unit_prices(open_sources(spark, source))


def _compute_unit_prices(sources: Sources, *extra_cols: str) -> DataFrame:
    purchases = sources.records(
        "investments", "initial_nav", "units_purchased", *extra_cols
    )
    factor = growth_factor("return_percentage")
    returns = add_preceding_aggregates(
        lookup(reported_returns(sources), purchases, "investment_id", "inner"),
        "investment_id",
        ["return_date", "return_id"],
        {
            "earlier_periods": RunningAggregate.count(),
            "earlier_growth": RunningAggregate.product(factor),
        },
    )
    growth_before = zero_if_total_loss(col("earlier_growth"))
    growth_after = zero_if_total_loss(growth_before * factor)
    previous_nav = col("initial_nav") * growth_before
    return returns.select(
        "return_id",
        "investment_id",
        "return_date",
        expr("int(earlier_periods + 1)").alias("period_number"),
        previous_nav.alias("previous_nav"),
        (col("initial_nav") * growth_after).alias("current_nav"),
        (previous_nav * expr("return_percentage * units_purchased") / 100).alias(
            "return_amount"
        ),
        ((growth_after - 1) * 100).alias("cumulative_return"),
        *extra_cols,
    )


def fund_value_monthly(
    spark: SparkSession,
    source: SourceLocation,
    run_date: date = DEFAULT_RUN_DATE,
    since: date = DEFAULT_REPORTING_START,
) -> DataFrame:
    """Compute monthly purchases, gains and closing value for each fund.

    The last month ends on the run date. A purchase is booked no later than its first return, even
    if its date is null, so a gain is never counted without its principal. Only monthly fund totals
    are carried forward, which avoids exploding investments to one row per month held.
    """
    sources = open_sources(spark, source)
    first_returns = (
        reported_returns(sources)
        .groupBy("investment_id")
        .agg(F.min("return_date").alias("first"))
    )
    purchases = lookup(
        sources.read("investments"), first_returns, "investment_id"
    ).selectExpr(
        "investment_type",
        "least(investment_date, first) AS day",
        "double(units_purchased * initial_nav) AS cost",
    )
    gains = _compute_unit_prices(sources, "investment_type").selectExpr(
        "investment_type", "return_date AS day", "return_amount AS gain"
    )
    first_report_month = greatest("month", trunc(lit(min(since, run_date)), "month"))
    report_months = sequence(
        first_report_month, lit(run_date), expr("INTERVAL 1 MONTH")
    )
    return (
        union_by_name([purchases, gains])
        .filter(col("day") <= run_date)
        .groupBy("investment_type", trunc("day", "month").alias("month"))
        .agg(
            expr("coalesce(sum(cost), 0) AS cost"),
            expr("coalesce(sum(gain), 0) AS gain"),
        )
        .withColumn("month_start", explode(report_months))
        .groupBy("investment_type", "month_start")
        .agg(
            expr("sum(IF(month = month_start, cost, 0))").alias("purchased"),
            expr("sum(IF(month = month_start, gain, 0))").alias("gained"),
            expr("sum(cost + gain)").alias("closing_value"),
        )
    )


def kpi_investment_roi(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compute each investment's total return since purchase and its ROI as a percentage of cost."""
    sources = open_sources(spark, source)
    gain = expr("units_purchased * initial_nav * (growth - 1)")
    return (
        sources.read("investments")
        .join(investment_growth(sources), "investment_id", "left")
        .select(
            "investment_id",
            expr("coalesce(periods, 0)").alias("periods"),
            gain.alias("total_return"),
            percent(gain, "amount").alias("roi_pct"),
        )
    )


def kpi_fund_performance(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compute the unweighted mean, standard deviation, min and max of period returns by fund."""
    sources = open_sources(spark, source)
    funds = sources.records("investments", "investment_type")
    return_pct = col("return_percentage")
    return (
        lookup(reported_returns(sources), funds, "investment_id", "inner")
        .groupBy("investment_type")
        .agg(
            count("*").alias("periods"),
            (F.sum(return_pct).cast("double") / count("*")).alias("avg_return"),
            stddev_samp(return_pct).alias("stddev_return"),
            F.min(return_pct).alias("min_return"),
            F.max(return_pct).alias("max_return"),
        )
    )


def kpi_funding_mix(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Break down invested amounts by the product type of the funding policy."""
    sources = open_sources(spark, source)
    policies = sources.records("policies", "product_id")
    totals_by_product = (
        lookup(sources.read("investments"), policies, "policy_id", "inner")
        .groupBy("product_id")
        .agg(count("*").alias("investments"), F.sum("amount").alias("amount"))
    )
    totals_by_type = (
        totals_by_product.join(
            sources.records("products", "product_type"), "product_id"
        )
        .groupBy("product_type")
        .agg(
            F.sum("investments").alias("investment_count"),
            money_sum("amount").alias("total_amount"),
        )
    )
    return add_percent_of_total(materialize(totals_by_type), "total_amount")


def portfolio_rate_of_return(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Solve for the annual growth factor (1 + IRR) of each policy's investment portfolio.

    Investments are pre-aggregated by holding period, so even the largest portfolio's equation has
    at most one term per day of history.
    """
    sources = open_sources(spark, source)
    holding_period_totals = (
        sources.read("investments")
        .filter("policy_id IS NOT NULL AND amount > 0")
        .join(investment_growth(sources), "investment_id")
        .withColumn("days_held", datediff("last_return_date", "investment_date"))
        .filter("days_held > 0")
        .groupBy("policy_id", "days_held")
        .agg(
            count("*").alias("investments"),
            F.sum("amount").alias("amount"),
            expr("sum(amount * growth)").alias("end_value"),
        )
    )
    cash_flow = expr(
        f"struct(double(amount) AS amount, days_held / {DAYS_PER_YEAR} AS years)"
    )
    portfolios = holding_period_totals.groupBy("policy_id").agg(
        F.sum("investments").alias("investment_count"),
        money_sum("amount").alias("invested"),
        F.sum("end_value").alias("end_value"),
        collect_list(cash_flow).alias("terms"),
    )
    annual_growth = _solve_growth(col("terms"), col("end_value"))
    return portfolios.withColumn("growth_factor", annual_growth).drop("terms")


def _solve_growth(cash_flows: Column, end_value: Column) -> Column:
    """Solve sum(amount * g^years) = `end_value` for g by bisection on log(g).

    The sum is strictly increasing in g, so there is at most one solution. Returns null if it lies
    outside the search bounds.
    """

    def future_value(log_growth: Column | float) -> Column:
        return aggregate(
            cash_flows,
            lit(0.0),
            lambda acc, flow: acc + flow["amount"] * exp(flow["years"] * log_growth),
        )

    def update_lower_bound(bound: Column, step: Column) -> Column:
        return when(future_value(bound + step) <= end_value, bound + step).otherwise(
            bound
        )

    low = math.log(LOWEST_GROWTH)
    high = math.log(HIGHEST_GROWTH)
    steps = expr(
        f"transform(sequence(1, {BISECTION_ITERATIONS}), n -> {high - low}D / power(2, n))"
    )
    log_growth = aggregate(steps, lit(low), update_lower_bound)
    rtol = 1e-12
    in_range = end_value.between(
        future_value(low) * (1 - rtol), future_value(high) * (1 + rtol)
    )
    return when(in_range & (end_value > 0), exp(log_growth))
