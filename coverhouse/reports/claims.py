"""Claim reports: coverage, frequency, backlog, development triangles and loss ratios."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    months_between,
    percentile_approx,
    sequence,
    trunc,
    when,
    year,
)

from coverhouse.functions import insurance
from coverhouse.functions.dates import months_before
from coverhouse.functions.numbers import money_or_zero, money_sum, ratio
from coverhouse.operators.history import ChangeTracking, build_scd2_versions
from coverhouse.operators.lookups import lookup, lookup_version
from coverhouse.operators.summaries import union_by_name, add_percent_of_total
from coverhouse.session import create_literal_df
from coverhouse.settings import DEFAULT_REPORTING_START, DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation, Sources, open_sources
from coverhouse.sources.schemas import SOURCE_TABLES
from coverhouse.sources.views import policies_by_product_type

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def _is_loss() -> Column:
    return col("status").isin(*insurance.ACCEPTED_CLAIM_STATUSES) & isnotnull(
        "approved_amount"
    )


def claim_coverage(
    spark: SparkSession, source: SourceLocation, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Check that an in-force policy covered each claim date, reporting the first failed check."""
    sources = open_sources(spark, source)
    claims = sources.records("claims", "policy_id", "claim_date")
    policies = sources.records(
        "policies", "status", "start_date", "end_date"
    ).withColumn(
        "eligible",
        col("status").isin(*insurance.IN_FORCE_POLICY_STATUSES).eqNullSafe(True),
    )
    outcome = (
        when(isnull("eligible"), "no_policy")
        .when(~col("eligible"), "not_eligible")
        .when(expr("claim_date IS NULL OR start_date IS NULL"), "no_date")
        .when(expr("claim_date < start_date"), "before_start")
        .when(col("claim_date") > least("end_date", lit(run_date)), "after_end")
        .otherwise("covered")
    )
    return lookup(claims, policies, "policy_id").select(
        *claims.columns,
        (outcome == "covered").alias("covered"),
        outcome.alias("outcome"),
    )


def _build_attribute_history(
    sources: Sources, table_name: str, *columns: str
) -> DataFrame:
    """Build SCD Type 2 history for `columns`. Each key's first version has an unbounded start."""
    key = SOURCE_TABLES[table_name].id_column
    return build_scd2_versions(
        sources.read(table_name), ChangeTracking(key, columns)
    ).selectExpr(
        key, *columns, "IF(is_first, NULL, valid_from) AS valid_from", "valid_to"
    )


def claims_point_in_time(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Join each claim to its policy, customer and product as of the claim date."""
    sources = open_sources(spark, source)
    enriched = claims = sources.records("claims", "policy_id", "claim_date")
    for join_key, versions in {
        "policy_id": _build_attribute_history(
            sources, "policies", "customer_id", "product_id", "end_date"
        ),
        "customer_id": _build_attribute_history(sources, "policyholders", "address"),
        "product_id": _build_attribute_history(sources, "products", "base_premium"),
    }.items():
        enriched = lookup_version(enriched, versions, join_key, "claim_date")
    return enriched.selectExpr(
        *claims.columns,
        "customer_id",
        "product_id",
        "end_date AS policy_end_date",
        "address",
        "base_premium",
    )


def kpi_claim_status_mix(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return the count and percentage of claims by current status."""
    claims = open_sources(spark, source).records("claims", "status")
    counts = claims.groupBy("status").agg(count("*").alias("claim_count"))
    return add_percent_of_total(counts, "claim_count")


def claim_status_transitions(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count claim status transitions and summarize the days spent in the previous status.

    Durations are measured between extract dates. Useful for finding bottlenecks and reopened
    claims.
    """
    status_history = build_scd2_versions(
        open_sources(spark, source).read("claims"),
        ChangeTracking("claim_id", ("status",)),
    )
    claim_window = Window.partitionBy("claim_id").orderBy("valid_from")
    days_in_status = datediff("valid_to", "valid_from")
    return (
        status_history.withColumn("to_status", lead("status").over(claim_window))
        .filter("valid_to IS NOT NULL")
        .groupBy(col("status").alias("from_status"), "to_status")
        .agg(
            count("*").alias("transitions"),
            avg(days_in_status).alias("avg_days"),
            F.max(days_in_status).alias("max_days"),
        )
    )


def kpi_claims_per_policy(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compute claim frequency by product type, including policies with no claims."""
    sources = open_sources(spark, source)
    claim_counts = sources.records("claims", "policy_id").groupBy("policy_id").count()
    return (
        policies_by_product_type(sources)
        .join(claim_counts, "policy_id", "left")
        .groupBy("product_type")
        .agg(
            count("*").alias("policy_count"),
            count("count").alias("policies_with_claim"),
            expr("sum(coalesce(count, 0))").alias("claim_count"),
        )
        .withColumn("claims_per_policy", ratio("claim_count", "policy_count"))
    )


def approx_claim_percentiles(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Estimate amount and processing time percentiles by claim type using mergeable sketches."""
    claims = open_sources(spark, source).records(
        "claims", "claim_type", "claim_amount", "claim_date", "decision_date"
    )
    amount_percentiles = percentile_approx(
        "claim_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    days_percentiles = percentile_approx(
        insurance.processing_days(), [0.5, 0.9], PERCENTILE_ACCURACY
    )
    return claims.groupBy("claim_type").agg(
        count("*").alias("claim_count"),
        amount_percentiles[0].alias("amount_p50"),
        amount_percentiles[1].alias("amount_p90"),
        amount_percentiles[2].alias("amount_p99"),
        days_percentiles[0].alias("days_p50"),
        days_percentiles[1].alias("days_p90"),
    )


def claim_backlog_daily(
    spark: SparkSession,
    source: SourceLocation,
    run_date: date = DEFAULT_RUN_DATE,
    months_lookback: int = 12,
) -> DataFrame:
    """Report submitted, decided, open and overdue claims for each day in the lookback period.

    To avoid exploding claims to one row per open day, each claim emits up to three balance deltas:
    when it is submitted, becomes overdue and is decided. Only the daily totals of those deltas
    are carried forward to later dates.
    """
    lookback_start = months_before(run_date, months_lookback)
    claims = (
        open_sources(spark, source)
        .records("claims", "claim_date", "decision_date", "claim_amount")
        .filter("claim_date <= coalesce(decision_date, claim_date)")
        .withColumn(
            "overdue_on",
            date_add("claim_date", insurance.CLAIM_DECISION_LIMIT_DAYS + 1),
        )
        .withColumn(
            "late", expr("int(decision_date IS NULL OR decision_date > overdue_on)")
        )
    )
    deltas = claims.selectExpr("""stack(3,
            claim_date,    1, 0, claim_amount,  0,
            overdue_on,    0, 0, NULL,          late,
            decision_date, 0, 1, -claim_amount, -late
        ) AS (day, submitted, decided, amount, overdue)""").filter(
        col("day") <= run_date
    )
    opening_balance_date = date_sub(lit(lookback_start), 1)
    daily_deltas = (
        union_by_name(
            [deltas, create_literal_df(spark, [(lookback_start,)], "day date")]
        )
        .groupBy(greatest("day", opening_balance_date).alias("day"))
        .agg(
            *[
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in deltas.columns[1:]
            ]
        )
    )
    report_dates = sequence(greatest("day", lit(lookback_start)), lit(run_date))
    return (
        daily_deltas.withColumn("report_date", explode(report_dates))
        .groupBy("report_date")
        .agg(
            expr("sum(IF(day = report_date, submitted, 0))").alias("submitted"),
            expr("sum(IF(day = report_date, decided, 0))").alias("decided"),
            expr("sum(submitted - decided)").alias("open_claims"),
            money_sum("amount").alias("open_amount"),
            F.sum("overdue").alias("overdue_claims"),
        )
    )


def claim_development_triangle(
    spark: SparkSession,
    source: SourceLocation,
    run_date: date = DEFAULT_RUN_DATE,
    since: date = DEFAULT_REPORTING_START,
) -> DataFrame:
    """Build a reserving triangle of approved amounts by submission quarter and decision lag.

    Lag is measured in quarters. Each origin quarter extends to the run date, including empty cells.
    """

    def quarters_from_origin(date_col: Column | str) -> Column:
        return (months_between(trunc(date_col, "quarter"), "origin_quarter") / 3).cast(
            "int"
        )

    cells = (
        open_sources(spark, source)
        .records("claims", "status", "claim_date", "decision_date", "approved_amount")
        .filter(_is_loss() & (col("claim_date") >= since))
        .filter(col("decision_date").between(col("claim_date"), run_date))
        .withColumn("origin_quarter", trunc("claim_date", "quarter"))
        .groupBy("origin_quarter", quarters_from_origin("decision_date").alias("lag"))
        .agg(count("*").alias("claims"), F.sum("approved_amount").alias("amount"))
    )
    all_lags = explode(sequence(lit(0), quarters_from_origin(lit(run_date))))
    return (
        cells.withColumn("lag_quarters", all_lags)
        .groupBy("origin_quarter", "lag_quarters")
        .agg(
            expr("sum(IF(lag = lag_quarters, claims, 0))").alias("claim_count"),
            money_sum(expr("IF(lag = lag_quarters, amount, 0)")).alias("approved"),
            money_sum(expr("IF(lag <= lag_quarters, amount, 0)")).alias(
                "cumulative_approved"
            ),
        )
    )


def loss_ratio_by_product(
    spark: SparkSession,
    source: SourceLocation,
    run_date: date = DEFAULT_RUN_DATE,
    since: date = DEFAULT_REPORTING_START,
) -> DataFrame:
    """Compute the ratio of approved claim amounts to earned premium by product and calendar year.

    Premiums are annual and are earned at 1/365 per day of coverage.
    """
    sources = open_sources(spark, source)
    policies = sources.records(
        "policies", "product_id", "start_date", "end_date", "premium"
    )
    covered_days = expr(
        "datediff(least(last_day, make_date(year_actual, 12, 31)),"
        " greatest(first_day, make_date(year_actual, 1, 1))) + 1"
    )
    policy_years = (
        policies.filter(
            "start_date IS NOT NULL AND end_date IS NOT NULL AND premium IS NOT NULL"
        )
        .withColumns(
            {
                "first_day": greatest("start_date", lit(since)),
                "last_day": least("end_date", lit(run_date)),
            }
        )
        .filter("first_day <= last_day")
        .withColumn(
            "year_actual", expr("explode(sequence(year(first_day), year(last_day)))")
        )
        .withColumn("premium_days", col("premium") * covered_days)
    )
    policy_losses = (
        sources.records(
            "claims", "policy_id", "status", "claim_date", "approved_amount"
        )
        .filter(_is_loss() & col("claim_date").between(since, run_date))
        .groupBy("policy_id", year("claim_date").alias("year_actual"))
        .agg(count("*").alias("losses"), F.sum("approved_amount").alias("amount"))
    )
    losses = policy_losses.join(policies.select("policy_id", "product_id"), "policy_id")
    earned_premium = (
        money_or_zero(F.sum("premium_days")).cast("double") / insurance.DAYS_PER_YEAR
    )
    return (
        union_by_name([policy_years, losses])
        .groupBy("product_id", "year_actual")
        .agg(
            earned_premium.alias("earned_premium"),
            expr("sum(coalesce(losses, 0))").alias("loss_count"),
            money_or_zero(F.sum("amount")).alias("incurred"),
        )
        .withColumn(
            "loss_ratio",
            when(col("earned_premium") > 0, ratio("incurred", "earned_premium")),
        )
    )
