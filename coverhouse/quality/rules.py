"""Business rule checks for claims, sales, service and investments.

Each rule is a predicate that is true for invalid records. As in a SQL CHECK constraint, a null
result is not a violation. Each check returns one row per record and violated rule, and writes the
violations and per-rule counts under `output_dir`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from coverhouse.functions import insurance
from coverhouse.functions.dates import exact_hours
from coverhouse.operators.lookups import lookup
from coverhouse.session import create_literal_df
from coverhouse.settings import DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation, Sources, open_sources
from coverhouse.sources.views import policies_by_product_type
from coverhouse.storage.generations import write_generation
from coverhouse.storage.scratch import new_scratch_dir


def find_violations(
    df: DataFrame, rules: Mapping[str, Column], key: str, detail_cols: Sequence[str]
) -> DataFrame:
    violated_rules = array_compact(
        array(*[when(rule, name) for name, rule in rules.items()])
    )
    return df.select(key, explode(violated_rules).alias("rule_name"), *detail_cols)


def count_by_rule(violations_df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    rules_df = create_literal_df(
        violations_df.sparkSession, [(name,) for name in rules], "rule_name string"
    )
    counts_df = violations_df.groupBy("rule_name").agg(count("*").alias("violations"))
    return rules_df.join(counts_df, "rule_name", "left").fillna(0)


def _report_violations(
    df: DataFrame,
    rules: Mapping[str, Column],
    output_dir: str | None,
    name: str,
    *columns: str,
) -> DataFrame:
    output_dir = (
        f"{output_dir or new_scratch_dir(df.sparkSession, 'job')}/quality/{name}"
    )
    violations_df = find_violations(df, rules, columns[0], columns[1:])
    stored_df = write_generation(violations_df, f"{output_dir}/violations")
    write_generation(count_by_rule(stored_df, rules), f"{output_dir}/counts")
    return stored_df


def eligible_staff(sources: Sources, department: str) -> DataFrame:
    """Return the department's current employees, or all employees if it has none."""
    staff_df = sources.records("employees", "department")
    is_member = col("department") == department
    is_unstaffed = staff_df.agg(count_if(is_member) == 0).scalar()
    return staff_df.filter(is_member | is_unstaffed).selectExpr(
        "employee_id", "true AS is_eligible"
    )


def _is_ineligible_employee() -> Column:
    return expr("employee_id IS NOT NULL AND is_eligible IS NULL")


def check_claim_rules(
    spark: SparkSession, source: SourceLocation, output_dir: str | None = None
) -> DataFrame:
    """Report claims with an invalid amount, outcome or time to decision."""
    sources = open_sources(spark, source)
    claims_df = sources.records(
        "claims",
        "policy_id",
        "status",
        "claim_date",
        "decision_date",
        "claim_amount",
        "approved_amount",
        "rejection_reason",
    )
    is_accepted = col("status").isin(*insurance.ACCEPTED_CLAIM_STATUSES)
    is_on_time = insurance.processing_days().between(
        1, insurance.CLAIM_DECISION_LIMIT_DAYS
    )
    rules = {
        "over_sum_assured": expr("claim_amount > sum_assured"),
        "amount_without_approval": isnotnull("approved_amount") & ~is_accepted,
        "reason_without_rejection": expr(
            "rejection_reason IS NOT NULL AND status != 'Rejected'"
        ),
        "decision_time": ~is_on_time,
    }
    df = lookup(claims_df, sources.records("policies", "sum_assured"), "policy_id")
    return _report_violations(
        df, rules, output_dir, "claim_rules", "claim_id", "policy_id", "status"
    )


def check_sales_rules(
    spark: SparkSession,
    source: SourceLocation,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report sales activities with an invalid status, follow-up date or employee."""
    sources = open_sources(spark, source)
    activities_df = sources.records(
        "sales_activities",
        "employee_id",
        "status",
        "activity_date",
        "follow_up_date",
        "resulted_in_sale",
    )
    is_planned = col("status").isin(*insurance.PLANNED_ACTIVITY_STATUSES)
    days_to_follow_up = datediff("follow_up_date", "activity_date")
    rules = {
        "sale_not_completed": expr("resulted_in_sale AND status != 'Completed'"),
        "future_not_planned": (col("activity_date") > run_date) & ~is_planned,
        "follow_up_time": ~days_to_follow_up.between(0, insurance.FOLLOW_UP_LIMIT_DAYS),
        "ineligible_staff": _is_ineligible_employee(),
    }
    df = lookup(activities_df, eligible_staff(sources, "Sales"), "employee_id")
    return _report_violations(
        df, rules, output_dir, "sales_rules", "activity_id", "employee_id", "status"
    )


def check_service_rules(
    spark: SparkSession, source: SourceLocation, output_dir: str | None = None
) -> DataFrame:
    """Report service interactions with an invalid category, closure, rating or employee."""
    sources = open_sources(spark, source)
    interactions_df = sources.records(
        "service_interactions",
        "employee_id",
        "status",
        "interaction_type",
        "complaint_category",
        "interaction_date",
        "resolution_time",
        "satisfaction_rating",
    )
    has_category = col("complaint_category") != ""
    has_outcome = isnotnull("resolution_time") | isnotnull("satisfaction_rating")
    hours = exact_hours("interaction_date", "resolution_time")
    rules = {
        "category_without_complaint": has_category & ~insurance.is_complaint(),
        "outcome_without_closure": has_outcome & expr("status != 'Closed'"),
        "rating_range": ~col("satisfaction_rating").between(1, 5),
        "resolution_hours": ~hours.between(1, insurance.RESOLUTION_LIMIT_HOURS),
        "ineligible_staff": _is_ineligible_employee(),
    }
    df = lookup(
        interactions_df, eligible_staff(sources, "Customer Service"), "employee_id"
    )
    return _report_violations(
        df, rules, output_dir, "service_rules", "service_id", "employee_id", "status"
    )


def check_investment_rules(
    spark: SparkSession,
    source: SourceLocation,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report investments with an invalid date, premium share (outside 50 to 90%) or risk level."""
    sources = open_sources(spark, source)
    rules = {
        "before_policy_start": expr("investment_date < start_date"),
        "future_date": col("investment_date") > run_date,
        "premium_share": expr(
            "amount < floor(0.5 * premium) OR amount > 0.9 * premium"
        ),
        "risk_level": col("risk_level") != insurance.fund_risk_level("investment_type"),
    }
    policies_df = sources.records("policies", "start_date", "premium")
    df = lookup(sources.read("investments"), policies_df, "policy_id")
    return _report_violations(
        df, rules, output_dir, "investment_rules", "investment_id", "policy_id"
    )


def check_claim_type_fit(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """For each claim on a known policy, report whether the product covers the claim type.

    An unknown product type falls back to the default and is flagged in `used_default`.
    """
    sources = open_sources(spark, source)
    claims_df = sources.records("claims", "policy_id", "claim_type")
    product_type = coalesce("product_type", lit(insurance.DEFAULT_PRODUCT_TYPE))
    return lookup(
        claims_df, policies_by_product_type(sources), "policy_id", "inner"
    ).select(
        "claim_id",
        "claim_type",
        product_type.alias("product_type"),
        isnull("product_type").alias("used_default"),
        insurance.is_claim_type_covered("claim_type", product_type).alias("fits"),
    )
