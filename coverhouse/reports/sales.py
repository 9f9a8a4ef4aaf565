"""Sales and marketing reports: attribution, productivity, funnel, reach and budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last,
    least,
    lit,
    struct,
    trunc,
)

from coverhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_or_zero,
    money_sum,
    percent,
    ratio,
    integer_divide,
)
from coverhouse.operators.lookups import lookup
from coverhouse.operators.ordered import RunningAggregate, add_preceding_aggregates
from coverhouse.operators.summaries import union_by_name
from coverhouse.sources.catalog import SourceLocation, Sources, open_sources
from coverhouse.storage.generations import write_generation
from coverhouse.storage.scratch import materialize, new_scratch_dir

PROSPECT_KEY = ("customer_id", "product_id")

# Activity type for each funnel stage, in order. Policy issuance follows as the final stage.
FUNNEL_ACTIVITIES = {
    "contacted": "Initial Contact",
    "presented": "Product Presentation",
    "signed": "Contract Signing",
}

# HyperLogLog sketches with 2^14 registers use at most 16 KiB and have a standard error below 1%.
SKETCH_BITS = 14


def _prospect_days(df: DataFrame, date_col: str) -> DataFrame:
    """Rename `date_col` to `day` and drop rows with a null customer, product or day.

    Grouping by these columns yields one row per prospect per day.
    """
    return df.withColumnRenamed(date_col, "day").filter(
        "customer_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL"
    )


def attribute_policies_to_activities(
    sources: Sources, attribution_col: str
) -> DataFrame:
    """Attribute each policy to the last successful activity for its customer and product.

    The activity must be on or before the policy start date; the highest ID breaks same-day ties.
    Returns the activity's `attribution_col` with the count of `policies` and their `premium`.
    Sales and policies are unioned and aggregated by day, so a policy matches at most one activity.
    """
    conversions = sources.read("sales_activities").filter("resulted_in_sale")
    sale = struct("activity_id", attribution_col).alias("sale")
    sales = _prospect_days(conversions, "activity_date").select(
        *PROSPECT_KEY, "day", sale
    )
    policies = sources.records("policies", *PROSPECT_KEY, "start_date", "premium")
    timeline = (
        union_by_name([sales, _prospect_days(policies, "start_date")])
        .groupBy(*PROSPECT_KEY, "day")
        .agg(
            F.max("sale").alias("sale"),
            count("policy_id").alias("policies"),
            F.sum("premium").alias("premium"),
        )
    )
    last_sale = last("sale", ignorenulls=True).over(
        Window.partitionBy(*PROSPECT_KEY).orderBy("day")
    )
    return (
        timeline.withColumn("sale", last_sale)
        .filter("policies > 0 AND sale IS NOT NULL")
        .select(f"sale.{attribution_col}", "policies", "premium")
    )


def kpi_revenue_per_salesperson(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return the policy count and total premium attributed to each employee."""
    return (
        attribute_policies_to_activities(open_sources(spark, source), "employee_id")
        .groupBy("employee_id")
        .agg(
            F.sum("policies").alias("policies_credited"),
            money_sum("premium").alias("revenue"),
        )
    )


def kpi_program_effectiveness(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compute conversion and ROI metrics per marketing program. Revenue is attributed premium."""
    sources = open_sources(spark, source)
    activity_counts = (
        sources.records("sales_activities", "program_id", "resulted_in_sale")
        .groupBy("program_id")
        .agg(
            count("*").alias("activities"),
            count_if("resulted_in_sale").alias("sales_count"),
        )
    )
    revenue = (
        attribute_policies_to_activities(sources, "program_id")
        .groupBy("program_id")
        .agg(F.sum("premium").alias("revenue"))
    )
    return (
        sources.records("marketing_programs", "budget", "target_amount")
        .join(activity_counts, "program_id", "left")
        .join(revenue, "program_id", "left")
        .fillna(0, ["activities", "sales_count"])
        .withColumn("revenue", money_or_zero("revenue"))
        .select(
            "program_id",
            "activities",
            "sales_count",
            "revenue",
            percent("sales_count", "activities").alias("conversion_rate"),
            ratio("budget", "sales_count").alias("budget_per_sale"),
            ratio("revenue", "target_amount").alias("target_attainment"),
            ratio(expr("revenue - budget"), "budget").alias("roi"),
        )
    )


def kpi_sales_productivity(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compute each employee's sales per hour and dense rank within their current department."""
    sources = open_sources(spark, source)
    sales_per_hour = expr(
        "IF(total_minutes > 0, 60 * sales_count / total_minutes, NULL)"
    )
    metrics = materialize(
        sources.records(
            "sales_activities", "employee_id", "resulted_in_sale", "duration_minutes"
        )
        .groupBy("employee_id")
        .agg(
            count("*").alias("activities"),
            count_if("resulted_in_sale").alias("sales_count"),
            F.sum("duration_minutes").alias("total_minutes"),
        )
        .join(sources.records("employees", "department"), "employee_id")
        .withColumns({"sales_per_hour": sales_per_hour, "team": struct("department")})
    )
    rates = (
        metrics.select("team", "sales_per_hour")
        .filter("sales_per_hour IS NOT NULL")
        .distinct()
    )
    order_by = [desc("sales_per_hour")]
    ranks = add_preceding_aggregates(
        rates, "team", order_by, {"higher": RunningAggregate.count()}
    )
    return lookup(metrics, ranks, ["team", "sales_per_hour"]).selectExpr(
        "employee_id",
        "department",
        "activities",
        "sales_count",
        "total_minutes",
        "sales_per_hour",
        "int(higher + 1) AS department_rank",
    )


def sales_funnel(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count prospects reaching each funnel stage by product, with mean days from contact to issue.

    A prospect reaches a stage at its first matching event on or after the previous stage's date.
    """
    sources = open_sources(spark, source)
    stages = {**FUNNEL_ACTIVITIES, "issued": "Policy"}
    activities = sources.read("sales_activities").filter(
        (col("status") == "Completed")
        & col("activity_type").isin(*FUNNEL_ACTIVITIES.values())
    )
    policies = sources.records("policies", *PROSPECT_KEY, "start_date")
    events = union_by_name(
        [
            _prospect_days(activities, "activity_date").withColumn(
                "kind", col("activity_type")
            ),
            _prospect_days(policies, "start_date").withColumn(
                "kind", lit(stages["issued"])
            ),
        ]
    )
    timeline = events.groupBy(*PROSPECT_KEY, "day").agg(
        *[bool_or(col("kind") == kind).alias(stage) for stage, kind in stages.items()]
    )
    previous_stage = "day"
    for stage in stages:
        stage_date = expr(f"IF({stage} AND day >= {previous_stage}, day, NULL)")
        timeline = timeline.withColumn(
            stage, F.min(stage_date).over(Window.partitionBy(*PROSPECT_KEY))
        )
        previous_stage = stage
    return (
        timeline.filter("day = contacted")
        .groupBy("product_id")
        .agg(
            *[count(stage).alias(stage) for stage in stages],
            avg(datediff("issued", "contacted")).alias("avg_days_to_issue"),
        )
    )


def build_reach_sketches(activities: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of customers with a completed activity, by month and channel."""
    return (
        activities.filter("status = 'Completed' AND customer_id IS NOT NULL")
        .filter("activity_date IS NOT NULL")
        .groupBy(
            trunc("activity_date", "month").alias("month_start"), "activity_channel"
        )
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def approx_customer_reach(
    spark: SparkSession, source: SourceLocation, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers reached by month and channel, with subtotals and a grand total.

    Sketches are written under `output_dir` and merged for totals without rescanning the activities.
    """
    activities = open_sources(spark, source).read("sales_activities")
    output_dir = output_dir or new_scratch_dir(spark, "job")
    grain = expr(
        "elt(int(grouping_id()) + 1, 'month_channel', 'month', 'channel', 'total')"
    )
    return (
        write_generation(
            build_reach_sketches(activities), f"{output_dir}/customer_reach_sketches"
        )
        .cube("month_start", "activity_channel")
        .agg(
            grain.alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .select("grain", "month_start", "activity_channel", "customers")
    )


def program_budget_by_month(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Prorate each program's budget across months by active days. The end date is exclusive."""
    programs = open_sources(spark, source).records(
        "marketing_programs", "start_date", "end_date", "budget"
    )
    months_expr = (
        "sequence(trunc(start_date, 'month'), date_sub(end_date, 1), INTERVAL 1 MONTH)"
    )
    active_days = datediff(
        least("end_date", add_months("month_start", 1)),
        greatest("start_date", "month_start"),
    )

    def prorate_budget(days: Column) -> Column:
        duration = datediff("end_date", "start_date")
        return integer_divide(col("budget") * days, duration).cast(MONEY_TOTAL_TYPE)

    return (
        programs.filter("start_date < end_date")
        .withColumn("month_start", explode(expr(months_expr)))
        .select(
            "program_id",
            "month_start",
            active_days.alias("running_days"),
            prorate_budget(lit(30)).alias("monthly_base"),
            prorate_budget(active_days).alias("month_budget"),
        )
    )
