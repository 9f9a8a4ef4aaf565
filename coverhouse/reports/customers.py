"""Customer reports: change detection, customer 360 profiles and duplicate detection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    posexplode,
)

from coverhouse.functions.numbers import money_or_zero, percent
from coverhouse.functions.text import normalize_text
from coverhouse.operators.components import connected_components, build_match_edges
from coverhouse.operators.history import compare_extracts
from coverhouse.operators.lookups import lookup
from coverhouse.operators.records import collect_extract_dates
from coverhouse.plans.dimensions import CUSTOMER
from coverhouse.sources.catalog import SourceLocation, Sources, open_sources


def detect_customer_changes(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Diff the two latest extracts for new, missing or changed customers and changed columns."""
    df = open_sources(spark, source).read("policyholders")
    dates = collect_extract_dates(df)
    date_col = col("extract_date")
    previous = df.filter(date_col.isin(dates[-2:-1]))
    latest = df.filter(date_col.isin(dates[-1:]))
    return compare_extracts(previous, latest, CUSTOMER.tracking)


def kpi_referral_conversion(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Compute the percentage of customers holding a policy, with and without a referral code."""
    sources = open_sources(spark, source)
    holders = sources.records("policies", "customer_id").selectExpr(
        "customer_id", "true AS holds"
    )
    return (
        sources.records("policyholders", "referral_code")
        .join(holders.distinct(), "customer_id", "left")
        .groupBy(isnotnull("referral_code").alias("referred"))
        .agg(count("*").alias("customers"), count("holds").alias("with_policy"))
        .withColumn("conversion_rate", percent("with_policy", "customers"))
    )


def _join_totals(
    df: DataFrame, key: str, *agg_specs: tuple[DataFrame, Iterable[str]]
) -> DataFrame:
    """Left join each table to `df`, pre-aggregating by `key` to avoid join fan-out."""
    for detail_df, agg_exprs in agg_specs:
        df = df.join(detail_df.groupBy(key).agg(*map(expr, agg_exprs)), key, "left")
    return df


def summarize_customer_activity(sources: Sources) -> DataFrame:
    """Aggregate policies, their claims and investments, and service interactions per customer."""
    claims = sources.records("claims", "policy_id", "approved_amount")
    policies = _join_totals(
        sources.records("policies", "customer_id", "premium"),
        "policy_id",
        (claims, ["count(*) AS claims", "sum(approved_amount) AS approved"]),
        (sources.read("investments"), ["sum(amount) AS invested"]),
    )
    policy_aggs = [
        "count(*) AS policy_count",
        "sum(premium) AS total_premium",
        "sum(claims) AS claim_count",
        "sum(approved) AS total_approved",
        "sum(invested) AS total_invested",
    ]
    interactions = sources.records(
        "service_interactions", "customer_id", "satisfaction_rating", "interaction_date"
    )
    interaction_aggs = [
        "count(*) AS interactions",
        "avg(satisfaction_rating) AS avg_satisfaction",
        "max(interaction_date) AS last_interaction",
    ]
    customers = _join_totals(
        sources.records("policyholders"),
        "customer_id",
        (policies, policy_aggs),
        (interactions, interaction_aggs),
    )
    count_cols = ["policy_count", "claim_count", "interactions"]
    amount_cols = ["total_premium", "total_approved", "total_invested"]
    return customers.fillna(0, count_cols).withColumns(
        {name: money_or_zero(name) for name in amount_cols}
    )


def customer_profile(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return one row per customer with policy, claim, investment, sales and service metrics."""
    sources = open_sources(spark, source)
    sales_spec = (
        sources.records("sales_activities", "customer_id"),
        ["count(*) AS activities"],
    )
    return _join_totals(
        summarize_customer_activity(sources), "customer_id", sales_spec
    ).selectExpr(
        "customer_id",
        "policy_count",
        "total_premium",
        "claim_count",
        "total_approved",
        "total_invested",
        "coalesce(activities, 0) AS activities",
        "interactions",
        "avg_satisfaction",
        "last_interaction",
    )


def duplicate_customer_clusters(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Cluster duplicate customer records, using the smallest customer ID as the cluster ID.

    Records match on birth date plus either name or address, and matches are transitive.
    Each record produces at most two edges, which avoids generating all pairs within a match key.
    """
    customers = open_sources(spark, source).records(
        "policyholders", "birth_date", "customer_name", "address"
    )
    match_keys = (
        customers.filter("birth_date IS NOT NULL")
        .select(
            "customer_id",
            "birth_date",
            posexplode(
                array(normalize_text("customer_name"), normalize_text("address"))
            ),
        )
        .toDF("customer_id", "birth_date", "kind", "text")
        .filter("text IS NOT NULL")
    )
    edges = build_match_edges(match_keys, "customer_id", ["birth_date", "kind", "text"])
    components = connected_components(edges).toDF("customer_id", "cluster_id")
    sizes = components.groupBy("cluster_id").agg(
        expr("count(*) + 1").alias("cluster_size")
    )
    clustered_customers = (
        customers.select("customer_id")
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    return lookup(clustered_customers, sizes, "cluster_id").selectExpr(
        "customer_id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )
