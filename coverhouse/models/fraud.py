"""Rank claims for fraud investigation.

There are no fraud labels, so claims are ranked by anomaly score. Each signal contributes -ln(p),
where p is the fraction of claims of the same type that are at least as extreme (compare Li et al.,
"ECOD", IEEE TKDE 2022). A score of 4.6 therefore corresponds to a tail probability of 1%. Claim
types are normalized for case and whitespace, and estimates for rare types are smoothed towards the
distribution over all types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    ln,
    try_divide,
    unix_date,
)

from coverhouse.functions.text import normalize_text
from coverhouse.operators.lookups import lookup
from coverhouse.operators.ordered import add_row_numbers
from coverhouse.sources.catalog import SourceLocation, Sources, open_sources
from coverhouse.storage.scratch import staged

RECENT_DAYS = 90
# Smoothing pseudo-count added to each claim type, following the distribution over all types.
PRIOR_CLAIM_COUNT = 50


def _log_bucket_sql(expr: str, buckets_per_doubling: int) -> str:
    """Build SQL to bucket a value on a log scale. Negatives map to bucket 0; nulls stay null."""
    return f"ceil({buckets_per_doubling} * log2(1 + IF({expr} < 0, 0, {expr})))"


# Higher signal levels are more suspicious. Each signal has at most a few hundred distinct levels.
SIGNALS = {
    "large_amount": _log_bucket_sql("claim_amount", 8),
    "share_of_cover": _log_bucket_sql(
        "100 * try_divide(claim_amount, sum_assured)", 16
    ),
    "soon_after_start": "-"
    + _log_bucket_sql("datediff(claim_date, start_date) + 1", 4),
    "after_cover": _log_bucket_sql("datediff(claim_date, end_date)", 1),
    "new_customer": "-" + _log_bucket_sql("datediff(claim_date, signup_date) + 1", 4),
    "repeated_claims": _log_bucket_sql("recent_claims / policies_held", 4),
}
SIGNAL_GROUPS = {
    "amount_score": ("large_amount", "share_of_cover"),
    "timing_score": ("soon_after_start", "after_cover"),
    "history_score": ("new_customer", "repeated_claims"),
}
_DETAIL_COLUMNS = (
    "claim_id",
    "policy_id",
    "customer_id",
    "claim_date",
    "claim_type",
    "claim_amount",
)


def _claims_with_cover(sources: Sources) -> DataFrame:
    policies = sources.records(
        "policies", "customer_id", "start_date", "end_date", "sum_assured"
    )
    claims = sources.records(
        "claims", "policy_id", "claim_date", "claim_type", "claim_amount"
    )
    return lookup(claims, policies, "policy_id")


def _compute_signal_levels(claims: DataFrame, sources: Sources) -> DataFrame:
    """Compute each claim's signal levels. Recent claims use daily counts to avoid a pairwise join."""
    customers = (
        sources.records("policies", "customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("policies_held"))
        .join(sources.records("policyholders", "signup_date"), "customer_id", "left")
    )
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("claim_date"))
    other_claim_count = (
        F.sum(count("*")).over(customer_window.rangeBetween(-RECENT_DAYS, 0)) - 1
    )
    rolling_counts = claims.groupBy("customer_id", "claim_date").agg(
        other_claim_count.alias("recent_claims")
    )
    history = rolling_counts.join(customers, "customer_id")
    return lookup(claims, history, ["customer_id", "claim_date"]).select(
        *_DETAIL_COLUMNS,
        coalesce(normalize_text("claim_type"), lit("")).alias("peers"),
        *[F.expr(level_sql).alias(name) for name, level_sql in SIGNALS.items()],
    )


def _compute_rarity_scores(levels: DataFrame) -> DataFrame:
    """Compute the rarity score for each peer group, signal and level."""
    counts = (
        levels.unpivot("peers", list(SIGNALS), "signal", "level")
        .filter("level IS NOT NULL")
        .groupBy("peers", "signal", "level")
        .count()
    )

    def count_tail_and_total(*partition_columns: str) -> tuple[Column, Column]:
        window = Window.partitionBy(*partition_columns)
        return F.sum("count").over(window.orderBy(desc("level"))), F.sum("count").over(
            window
        )

    pooled_counts = counts.groupBy("signal", "level").agg(F.sum("count").alias("count"))
    priors = pooled_counts.withColumn(
        "share", try_divide(*count_tail_and_total("signal"))
    ).drop("count")
    tail_count, total_count = count_tail_and_total("peers", "signal")
    rarity = (total_count + PRIOR_CLAIM_COUNT) / (
        tail_count + PRIOR_CLAIM_COUNT * col("share")
    )
    counts_with_priors = lookup(counts, priors, ["signal", "level"])
    return counts_with_priors.select(
        "peers", "signal", "level", ln(rarity).alias("score")
    )


def _score_claims(levels: DataFrame, rarity_scores: DataFrame) -> DataFrame:
    """Replace each signal level with its rarity score and sum the scores."""
    scored = levels
    for name in SIGNALS:
        signal_scores = rarity_scores.filter(col("signal") == name).selectExpr(
            "peers", f"level {name}", "score"
        )
        scored = lookup(scored, signal_scores, ["peers", name])
        scored = scored.withColumn(name, F.expr("coalesce(score, 0)")).drop("score")
    total_sql = " + ".join(SIGNALS)
    structs_sql = ", ".join(
        f"struct({name} AS score, '{name}' AS name)" for name in SIGNALS
    )
    return scored.selectExpr(
        *_DETAIL_COLUMNS,
        *[
            f"{' + '.join(signals)} AS {group}"
            for group, signals in SIGNAL_GROUPS.items()
        ],
        f"{total_sql} AS fraud_score",
        f"IF({total_sql} > 0, greatest({structs_sql}).name, NULL) AS main_reason",
    )


def claim_fraud_scores(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Rank all claims by descending anomaly score and report each one's top contributing signal."""
    sources = open_sources(spark, source)
    with (
        staged(_claims_with_cover(sources)) as claims,
        staged(_compute_signal_levels(claims, sources)) as levels,
        staged(_compute_rarity_scores(levels)) as rarity_scores,
    ):
        sort_order = [desc("fraud_score"), "claim_id"]
        return add_row_numbers(
            _score_claims(levels, rarity_scores), "fraud_rank", sort_order
        )
