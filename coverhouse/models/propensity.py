"""Propensity models for sales conversion, claim rejection and policy lapse.

All three are logistic regressions on categorical features. Numeric features are bucketed to capture
non-linear effects and tolerate data entry errors. Categories are hashed to handle unseen values,
with a separate hash space for employee IDs. The solver holds all coefficients on one machine, so
when employee cardinality is too high, their effects are fitted and stored as a table instead. Each
model trains on the records before `split_date` and scores the later ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, when, zeroifnull

from coverhouse.functions import insurance
from coverhouse.models.registry import ModelFolder
from coverhouse.operators.lookups import lookup
from coverhouse.operators.summaries import union_by_name
from coverhouse.session import create_literal_df
from coverhouse.sources.catalog import SourceLocation, open_sources
from coverhouse.storage.scratch import materialize, staged

HASHED_FEATURES = 2**15
# Features whose cardinality grows with the data, and the hash slots allocated per distinct value.
ID_FEATURES = ("employee",)
SLOTS_PER_ID = 32
MAX_HASHED_IDS = 4096
# Ridge penalty for ID effects stored as tables: a prior standard deviation of about 0.3 in log-odds.
ID_PENALTY = 10.0

# Each model's features, as SQL expressions. None of them leaks the label.
SALE_FEATURES = {
    "kind": "activity_type",
    "channel": "activity_channel",
    "duration": "floor(2 * log2(duration_minutes))",
    "product": "product_id",
    "in_program": "program_id IS NOT NULL",
    "program": "program_id",
    "employee": "employee_id",
}
REJECTION_FEATURES = {
    "kind": "claim_type",
    "amount": "floor(ln(claim_amount))",
    "share_of_cover": "width_bucket(try_divide(claim_amount, sum_assured), 0, 1, 8)",
    "quarters_in_force": "width_bucket(datediff(claim_date, start_date), 0, 360, 4)",
    "after_cover": "claim_date > end_date",
}
LAPSE_FEATURES = {
    "frequency": "payment_frequency",
    "method": "payment_method",
    "premium_band": "floor(ln(premium))",
    "term": "width_bucket(datediff(end_date, start_date) / 365, 0, 24, 6)",
    "age_at_start": "width_bucket(datediff(start_date, birth_date) / 365, 20, 70, 5)",
    "referred": "referral_code IS NOT NULL",
}


def _label_from_status(
    true_statuses: tuple[str, ...], false_statuses: tuple[str, ...]
) -> Column:
    status = col("status")
    return when(
        status.isin(*true_statuses, *false_statuses), status.isin(*true_statuses)
    )


def _build_hashing_stages(
    features: Iterable[str], id_cardinalities: Mapping[str, int]
) -> list[Transformer]:
    hash_sizes = {
        tuple(name for name in features if name not in ID_FEATURES): HASHED_FEATURES
    }
    hash_sizes |= {
        (name,): SLOTS_PER_ID * count for name, count in id_cardinalities.items()
    }
    hashers = [
        FeatureHasher(
            inputCols=[*names], outputCol=f"{names[0]}_slots", numFeatures=size
        )
        for names, size in hash_sizes.items()
    ]
    output_columns = [hasher.getOutputCol() for hasher in hashers]
    return [*hashers, VectorAssembler(inputCols=output_columns, outputCol="features")]


def _score(
    examples: DataFrame, model: Transformer, effects: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the predicted probability as `score`, adjusted for ID effects (zero for unseen IDs)."""
    scored = model.transform(examples)
    log_odds = vector_to_array(col("rawPrediction"))[1]
    for name, table in effects.items():
        scored = lookup(scored.withColumn("log_odds", log_odds), table, name)
        log_odds = col("log_odds") + zeroifnull(f"{name}_effect")
    return scored.withColumn("score", 1 / (1 + exp(-log_odds)))


def _estimate_id_effects(scored: DataFrame, name: str) -> DataFrame:
    """Estimate each ID's log-odds effect with one penalized Newton step from the baseline scores."""
    gradient = F.expr("sum(count * (target - score))")
    hessian = F.expr("sum(count * score * (1 - score))") + ID_PENALTY
    return scored.groupBy(name).agg((gradient / hessian).alias(f"{name}_effect"))


def _fit(
    training: DataFrame, features: Iterable[str], model_folder: ModelFolder
) -> list[str]:
    """Fit and save a model, returning the names of features whose effects are saved as tables."""
    regression = LogisticRegression(
        labelCol="target",
        weightCol="count",
        regParam=0.001,
        standardization=False,
        maxIter=15,
    )
    id_features = [name for name in features if name in ID_FEATURES]
    cardinalities = {
        name: training.select(name).distinct().count() for name in id_features
    }
    hashed_cardinalities = {
        name: count for name, count in cardinalities.items() if count <= MAX_HASHED_IDS
    }
    high_cardinality_features = [
        name for name in id_features if name not in hashed_cardinalities
    ]

    def fit_effects(model: Transformer) -> dict[str, DataFrame]:
        effects = {}
        for name in high_cardinality_features:
            effects[name] = _estimate_id_effects(_score(training, model, effects), name)
        return effects

    pipeline = Pipeline(
        stages=[*_build_hashing_stages(features, hashed_cardinalities), regression]
    )
    model_folder.save(
        pipeline.fit(training), fit_effects if high_cardinality_features else None
    )
    return high_cardinality_features


def fit_and_score(
    records: DataFrame,
    id_column: str,
    features: Mapping[str, str],
    is_history: Column,
    model_folder: ModelFolder,
) -> DataFrame:
    """Fit on labelled historical records, save the model, and score the later records."""
    examples = records.select(
        id_column,
        "label",
        is_history.alias("is_history"),
        *[F.expr(f"string({expr})").alias(name) for name, expr in features.items()],
    )
    with staged(examples) as examples:
        # One example per class with null features acts as a weak prior and handles empty history.
        prior = create_literal_df(
            records.sparkSession, [(True,), (False,)], "label boolean"
        )
        history = union_by_name(
            [examples.filter("is_history AND label IS NOT NULL"), prior]
        )
        # Aggregate duplicates into weighted rows so each solver iteration reads far fewer rows.
        training = history.groupBy(*features, F.expr("double(label) AS target")).count()
        effects = {
            name: model_folder.load_part(name)
            for name in _fit(training, features, model_folder)
        }
        scored = _score(examples.filter("NOT is_history"), model_folder.load(), effects)
        scores = materialize(scored.select(id_column, "label", "score"))
    _report_quality(scores, model_folder)
    return scores


def _report_quality(scores: DataFrame, model_folder: ModelFolder) -> None:
    labelled = scores.filter("label IS NOT NULL").selectExpr(
        "double(label) AS label", "score"
    )
    metrics = labelled.selectExpr(
        "count(*) AS labelled_rows",
        "avg(label) AS observed_rate",
        "avg(score) AS predicted_rate",
        "avg(power(score - label, 2)) AS brier_score",
    ).first()
    has_both_classes = metrics.observed_rate not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count"
    )
    # Bucket scores to four decimal places so the evaluator sorts at most 20,002 rows.
    bucketed = labelled.groupBy("label", F.expr("rint(score * 10000) AS score")).count()
    roc_auc = evaluator.evaluate(bucketed) if has_both_classes else None
    model_folder.report(**metrics.asDict(), area_under_roc=roc_auc)


def sale_propensity_model(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    split_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict the probability that a completed or scheduled activity results in a sale."""
    activities = (
        open_sources(spark, source)
        .records(
            "sales_activities",
            "status",
            "resulted_in_sale",
            "activity_date",
            "activity_type",
            "activity_channel",
            "duration_minutes",
            "product_id",
            "program_id",
            "employee_id",
        )
        .filter("status IN ('Completed', 'Scheduled')")
        .withColumn("label", F.expr("IF(status = 'Completed', resulted_in_sale, NULL)"))
    )
    model_folder = ModelFolder.open(spark, folder, "sale_propensity")
    is_history = col("activity_date") < split_date
    return fit_and_score(
        activities, "activity_id", SALE_FEATURES, is_history, model_folder
    )


def claim_rejection_model(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    split_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict the probability that a claim is rejected, using features available at submission."""
    sources = open_sources(spark, source)
    claims = sources.records(
        "claims", "policy_id", "status", "claim_date", "claim_type", "claim_amount"
    ).withColumn(
        "label", _label_from_status(("Rejected",), insurance.ACCEPTED_CLAIM_STATUSES)
    )
    policies = sources.records("policies", "start_date", "end_date", "sum_assured")
    records = lookup(claims, policies, "policy_id")
    model_folder = ModelFolder.open(spark, folder, "claim_rejection")
    is_history = col("claim_date") < split_date
    return fit_and_score(
        records, "claim_id", REJECTION_FEATURES, is_history, model_folder
    )


def policy_lapse_model(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    split_date: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict the probability of lapse or termination from policy and policyholder features."""
    sources = open_sources(spark, source)
    label = _label_from_status(
        insurance.DISCONTINUED_POLICY_STATUSES, insurance.IN_FORCE_POLICY_STATUSES
    )
    policies = sources.records(
        "policies",
        "customer_id",
        "status",
        "start_date",
        "end_date",
        "premium",
        "payment_frequency",
        "payment_method",
    ).withColumn("label", label)
    policyholders = sources.records("policyholders", "birth_date", "referral_code")
    records = lookup(policies, policyholders, "customer_id")
    model_folder = ModelFolder.open(spark, folder, "policy_lapse")
    is_history = col("start_date") < split_date
    return fit_and_score(records, "policy_id", LAPSE_FEATURES, is_history, model_folder)
