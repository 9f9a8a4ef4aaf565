"""Classify complaints by their description using naive Bayes.

The model is a table of word weights applied with a join, so it scales to any vocabulary size and
number of categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    lit,
    ln,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    to_date,
)

from coverhouse.functions.insurance import is_complaint
from coverhouse.functions.text import blank_to_null
from coverhouse.models.registry import ModelFolder
from coverhouse.operators.lookups import lookup
from coverhouse.sources.catalog import SourceLocation, open_sources
from coverhouse.storage.scratch import materialize, staged

SMOOTHING = 0.5


def _tokenize_text() -> Column:
    """Split `text` into lowercase words, ignoring ticket numbers and other digits."""
    return regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)


def fit_complaint_classifier(complaints: DataFrame) -> DataFrame:
    """Fit naive Bayes weights, returning one row per observed (`label`, `word`) pair.

    `word` is null for texts with no tokens. A label's log-probability is its `prior`, plus `unseen`
    for each in-vocabulary token in the text, plus the `gain` of each token seen with that label.
    """
    word_counts = (
        complaints.select("label", explode_outer(_tokenize_text()).alias("word"))
        .groupBy("label", "word")
        .agg(count("word").alias("times"))
    )
    label_stats = complaints.groupBy("label").agg(
        ln(count("*")).alias("prior"), F.sum(size(_tokenize_text())).alias("length")
    )
    vocab_size = word_counts.agg(count_distinct("word") + 1).scalar()
    return lookup(word_counts, label_stats, "label").select(
        "label",
        "word",
        "prior",
        ln(SMOOTHING / (col("length") + SMOOTHING * vocab_size)).alias("unseen"),
        log1p(col("times") / SMOOTHING).alias("gain"),
    )


def classify_complaints(complaints: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category`, the most likely category among those sharing a word with `text`.

    Falls back to the majority class if none does. Each distinct bag of words is scored once.
    """
    tokenized = complaints.withColumn("words", sort_array(_tokenize_text()))
    tokenized = tokenized.withColumn("bag", md5(array_join("words", " ")))
    distinct_bags = tokenized.select("bag", "words").distinct()
    known_tokens = distinct_bags.select("bag", explode("words").alias("word")).join(
        model, "word", "left_semi"
    )
    token_counts = known_tokens.groupBy("bag").agg(count("*").alias("known"))
    # Use exact decimal sums so that tie-breaking does not depend on row order.
    gains = (
        known_tokens.join(model, "word")
        .groupBy("bag", "label", "prior", "unseen")
        .agg(expr("sum(CAST(gain AS decimal(18, 9))) AS gain"))
    )
    best_labels = (
        lookup(gains, token_counts, "bag")
        .groupBy("bag")
        .agg(
            expr(
                "max_by(label, struct(prior + known * unseen + gain, label)) AS likeliest"
            )
        )
    )
    majority_class = model.agg(expr("max_by(label, struct(prior, label))")).scalar()
    prediction = coalesce("likeliest", majority_class).alias("predicted_category")
    return lookup(tokenized, best_labels, "bag").select(*complaints.columns, prediction)


def complaint_category_model(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    split_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on labelled complaints before `split_date` and classify all other complaints.

    Predictions are null if the training set is empty.
    """
    label = blank_to_null("complaint_category")
    is_history = label.isNotNull() & (to_date("interaction_date") < split_date)
    complaints = (
        open_sources(spark, source)
        .records(
            "service_interactions",
            "interaction_type",
            "interaction_date",
            "complaint_category",
            "description",
        )
        .filter(is_complaint())
        .select(
            "service_id",
            label.alias("label"),
            is_history.eqNullSafe(True).alias("is_history"),
            coalesce("description", lit("")).alias("text"),
        )
    )
    model_folder = ModelFolder.open(spark, folder, "complaint_category")
    with staged(complaints) as complaints:
        training = complaints.filter("is_history")
        holdout = complaints.filter("NOT is_history")
        predictions = classify_complaints(
            holdout, model_folder.save_table(fit_complaint_classifier(training))
        )
        predictions = materialize(
            predictions.select("service_id", "label", "predicted_category")
        )
    metrics = predictions.selectExpr(
        "count(label) AS labelled_rows",
        "avg(int(label = predicted_category)) AS accuracy",
    )
    model_folder.report(**metrics.first().asDict())
    return predictions
