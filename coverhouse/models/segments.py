"""Customer segmentation using k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from coverhouse.models.registry import ModelFolder
from coverhouse.reports.customers import summarize_customer_activity
from coverhouse.sources.catalog import SourceLocation, open_sources
from coverhouse.storage.scratch import materialize

MEASURES = ("policy_count", "total_premium", "claim_count", "interactions")

# Log-transform the features so a few very large accounts don't each form their own cluster.
_FEATURE_ARRAY_SQL = (
    f"array({', '.join(f'log1p(greatest({name}, 0))' for name in MEASURES)})"
)


def _add_feature_vector(customers: DataFrame) -> DataFrame:
    return customers.withColumn("point", array_to_vector(expr(_FEATURE_ARRAY_SQL)))


def assign_segments(customers: DataFrame, model_folder: ModelFolder) -> DataFrame:
    """Add each customer's `segment` by applying the saved scaler and k-means model to `MEASURES`."""
    return (
        model_folder.load()
        .transform(_add_feature_vector(customers))
        .select(*customers.columns, "segment")
    )


def customer_segments(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers by policies, premium, claims and service interactions, weighted equally."""
    profiles = summarize_customer_activity(open_sources(spark, source))
    customers = materialize(profiles.select("customer_id", *MEASURES))
    has_variance = customers.selectExpr(
        f"min({_FEATURE_ARRAY_SQL}) != max({_FEATURE_ARRAY_SQL})"
    ).first()[0]
    if not has_variance:
        return customers.withColumn("segment", lit(0))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=segments, predictionCol="segment", seed=1, maxIter=100, tol=0.005),
    ]
    model_folder = ModelFolder.open(spark, folder, "customer_segments")
    model_folder.save(Pipeline(stages=stages).fit(_add_feature_vector(customers)))
    return assign_segments(customers, model_folder)
