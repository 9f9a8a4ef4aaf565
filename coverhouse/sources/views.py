"""Views over the source tables, shared by multiple loads and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from coverhouse.functions.numbers import compound_growth
from coverhouse.operators.lookups import lookup
from coverhouse.sources.catalog import Sources


def policies_by_product_type(sources: Sources, *columns: str) -> DataFrame:
    """Return the latest record per policy with its `product_type` (null for unknown products)."""
    policies = sources.records("policies", "product_id", *columns)
    return lookup(policies, sources.records("products", "product_type"), "product_id")


def reported_returns(sources: Sources, *extra_columns: str) -> DataFrame:
    """Return deduplicated period returns with a non-null investment id, date and rate."""
    required_columns = ("investment_id", "return_date", "return_percentage")
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    return sources.records(
        "investment_returns", *required_columns, *extra_columns
    ).filter(not_null)


def investment_growth(sources: Sources) -> DataFrame:
    """Aggregate returns per investment: period count, last date and compound growth factor."""
    return (
        reported_returns(sources)
        .groupBy("investment_id")
        .agg(
            count("*").alias("periods"),
            F.max("return_date").alias("last_return_date"),
            compound_growth("return_percentage").alias("growth"),
        )
    )
