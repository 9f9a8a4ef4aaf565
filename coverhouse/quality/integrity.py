"""Referential integrity and SCD history checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnotnull

from coverhouse.operators.ordered import add_next_value
from coverhouse.operators.summaries import union_by_name
from coverhouse.session import create_literal_df
from coverhouse.sources.catalog import SourceLocation, open_sources


class ForeignKey(NamedTuple):
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


_PARENT_BY_ID = {
    "customer_id": "policyholders",
    "product_id": "products",
    "employee_id": "employees",
    "program_id": "marketing_programs",
    "policy_id": "policies",
    "investment_id": "investments",
}
_REFERENCES = {
    "policies": ("customer_id", "product_id"),
    "claims": ("policy_id",),
    "sales_activities": ("employee_id", "customer_id", "product_id", "program_id"),
    "investments": ("policy_id",),
    "investment_returns": ("investment_id",),
    "service_interactions": ("customer_id", "employee_id", "policy_id"),
}
SOURCE_RELATIONS = tuple(
    ForeignKey(child, column, _PARENT_BY_ID[column], column)
    for child, columns in _REFERENCES.items()
    for column in columns
)


def count_orphans(
    foreign_keys: Sequence[ForeignKey],
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the non-null and orphaned references for each foreign key.

    Foreign keys with the same data type share one scan per table and one join. References are
    aggregated by value before the join, so each distinct value is looked up only once.
    """
    by_type: dict[str, dict[int, ForeignKey]] = {}
    for fk_id, fk in enumerate(foreign_keys):
        dtype = dict(parents[fk.parent_table].dtypes)[fk.parent_column]
        by_type.setdefault(dtype, {})[fk_id] = fk
    totals_df = (
        union_by_name(
            _lookup_foreign_key_values(group, children, parents)
            for group in by_type.values()
        )
        .groupBy("relation")
        .agg(
            F.sum("uses").alias("checked"),
            expr("sum(uses) FILTER (WHERE found IS NULL)").alias("orphans"),
            expr("count_if(found IS NULL)").alias("orphan_ids"),
        )
    )
    foreign_keys_df = create_literal_df(
        totals_df.sparkSession,
        [(fk_id, *fk[:3]) for fk_id, fk in enumerate(foreign_keys)],
        "relation int, child_table string, child_column string, parent_table string",
    )
    return (
        foreign_keys_df.join(totals_df, "relation", "left").drop("relation").fillna(0)
    )


def _lookup_foreign_key_values(
    foreign_keys: Mapping[int, ForeignKey],
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each foreign key's distinct values with a count (`uses`) and match flag (`found`)."""
    target_ids: dict[tuple[str, str], int] = {}
    stack_args: dict[str, list[str]] = {}
    for fk_id, (child, column, *parent) in foreign_keys.items():
        target_id = target_ids.setdefault(tuple(parent), len(target_ids))
        stack_args.setdefault(child, []).append(f"{fk_id}, {target_id}, {column}")
    references_df = union_by_name(
        children[child].selectExpr(
            f"stack({len(args)}, {', '.join(args)}) (relation, target, value)"
        )
        for child, args in stack_args.items()
    )
    parent_keys_df = union_by_name(
        parents[table].selectExpr(
            f"{target_id} AS target", f"{column} AS value", "true AS found"
        )
        for (table, column), target_id in target_ids.items()
    )
    return (
        references_df.filter("value IS NOT NULL")
        .groupBy("relation", "target", "value")
        .agg(count("*").alias("uses"))
        .join(parent_keys_df.distinct(), ["target", "value"], "left")
    )


def check_foreign_keys(
    spark: SparkSession,
    source: SourceLocation,
    foreign_keys: Sequence[ForeignKey] = SOURCE_RELATIONS,
) -> DataFrame:
    """Count source records whose latest version references an id missing from all extracts."""
    sources = open_sources(spark, source)
    columns: dict[str, dict[str, None]] = {}
    for fk in foreign_keys:
        columns.setdefault(fk.child_table, {})[fk.child_column] = None
    children = {
        table: sources.records(table, *names) for table, names in columns.items()
    }
    parents = {
        table: sources.read(table) for table in {fk.parent_table for fk in foreign_keys}
    }
    return count_orphans(foreign_keys, children, parents)


def find_scd_violations(
    versions_df: DataFrame, business_key: str, surrogate_key: str
) -> DataFrame:
    """Count SCD violations per business key, comparing each version with the next."""
    order_by = ["valid_from", surrogate_key]
    history_df = versions_df.select(
        business_key, *order_by, "valid_to", "is_current"
    ).filter(isnotnull(business_key))
    checks = {
        "gap_count": "valid_to < next_from",
        "overlap_count": "next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)",
        "inverted_count": "valid_to < valid_from",
        "flag_errors": "is_current != (valid_to IS NULL)",
    }
    return (
        add_next_value(history_df, business_key, order_by, "next_from")
        .groupBy(business_key)
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current_rows"),
            *[
                expr(f"count_if({condition})").alias(name)
                for name, condition in checks.items()
            ],
        )
        .withColumn("is_clean", expr(f"current_rows <= 1 AND {' + '.join(checks)} = 0"))
    )


def check_scd_history(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Check the legacy customer history for gaps, overlaps and incorrect flags before use."""
    history_df = open_sources(spark, source).read("legacy_customer_dim")
    return find_scd_violations(history_df, "customer_id", "customer_key")
