"""Checks on the stored warehouse. Parquet enforces no constraints, so they are verified here."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coverhouse.operators.summaries import union_by_name
from coverhouse.plans.calendar import CALENDAR
from coverhouse.plans.dimensions import DIMENSIONS
from coverhouse.plans.facts import FACTS, rejected_rows
from coverhouse.plans.refresh import star_schema_tables
from coverhouse.quality.completeness import profile_nulls
from coverhouse.quality.integrity import ForeignKey, count_orphans
from coverhouse.storage.table import Warehouse

FOREIGN_KEYS = (
    *(
        ForeignKey(dim.name, ref.key, ref.name, ref.key)
        for dim in DIMENSIONS
        for ref in dim.parents
    ),
    *(
        ForeignKey(fact.name, dim.key, dim.name, dim.key)
        for fact in FACTS
        for dim in fact.dimensions
    ),
    *(
        ForeignKey(fact.name, column, CALENDAR.name, "time_key")
        for fact in FACTS
        for column in fact.columns
        if column.startswith("time_key")
    ),
)

UNIQUE_KEYS = {CALENDAR.name: "time_key"} | {
    table.name: table.key for table in (*DIMENSIONS, *FACTS)
}

NOT_NULL_COLUMNS: Mapping[str, Sequence[str]] = {
    CALENDAR.name: ("time_key", "date_actual"),
    **{dim.name: (dim.key, dim.business_key, "valid_from") for dim in DIMENSIONS},
    **{fact.name: (fact.key, fact.grain, *fact.required.values()) for fact in FACTS},
}


def constraint_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per star schema constraint with counts of checked rows and violations."""
    tables = star_schema_tables(warehouse)
    foreign_key_df = count_orphans(FOREIGN_KEYS, tables, tables).selectExpr(
        "child_table AS table_name",
        "'foreign_key' AS constraint_type",
        "child_column AS column_name",
        "checked",
        "orphans AS violations",
    )
    profiles = (
        profile_nulls(tables[name].select(*NOT_NULL_COLUMNS[name]), name)
        for name in tables
    )
    not_null_df = union_by_name(profiles).selectExpr(
        "table_name",
        "'not_null' AS constraint_type",
        "column_name",
        "row_count AS checked",
        "null_count AS violations",
    )
    uniqueness_dfs = [
        _count_duplicate_rows(tables[name], name, "unique", key)
        for name, key in UNIQUE_KEYS.items()
    ]
    for dim in DIMENSIONS:
        current_df = tables[dim.name].filter("is_current")
        uniqueness_dfs.append(
            _count_duplicate_rows(current_df, dim.name, "one_current", dim.business_key)
        )
    return union_by_name([foreign_key_df, not_null_df, *uniqueness_dfs])


def _count_duplicate_rows(
    df: DataFrame, table: str, constraint: str, column: str
) -> DataFrame:
    counts_df = df.groupBy(column).count()
    return counts_df.selectExpr(
        f"'{table}' AS table_name",
        f"'{constraint}' AS constraint_type",
        f"'{column}' AS column_name",
        "coalesce(sum(count), 0) AS checked",
        "coalesce(sum(count - 1), 0) AS violations",
    )


def quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the rejected records from all facts, each with its first failed lookup."""
    return union_by_name(
        rejected_rows(warehouse, fact).select(
            lit(fact.name).alias("table_name"),
            col(fact.grain).alias("record_id"),
            "reject_reason",
        )
        for fact in FACTS
    )
