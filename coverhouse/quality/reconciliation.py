"""Row-level reconciliation of stored facts against facts rebuilt from the current sources."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, struct, when

from coverhouse.operators.summaries import union_by_name
from coverhouse.plans.dimensions import load_dimensions
from coverhouse.plans.facts import (
    FACTS,
    DimensionKeys,
    Fact,
    accepted_rows,
    build_fact_rows,
)
from coverhouse.sources.catalog import DeduplicationMode, Sources
from coverhouse.storage.files import TemporaryFolder
from coverhouse.storage.scratch import get_checkpoint_dir
from coverhouse.storage.table import TableSpec, Table, Warehouse

DIFFERENCES = TableSpec(
    "fact_differences",
    {
        "fact_name": "string",
        "record_id": "string",
        "difference": "string",
        "changed_columns": "string",
        "run_date": "date",
    },
    partition_by="run_date",
)

# These depend on the run date, so they change nightly even when the sources do not.
_TIME_DEPENDENT_COLUMNS = (
    "snapshot_date",
    "days_since_investment",
    "investment_status",
)
# Absolute tolerance for comparing compounded percentages.
_TOLERANCE = 0.005


def reconcile(
    warehouse: Warehouse, sources: Sources, run_date: date, output_dir: str
) -> DataFrame:
    """Return accepted records that are 'missing', 'surplus' or 'changed' in the warehouse.

    Expected rows are joined to rebuilt dimensions, so stale dimensions are also detected. The
    warehouse is not modified; differences are written to `output_dir`, partitioned by run date.
    """
    spark, sources = warehouse.spark, replace(
        sources, copies=DeduplicationMode.SCREENED
    )
    table = Table(spark, output_dir, DIFFERENCES)
    with TemporaryFolder(spark, get_checkpoint_dir(spark)) as temp_dir:
        keys = DimensionKeys(Warehouse(spark, temp_dir))
        load_dimensions(keys.warehouse, sources, calendar_around=run_date)
        diff_df = union_by_name(
            _diff_fact_rows(
                fact,
                accepted_rows(warehouse, fact),
                build_fact_rows(fact, sources, keys, run_date),
            )
            for fact in FACTS
        )
        table.replace(diff_df.withColumn("run_date", lit(run_date)), [run_date])
    return table.read([run_date]).drop("run_date")


def _diff_fact_rows(
    fact: Fact, stored_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    ignored_cols = {fact.grain, *fact.foreign_keys, *_TIME_DEPENDENT_COLUMNS}
    compare_cols = [name for name in fact.columns if name not in ignored_cols]

    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        accepted_df = df.filter("reject_reason IS NULL")
        return accepted_df.select(
            col(fact.grain).alias("record_id"), struct(compare_cols).alias(side)
        )

    def name_if_changed(name: str) -> Column:
        condition = f"stored.{name} IS DISTINCT FROM expected.{name}"
        if fact.columns[name] == "double":
            condition += f" AND (abs(stored.{name} - expected.{name}) <= {_TOLERANCE}) IS NOT TRUE"
        return when(expr(condition), name)

    unmatched_type = when(isnull("stored"), "missing").when(
        isnull("expected"), "surplus"
    )
    changed_columns = when(
        unmatched_type.isNull(), concat_ws(",", *map(name_if_changed, compare_cols))
    )
    return (
        pack_rows(stored_df, "stored")
        .join(pack_rows(expected_df, "expected"), "record_id", "full")
        .select(
            lit(fact.name.removeprefix("fact_")).alias("fact_name"),
            "record_id",
            unmatched_type.otherwise("changed").alias("difference"),
            changed_columns.alias("changed_columns"),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
