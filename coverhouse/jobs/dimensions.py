"""Jobs that load one dimension and return its history."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from coverhouse.jobs.workspace import Workspace
from coverhouse.operators.history import rebuild_validity_intervals
from coverhouse.operators.lookups import lookup
from coverhouse.operators.records import collect_extract_dates
from coverhouse.operators.summaries import union_by_name
from coverhouse.plans.backfill import backfill
from coverhouse.plans.calendar import CALENDAR, extend_calendar
from coverhouse.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    EMPLOYEE,
    POLICY,
    PRODUCT,
    PROGRAM,
    Dimension,
    import_legacy_history,
    all_versions,
    backfill_extract,
    load_dimension,
    load_dimensions,
    loaded_through,
    merge_deliveries,
    merge_extracts,
)
from coverhouse.settings import DEFAULT_CUTOFFS, DEFAULT_RUN_DATE
from coverhouse.sources.catalog import SourceLocation
from coverhouse.sources.schemas import LEGACY_CUSTOMER_DIM
from coverhouse.storage.scratch import materialize
from coverhouse.storage.table import TableSpec

LEGACY_BATCH = "LEGACY"
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")
AUDIT_COLUMNS = ("close_reason", "created_at", "updated_at", "run_number")

# Tracks when each policy was present in the source, without foreign keys to other dimensions.
POLICY_PRESENCE = replace(POLICY, name="policy_presence", parents=())

LEGACY_CUSTOMER_QUARANTINE = TableSpec(
    "legacy_customer_quarantine", LEGACY_CUSTOMER_DIM.columns, "is_current"
)


def _load(workspace: Workspace, dimension: Dimension) -> DataFrame:
    load_dimensions(workspace.warehouse, workspace.sources, [dimension])
    return all_versions(workspace.warehouse, dimension).drop(*AUDIT_COLUMNS)


def load_dim_time(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Extend the date dimension to five years before and after each policy extract date."""
    workspace = Workspace.open(spark, source, folder)
    for run_date in collect_extract_dates(workspace.sources.read("policies")):
        extend_calendar(workspace.warehouse, run_date)
    return workspace.warehouse.table(CALENDAR).read()


def load_dim_customer(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Load customer SCD2 history, with age and tenure as of `valid_from`."""
    return _load(Workspace.open(spark, source, folder), CUSTOMER)


def load_dim_product(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Load product SCD2 history, with each version's premium tier."""
    return _load(Workspace.open(spark, source, folder), PRODUCT)


def load_dim_employee(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Load employee SCD2 history, with age and days of service as of `valid_from`."""
    return _load(Workspace.open(spark, source, folder), EMPLOYEE)


def load_dim_marketing_program(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Load marketing program SCD2 history, with duration and status as of `valid_from`."""
    return _load(Workspace.open(spark, source, folder), PROGRAM)


def load_dim_policy(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Load policy SCD2 history, with start dates of the linked customer and product versions."""
    workspace = Workspace.open(spark, source, folder)
    load_dimensions(workspace.warehouse, workspace.sources, [POLICY])
    return _policy_history(workspace)


def _policy_history(workspace: Workspace) -> DataFrame:
    policy_df = all_versions(workspace.warehouse, POLICY)
    for parent, alias in ((CUSTOMER, "customer_from"), (PRODUCT, "product_from")):
        parent_df = all_versions(workspace.warehouse, parent).select(
            parent.key, "valid_from"
        )
        policy_df = lookup(
            policy_df, parent_df.withColumnRenamed("valid_from", alias), parent.key
        )
    return policy_df.select(
        "policy_key",
        "policy_id",
        "customer_id",
        "product_id",
        "customer_key",
        "product_key",
        "customer_from",
        "product_from",
        "start_date",
        "end_date",
        "status",
        *POLICY.derived,
        *VALIDITY_COLUMNS,
        "batch_id",
    )


def expire_missing_policies(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Load policy history, also expiring a version when its policy is missing from an extract.

    `close_reason` distinguishes 'changed' from 'missing'. A policy that reappears has a gap in
    its history.
    """
    workspace = Workspace.open(spark, source, folder)
    load_dimension(
        workspace.warehouse, workspace.sources, POLICY_PRESENCE, close_missing=True
    )
    return all_versions(workspace.warehouse, POLICY_PRESENCE).select(
        "policy_id", *POLICY.tracking.tracked, *VALIDITY_COLUMNS, "close_reason"
    )


def merge_into_legacy_dimension(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Import legacy customer history and merge the extract for `run_date` into it.

    Legacy rows keep their surrogate keys (also returned as `legacy_key`) and any data quality
    issues. A changed customer gets one new version, even if they had multiple current rows.
    """
    workspace = Workspace.open(spark, source, folder)
    import_legacy_history(
        workspace.warehouse,
        CUSTOMER,
        workspace.sources.read("legacy_customer_dim"),
        LEGACY_BATCH,
    )
    merge_extracts(
        workspace.warehouse,
        CUSTOMER,
        workspace.sources.read("policyholders"),
        [run_date],
    )
    legacy_key = when(col("batch_id") == LEGACY_BATCH, col("customer_key"))
    return all_versions(workspace.warehouse, CUSTOMER).select(
        "customer_key",
        legacy_key.alias("legacy_key"),
        *CUSTOMER.tracking.columns,
        *VALIDITY_COLUMNS,
    )


def load_dimension_incrementally(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    dimension: Dimension = CUSTOMER,
    redeliveries: str | None = "policyholder_redeliveries",
) -> DataFrame:
    """Load a dimension one delivery at a time: each daily extract, then its correction.

    `delivery` identifies which of the two created a version. A version corrected on its start date
    is kept with a zero-length validity interval. Reruns resume at the last applied delivery.
    """
    workspace = Workspace.open(spark, source, folder)
    if dimension.parents:
        load_dimensions(workspace.warehouse, workspace.sources, dimension.parents)
    source_dfs = [
        workspace.sources.read(name)
        for name in (dimension.source.name, redeliveries)
        if name
    ]
    runs = sorted(
        (day, n)
        for n, df in enumerate(source_dfs, 1)
        for day in collect_extract_dates(df)
    )

    def with_delivery(delivery: int) -> Dimension:
        return replace(
            dimension,
            derived={**dimension.derived, "delivery": "int"},
            derive=lambda as_of_date: dimension.derive(as_of_date)
            | {"delivery": lit(delivery)},
        )

    watermark = loaded_through(workspace.warehouse, with_delivery(1))
    latest_df = all_versions(workspace.warehouse, with_delivery(1)).filter(
        f"valid_from = DATE '{watermark}'"
    )
    last_applied = watermark, latest_df.agg(F.max("delivery")).first()[0] or 1
    for day, delivery in runs:
        if (day, delivery) >= last_applied:
            merge_extracts(
                workspace.warehouse,
                with_delivery(delivery),
                source_dfs[delivery - 1],
                [day],
            )
    return all_versions(workspace.warehouse, with_delivery(1)).select(
        dimension.key,
        *dimension.tracking.columns,
        *dimension.derived,
        *VALIDITY_COLUMNS,
        "delivery",
    )


def backfill_missed_extract(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    missed_date: date = DEFAULT_CUTOFFS[0],
) -> DataFrame:
    """Load customer history without one extract, then backfill it, preserving surrogate keys.

    `former_from` is each version's `valid_from` before the backfill, or null for new versions.
    """
    workspace = Workspace.open(spark, source, folder)
    extracts_df = workspace.sources.read(CUSTOMER.source.name)
    merge_deliveries(
        workspace.warehouse,
        CUSTOMER,
        extracts_df.filter(col("extract_date") != missed_date),
    )
    before_df = all_versions(workspace.warehouse, CUSTOMER)
    backfill_extract(workspace.warehouse, CUSTOMER, extracts_df, missed_date)
    start_dates_df = before_df.selectExpr(CUSTOMER.key, "valid_from AS former_from")
    return lookup(
        all_versions(workspace.warehouse, CUSTOMER), start_dates_df, CUSTOMER.key
    ).select(
        CUSTOMER.key,
        *CUSTOMER.tracking.columns,
        *CUSTOMER.derived,
        *VALIDITY_COLUMNS,
        "former_from",
    )


def backfill_policy_history(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    missed_date: date = DEFAULT_CUTOFFS[0],
) -> DataFrame:
    """Load policies, customers and products without one day's extracts, then backfill that day.

    The resulting versions, statuses and parent references match those of an in-order load.
    """
    workspace = Workspace.open(spark, source, folder)
    dimensions = (*POLICY.parents, POLICY)
    load_dimensions(
        workspace.warehouse,
        workspace.sources.without_extracts_of(missed_date),
        dimensions,
    )
    load_dimensions(workspace.warehouse, workspace.sources, dimensions)
    backfill(workspace.warehouse, workspace.sources, [missed_date], dimensions)
    return _policy_history(workspace)


def set_aside_late_extract(
    spark: SparkSession,
    source: SourceLocation,
    folder: str | None = None,
    missed_date: date = DEFAULT_CUTOFFS[0],
) -> DataFrame:
    """Load one day's extracts after all others and return the deferred late-arriving records.

    These records are not yet reflected in the history and need to be backfilled.
    """
    workspace = Workspace.open(spark, source, folder)
    earlier, missed, later = workspace.sources.batches(
        [missed_date - timedelta(days=1), missed_date]
    )
    for batch in (earlier, later, missed):
        load_dimensions(workspace.warehouse, batch)
    return union_by_name(
        workspace.warehouse.table(dimension.overtaken)
        .read([missed_date])
        .selectExpr(
            f"'{dimension.name}' AS table_name",
            f"string({dimension.business_key}) AS record_id",
            "extract_date",
        )
        for dimension in DIMENSIONS
    )


def repair_customer_history(
    spark: SparkSession, source: SourceLocation, folder: str | None = None
) -> DataFrame:
    """Seed the customer dimension from legacy history, repairing validity gaps and overlaps.

    Only `valid_to` and `is_current` change, and `action` flags the repaired rows. Rows with a null
    `customer_id` are quarantined. A non-empty dimension is left unchanged.
    """
    workspace = Workspace.open(spark, source, folder)
    legacy_df = workspace.sources.read(LEGACY_CUSTOMER_DIM.name)
    validity_end = struct("valid_to", "is_current")
    keyed_df = legacy_df.filter("customer_id IS NOT NULL").withColumn(
        "former", validity_end
    )
    action = when(validity_end == col("former"), "kept").otherwise("repaired")
    repaired_df = rebuild_validity_intervals(
        keyed_df, CUSTOMER.business_key, CUSTOMER.key
    ).withColumn("action", action)
    repaired_df = materialize(repaired_df.drop("former"))

    quarantine = workspace.warehouse.table(LEGACY_CUSTOMER_QUARANTINE)
    quarantine.replace(legacy_df.filter("customer_id IS NULL"))
    import_legacy_history(
        workspace.warehouse, CUSTOMER, repaired_df, LEGACY_BATCH, is_sound=True
    )
    return repaired_df.unionByName(
        quarantine.read().withColumn("action", lit("quarantined"))
    )
