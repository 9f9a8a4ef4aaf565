"""Idempotent incremental loads that apply only the data delivered since the previous load."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    to_date,
)

from coverhouse.functions.dates import day_key
from coverhouse.operators.lookups import lookup
from coverhouse.operators.merges import (
    apply_inserts_and_deletes,
    filter_matching_rows,
    filter_new_rows,
    get_affected_partitions,
    scan_matching_rows,
)
from coverhouse.operators.ordered import add_row_numbers
from coverhouse.operators.records import get_earliest_per_key
from coverhouse.operators.summaries import union_by_name
from coverhouse.operators.tallies import WriteMetrics
from coverhouse.plans.calendar import CALENDAR
from coverhouse.plans.dimensions import (
    Dimension,
    all_versions,
    get_backfilled_dates_since,
    closes_missing,
    get_current_versions,
    get_newly_available_ids,
)
from coverhouse.plans.facts import (
    FACTS,
    REJECTED,
    SALES_ACTIVITY,
    DimensionKeys,
    Fact,
    accepted_rows,
    build_fact_rows,
    is_reloaded,
    link_records,
    load_fact,
    load_facts,
    build_load_metadata,
    validate_run_date,
    enforce_rejection_threshold,
    rejected_rows,
    get_stored_metrics,
)
from coverhouse.plans.received import accumulate_sources, restart_gathering
from coverhouse.session import run_concurrently
from coverhouse.sources.catalog import LINEAGE_COLUMNS, DeduplicationMode, Sources
from coverhouse.sources.schemas import CLAIMS, DeliveryMode
from coverhouse.storage.scratch import staged
from coverhouse.storage.table import TableSpec, MetadataUpdate, Metadata, Warehouse

SALES_SNAPSHOTS = replace(
    SALES_ACTIVITY.layout,
    name="sales_activity_snapshots",
    partition_by="snapshot_date",
    rebalance=False,
    sort_by=None,
    quarantine=None,
)

_FIRST_NOTICE_COLUMNS = (
    "policy_id",
    "claim_date",
    "claim_type",
    "claim_amount",
    "status",
    "extract_date",
)
CLAIM_REGISTER = TableSpec(
    "claim_register",
    {**CLAIMS.types_of("claim_id", *_FIRST_NOTICE_COLUMNS), "batch_number": "int"},
    partition_by="batch_number",
)

CLAIM_INTAKE = TableSpec(
    "claim_intake",
    {
        "claim_id": "string",
        "policy_id": "string",
        "first_attempt": "date",
        "attempts": "int",
        "loaded_on": "date",
        "extract_date": "date",
        "is_parked": "boolean",
    },
    partition_by="is_parked",
)

ACTIVITY_KEYS = TableSpec(
    "activity_keys",
    {"activity_id": "string", "activity_key": "bigint", "batch_number": "int"},
    partition_by="batch_number",
)


def upsert_fact(
    warehouse: Warehouse, batch: Sources, fact: Fact, run_date: date
) -> None:
    """Upsert `batch` into the fact table, producing the same records as a full reload.

    Lookups are rerun for existing rows that dimension changes may affect, so a rejected record is
    accepted once its parent arrives, and one that now fails a required lookup is quarantined. An
    older delivery never overwrites a newer one. Unchanged rows are not rewritten and keep their
    surrogate keys.
    """
    if not fact.holds_events:
        raise ValueError(
            f"{fact.name} combines whole source tables, so it must be reloaded"
        )
    validate_run_date(warehouse, fact, run_date)
    table = warehouse.table(fact.layout)
    keys = DimensionKeys(warehouse)
    base_version = table.version()
    metadata = build_load_metadata(warehouse, fact, run_date)
    if not base_version.loads_by_partition:
        fact_df = build_fact_rows(
            fact, replace(batch, copies=DeduplicationMode.SCREENED), keys, run_date
        )
        _append_fact_rows(warehouse, fact, fact_df, metadata)
        return

    excluded_cols = {fact.grain, *fact.foreign_keys, *fact.inherited}
    source_cols = [name for name in fact.columns if name not in excluded_cols]
    version_cols = (
        ["extract_date"] if fact.reads[0].delivery is DeliveryMode.VERSIONS else []
    )
    compare_cols = [name for name in source_cols if name != "snapshot_date"]
    compare_cols += [
        *version_cols,
        *fact.inherited,
        *map("unresolved_{}".format, fact.optional),
    ]
    outcome_flags = [flag.alias(name) for name, flag in fact.outcomes.items()]
    row_state = struct(*compare_cols, *outcome_flags, "event_month")

    restored_cols = {
        name: coalesce(name, f"unresolved_{name}") for name in fact.optional
    }
    candidates_df = find_upsert_candidates(warehouse, batch, fact).withColumns(
        {"stored": row_state, **restored_cols}
    )
    latest_record = max_by(
        struct(*source_cols, *LINEAGE_COLUMNS),
        struct(*version_cols, isnull("stored"), *LINEAGE_COLUMNS),
    )
    latest_df = (
        union_by_name(
            [
                fact.records(replace(batch, copies=DeduplicationMode.KEPT), run_date),
                candidates_df,
            ]
        )
        .groupBy(fact.grain)
        .agg(latest_record.alias("record"), collect_list("stored").alias("stored"))
        .select(fact.grain, "record.*", "stored")
    )
    changed_df = link_records(fact, latest_df, keys, run_date).filter(
        array(row_state) != col("stored")
    )
    # The key is a generated column computed on write, so its values need not be staged.
    changed_df = changed_df.withColumn(fact.key, lit(None).cast("binary"))
    count_deltas = {
        name: flag.cast("int") - size(array_remove(f"stored.{name}", False))
        for name, flag in fact.outcomes.items()
    }
    delta_metrics = WriteMetrics(fact.grain, count_deltas)
    write_metrics = WriteMetrics(fact.grain, fact.outcomes)
    with staged(write_metrics.watch(delta_metrics.watch(changed_df))) as staged_df:
        enforce_rejection_threshold(fact, write_metrics.added_to({}))
        deletes_df = staged_df.select(
            fact.grain, explode("stored.event_month").alias("event_month")
        )
        apply_inserts_and_deletes(
            table,
            staged_df,
            deletes_df,
            base_version,
            _merge_metrics_into_metadata(delta_metrics, warehouse, fact, metadata),
        )


def find_upsert_candidates(
    warehouse: Warehouse, batch: Sources, fact: Fact
) -> DataFrame:
    """Find the existing rows an upsert must reprocess, using one pruned scan of the fact table.

    A row qualifies if its ID is in the batch, its parent was added or deleted, an inherited value
    changed, or its date lookup failed and the calendar has since been extended. IDs above the
    stored maximum are skipped as new, and immutable events are matched only on their event date.
    """
    incoming_df = batch.read(fact.reads[0].name)
    incoming_df = incoming_df.filter(
        col(fact.grain) <= get_stored_metrics(warehouse, fact)["greatest"]
    )
    time_key_cols = (
        [day_key(to_date(fact.fixed_day)).alias(fact.time_key)]
        if fact.fixed_day
        else []
    )
    metadata = warehouse.table(fact.layout).notes()

    def has_changed(spec: TableSpec) -> bool:
        linked_version = metadata.get("linked_versions", {}).get(spec.name)
        return warehouse.table(spec).version().number != linked_version

    # `retry_key_dfs` and `retry_conditions` can only match rejected rows.
    match_key_dfs = []
    retry_key_dfs = []
    retry_conditions = []
    for dimension in filter(lambda dim: has_changed(dim.layout), fact.dimensions):
        since = metadata.get("linked_through", {}).get(dimension.name, str(date.min))
        key_watermark = metadata.get("linked_keys", {}).get(dimension.name, 0)
        since = min(
            [since, *get_backfilled_dates_since(warehouse, dimension, key_watermark)]
        )
        inherited_cols = [
            name for name, parent in fact.inherited.items() if parent is dimension
        ]
        if inherited_cols or closes_missing(warehouse, dimension):
            match_key_dfs.append(
                _find_changed_or_deleted_ids(
                    warehouse, dimension, inherited_cols, since
                )
            )
        new_ids_df = get_newly_available_ids(warehouse, dimension, key_watermark, since)
        if dimension.business_key in fact.optional:
            match_key_dfs.append(
                new_ids_df.toDF(f"unresolved_{dimension.business_key}")
            )
        else:
            retry_key_dfs.append(new_ids_df)
        # A policy's customer key may be resolved several loads after the policyholder arrives.
        inherited_dims = [
            dim for dim in dimension.parents if dim.business_key in inherited_cols
        ]
        retry_conditions += [
            isnotnull(dim.business_key) & isnull(dim.key) for dim in inherited_dims
        ]

    rejected_df = rejected_rows(warehouse, fact)
    calendar_changed = has_changed(CALENDAR)
    if not calendar_changed:
        rejected_df = filter_matching_rows(
            rejected_df,
            [incoming_df.select(fact.grain), *match_key_dfs, *retry_key_dfs],
            retry_conditions,
        )
    date_cols = [
        name
        for name in fact.optional
        if calendar_changed and fact.columns[name] == "date"
    ]
    unresolved_conditions = [isnotnull(f"unresolved_{name}") for name in date_cols]
    match_key_dfs.append(incoming_df.select(fact.grain, *time_key_cols))
    return scan_matching_rows(
        accepted_rows(warehouse, fact), match_key_dfs, unresolved_conditions
    ).unionByName(rejected_df)


def _find_changed_or_deleted_ids(
    warehouse: Warehouse, dimension: Dimension, columns: Sequence[str], since: str
) -> DataFrame:
    """Return the business keys that were deleted, or whose `columns` changed, on or after `since`."""
    compare_cols = (dimension.business_key, *columns)
    expired_df = all_versions(warehouse, dimension).filter(
        f"valid_to >= DATE '{since}'"
    )
    current_df = get_current_versions(warehouse, dimension)
    return (
        expired_df.select(*compare_cols)
        .subtract(current_df.select(*compare_cols))
        .select(dimension.business_key)
    )


def _merge_metrics_into_metadata(
    metrics: WriteMetrics, warehouse: Warehouse, fact: Fact, metadata: Metadata
) -> MetadataUpdate:
    """Return a metadata update that adds `metrics` to the table's totals as of commit time."""
    fallback_metrics = get_stored_metrics(warehouse, fact)
    return lambda current_metadata: {
        **metadata,
        "tally": metrics.added_to(current_metadata.get("tally", fallback_metrics)),
    }


def _append_fact_rows(
    warehouse: Warehouse, fact: Fact, df: DataFrame, metadata: Metadata
) -> None:
    table = warehouse.table(fact.layout)
    metrics = WriteMetrics(fact.grain, fact.outcomes)
    load = table.write(df, metrics.watch)
    enforce_rejection_threshold(fact, metrics.added_to({}))
    table.publish(
        load, notes=_merge_metrics_into_metadata(metrics, warehouse, fact, metadata)
    )


def update_facts(
    warehouse: Warehouse, batch: Sources, run_date: date, facts: Iterable[Fact] = FACTS
) -> None:
    """Update fact tables incrementally from the data delivered since the last run.

    Event facts are upserted. Policies and investments arrive as full extracts, so their facts are
    reloaded from the extract data accumulated over this run and previous runs.
    """

    def update_fact(fact: Fact) -> None:
        if fact.holds_events:
            upsert_fact(warehouse, batch, fact, run_date)
        else:
            validate_run_date(warehouse, fact, run_date)
            load_fact(
                warehouse,
                accumulate_sources(warehouse, batch, fact, run_date),
                fact,
                run_date,
            )

    run_concurrently(warehouse.spark, [partial(update_fact, fact) for fact in facts])


def reload_facts(
    warehouse: Warehouse,
    sources: Sources,
    run_date: date,
    facts: Sequence[Fact] = FACTS,
    resume: bool = False,
) -> None:
    """Fully reload fact tables and save the source rows that `update_facts` uses as a baseline.

    With `resume`, skip facts already committed by an earlier attempt of the same run.
    """
    pending_facts = []
    for fact in facts:
        validate_run_date(warehouse, fact, run_date)
        if resume and is_reloaded(warehouse, fact, run_date, sources.run_number):
            enforce_rejection_threshold(fact, get_stored_metrics(warehouse, fact))
        else:
            pending_facts.append(fact)
    full_extract_sources = [
        source for fact in facts if not fact.holds_events for source in fact.reads
    ]
    tasks = [
        partial(restart_gathering, warehouse, sources, source, run_date)
        for source in full_extract_sources
    ]
    run_concurrently(
        sources.spark,
        [partial(load_facts, warehouse, sources, run_date, pending_facts), *tasks],
    )


def append_new_to_fact(
    warehouse: Warehouse, batch: Sources, fact: Fact, run_date: date
) -> None:
    """Append immutable events that are not already stored as accepted or rejected rows.

    Duplicates share an event date, so only the affected months and the quarantine are scanned.
    """
    table = warehouse.table(fact.layout)
    fact_df = build_fact_rows(fact, batch, DimensionKeys(warehouse), run_date).to(
        table.schema
    )
    if not table.partitions():
        _append_fact_rows(warehouse, fact, fact_df, {})
        return
    with staged(fact_df) as incoming_df:
        months_df = incoming_df.selectExpr(
            f"{fact.time_key} DIV 100 AS event_month"
        ).dropna()
        existing_df = table.read([REJECTED, *get_affected_partitions(months_df, table)])
        _append_fact_rows(
            warehouse, fact, filter_new_rows(incoming_df, existing_df, fact.grain), {}
        )


def take_sales_snapshot(warehouse: Warehouse, sources: Sources, day: date) -> None:
    """Write a snapshot of sales activities as of `day`, overwriting that day's partition.

    Keys are looked up in the dimension versions valid on `day`, so later reruns give the same rows.
    """
    keys = DimensionKeys(warehouse, valid_on=day)
    snapshot_df = build_fact_rows(
        SALES_ACTIVITY, sources.delivered(through=day), keys, day
    )
    warehouse.table(SALES_SNAPSHOTS).replace(
        snapshot_df.filter("reject_reason IS NULL"), [day]
    )


def register_new_claims(
    warehouse: Warehouse, claims_df: DataFrame, batch_number: int
) -> None:
    """Append the first notice of each claim that is not already in the claim register."""
    table = warehouse.table(CLAIM_REGISTER)
    first_notices_df = get_earliest_per_key(
        claims_df, "claim_id", _FIRST_NOTICE_COLUMNS
    )
    new_claims_df = filter_new_rows(first_notices_df, table.read(), "claim_id")
    table.append(new_claims_df.withColumn("batch_number", lit(batch_number)))


def assign_activity_keys(
    warehouse: Warehouse, activities_df: DataFrame, batch_number: int
) -> None:
    """Assign sequential, gapless surrogate keys to new activities, ordered by `activity_id`."""
    table = warehouse.table(ACTIVITY_KEYS)
    existing_df = table.read()
    max_key = existing_df.agg(F.max("activity_key")).first()[0] or 0
    new_ids_df = filter_new_rows(
        activities_df.select("activity_id").distinct(), existing_df, "activity_id"
    )
    new_keys_df = add_row_numbers(
        new_ids_df, "activity_key", ["activity_id"], start=max_key + 1
    )
    table.append(new_keys_df.withColumn("batch_number", lit(batch_number)))


def load_or_defer_claims(warehouse: Warehouse, sources: Sources, day: date) -> None:
    """Load pending claims delivered through `day`, deferring those whose policy has not arrived.

    One atomic commit appends loaded claims and overwrites deferred ones, so no claim is ever both.
    Rerunning the latest day processes only newly arrived claims; an earlier day is a no-op.
    """
    table = warehouse.table(CLAIM_INTAKE)
    base_version = table.version()
    last_attempt_date = date.fromisoformat(
        base_version.notes.get("attempted_through", str(date.min))
    )
    if day < last_attempt_date:
        return
    retry_partitions, skip_partitions = (
        ([], [False, True]) if day == last_attempt_date else ([True], [False])
    )
    claims_df = sources.delivered(through=day).read("claims")
    candidates_df = (
        union_by_name(
            [
                table.read(retry_partitions),
                claims_df.select("claim_id", "policy_id", "extract_date"),
            ]
        )
        .groupBy("claim_id")
        .agg(
            max_by("policy_id", "extract_date").alias("policy_id"),
            F.max("extract_date").alias("extract_date"),
            coalesce(F.min("first_attempt"), lit(day)).alias("first_attempt"),
            expr("coalesce(max(attempts), 0) + 1").alias("attempts"),
        )
    )
    policies_df = (
        sources.delivered(through=day)
        .records("policies")
        .withColumn("loaded_on", lit(day))
    )
    pending_df = filter_new_rows(candidates_df, table.read(skip_partitions), "claim_id")
    attempted_df = lookup(pending_df, policies_df, "policy_id").withColumn(
        "is_parked", isnull("loaded_on")
    )
    table.replace(
        attempted_df,
        retry_partitions,
        {"attempted_through": day.isoformat()},
        base_version,
    )
