"""The five SCD Type 2 dimensions and their shared merge logic.

A dimension is partitioned by `is_current`. A load overwrites the current partition and appends to
the closed one, so it never reads or rewrites closed history, and key lookups never scan it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from coverhouse.functions.dates import age_in_years
from coverhouse.functions.insurance import policy_status, premium_tier, program_status
from coverhouse.operators.history import (
    ChangeTracking,
    apply_to_current,
    insert_sightings,
    restate_type1_columns,
    build_scd2_versions,
)
from coverhouse.operators.keys import KEYS_PER_EXTRACT, add_surrogate_keys
from coverhouse.operators.lookups import lookup, lookup_version, valid_on
from coverhouse.operators.records import (
    compute_daily_checksums,
    get_earliest_per_key,
    collect_extract_dates,
    get_latest_per_key,
)
from coverhouse.operators.screens import prefilter_by_keys
from coverhouse.operators.summaries import union_by_name
from coverhouse.plans.batches import DIMENSION_HOUR, BatchStamp
from coverhouse.plans.calendar import extend_calendar
from coverhouse.session import meanwhile, run_concurrently
from coverhouse.sources import schemas
from coverhouse.sources.catalog import Sources
from coverhouse.sources.stores import conform_to_schema
from coverhouse.storage.scratch import staged
from coverhouse.storage.table import TableSpec, StagedLoad, TableVersion, Warehouse

log = logging.getLogger(__name__)

HISTORY_COLUMNS = {
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
    "batch_id": "string",
    "close_reason": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "run_number": "int",
}


@dataclass(frozen=True, eq=False)
class Dimension:
    """The definition of an SCD Type 2 dimension.

    `derive` computes the `derived` columns as of a version's start date; they are not refreshed
    afterwards. Each version also holds a foreign key to a version of each of its `parents`.
    """

    name: str
    key: str
    source: schemas.SourceTable
    stamp: BatchStamp
    tracking: ChangeTracking
    derived: Mapping[str, str]
    derive: Callable[[Column], dict[str, Column]]
    parents: tuple[Dimension, ...] = ()

    @property
    def business_key(self) -> str:
        return self.tracking.business_key

    @property
    def layout(self) -> TableSpec:
        columns = {
            self.key: "bigint",
            **self.source.types_of(*self.tracking.columns),
            **{parent.key: "bigint" for parent in self.parents},
            **self.derived,
            **HISTORY_COLUMNS,
        }
        return TableSpec(self.name, columns, partition_by="is_current")

    @property
    def overtaken(self) -> TableSpec:
        """The table spec for source rows that arrived after a newer extract had been merged."""
        return TableSpec(
            f"{self.source.name}_overtaken", self.source.columns, "extract_date"
        )


def _age_and_tenure(on: Column, since: str) -> dict[str, Column]:
    return {"age": age_in_years("birth_date", on), "tenure_days": datediff(on, since)}


def _duration() -> Column:
    return datediff("end_date", "start_date")


CUSTOMER = Dimension(
    name="dim_customer",
    key="customer_key",
    source=schemas.POLICYHOLDERS,
    stamp=BatchStamp("CUST_LOAD", DIMENSION_HOUR),
    tracking=ChangeTracking(
        "customer_id",
        tracked=(
            "customer_name",
            "birth_date",
            "address",
            "referral_code",
            "signup_date",
        ),
        blank_equals_null=("referral_code",),
    ),
    derived={"age": "int", "tenure_days": "int"},
    derive=partial(_age_and_tenure, since="signup_date"),
)

PRODUCT = Dimension(
    name="dim_product",
    key="product_key",
    source=schemas.PRODUCTS,
    stamp=BatchStamp("PROD_LOAD", DIMENSION_HOUR),
    tracking=ChangeTracking(
        "product_id",
        tracked=("product_name", "product_type", "benefits", "base_premium"),
    ),
    derived={"premium_tier": "string"},
    derive=lambda on: {"premium_tier": premium_tier("base_premium")},
)

EMPLOYEE = Dimension(
    name="dim_employee",
    key="employee_key",
    source=schemas.EMPLOYEES,
    stamp=BatchStamp("EMP_LOAD", DIMENSION_HOUR),
    tracking=ChangeTracking(
        "employee_id",
        tracked=(
            "employee_name",
            "birth_date",
            "address",
            "job_title",
            "department",
            "hire_date",
        ),
    ),
    derived={"age": "int", "tenure_days": "int"},
    derive=partial(_age_and_tenure, since="hire_date"),
)

PROGRAM = Dimension(
    name="dim_marketing_program",
    key="program_key",
    source=schemas.MARKETING_PROGRAMS,
    stamp=BatchStamp("MKTG_LOAD", DIMENSION_HOUR),
    tracking=ChangeTracking(
        "program_id",
        tracked=(
            "program_name",
            "start_date",
            "end_date",
            "target_amount",
            "description",
            "program_type",
            "budget",
        ),
    ),
    derived={"program_status": "string", "duration_days": "int"},
    derive=lambda on: {
        "program_status": program_status(on),
        "duration_days": _duration(),
    },
)

POLICY = Dimension(
    name="dim_policy",
    key="policy_key",
    source=schemas.POLICIES,
    stamp=BatchStamp("POLICY_LOAD", DIMENSION_HOUR),
    tracking=ChangeTracking(
        "policy_id",
        tracked=("customer_id", "product_id", "start_date", "end_date"),
        refreshed=("status",),
    ),
    derived={"policy_status": "string", "duration_days": "int"},
    derive=lambda on: {
        "policy_status": policy_status(on),
        "duration_days": _duration(),
    },
    parents=(CUSTOMER, PRODUCT),
)

DIMENSIONS = (CUSTOMER, PRODUCT, EMPLOYEE, PROGRAM, POLICY)


def all_versions(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    return warehouse.table(dimension.layout).read()


def get_current_versions(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    return warehouse.table(dimension.layout).read(partitions=[True])


def get_latest_versions(
    warehouse: Warehouse, dimension: Dimension, *columns: str
) -> DataFrame:
    """Return each business key with `columns` of its latest version, even if closed as missing."""
    state = _read_load_state(warehouse, dimension)
    if not (state.adopted or state.closes_missing):
        return get_current_versions(warehouse, dimension).select(
            dimension.business_key, *columns
        )
    order_by = f"struct(is_current, valid_from, {dimension.key})"
    versions_df = all_versions(warehouse, dimension)
    return get_latest_per_key(versions_df, dimension.business_key, columns, order_by)


def closes_missing(warehouse: Warehouse, dimension: Dimension) -> bool:
    """Return whether any load has closed keys that were missing from its extract."""
    return _read_load_state(warehouse, dimension).closes_missing


def get_versions_as_of(
    warehouse: Warehouse, dimension: Dimension, day: date
) -> DataFrame:
    """Return a snapshot of the dimension as of `day`, with derived columns recomputed for it."""
    return _get_valid_versions(warehouse, dimension, day).withColumns(
        dimension.derive(lit(day))
    )


def _get_valid_versions(
    warehouse: Warehouse, dimension: Dimension, day: date | None
) -> DataFrame:
    if day is None:
        return get_current_versions(warehouse, dimension)
    return all_versions(warehouse, dimension).filter(valid_on(f"DATE '{day}'"))


def get_key_map(
    warehouse: Warehouse, dimension: Dimension, *columns: str, day: date | None = None
) -> DataFrame:
    """Map each business key to its surrogate key and `columns`, either current or as of `day`.

    Imported history may have overlapping versions. The highest key is used to avoid join fan-out.
    """
    versions_df = _get_valid_versions(warehouse, dimension, day)
    value_columns = (dimension.key, *columns)
    if _read_load_state(warehouse, dimension).adopted:
        return get_latest_per_key(
            versions_df, dimension.business_key, value_columns, order_by=dimension.key
        )
    return versions_df.select(dimension.business_key, *value_columns)


def get_key_history(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return each surrogate key's validity period. Imported versions end when the next begins."""
    business_key = dimension.business_key
    versions_df = all_versions(warehouse, dimension)
    if not _read_load_state(warehouse, dimension).adopted:
        return versions_df.select(business_key, "valid_from", dimension.key, "valid_to")
    next_start = lead("valid_from").over(
        Window.partitionBy(business_key).orderBy("valid_from")
    )
    return versions_df.groupBy(business_key, "valid_from").agg(
        F.max(dimension.key).alias(dimension.key), next_start.alias("valid_to")
    )


def loaded_through(warehouse: Warehouse, dimension: Dimension) -> date:
    """Return the load watermark: the latest merged extract date, or `date.min` if there is none."""
    return date.fromisoformat(_read_load_state(warehouse, dimension).loaded_through)


def get_delivered_dates(warehouse: Warehouse, dimension: Dimension) -> set[date]:
    """Return the dates of all extracts delivered so far."""
    state = _read_load_state(warehouse, dimension)
    return {*map(date.fromisoformat, [*state.digests, state.loaded_through])} - {
        date.min
    }


def keys_through(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the surrogate key watermark. No stored key exceeds it, and all future keys will."""
    return _read_load_state(warehouse, dimension).keys_through


def get_backfilled_dates_since(
    warehouse: Warehouse, dimension: Dimension, key_watermark: int
) -> list[str]:
    """Return the extract dates backfilled since `keys_through` returned `key_watermark`."""
    backfills = _read_load_state(warehouse, dimension).backfills
    return [
        day
        for day, backfill_watermark in backfills.items()
        if backfill_watermark > key_watermark
    ]


def get_newly_available_ids(
    warehouse: Warehouse, dimension: Dimension, key_watermark: int, since: str
) -> DataFrame:
    """Return the business keys that a lookup as of `key_watermark` and `since` may have missed.

    If the history has no gaps, keys that already had a version would have matched and are excluded.
    """
    state = _read_load_state(warehouse, dimension)
    is_new = col(dimension.key) > key_watermark
    current_df = get_current_versions(warehouse, dimension)
    business_key = dimension.business_key
    candidate_ids_df = (
        current_df.filter(is_new) if key_watermark else current_df
    ).select(business_key)
    if state.adopted or state.closes_missing or not key_watermark:
        return candidate_ids_df
    closed_df = all_versions(warehouse, dimension).filter(f"valid_to >= DATE '{since}'")
    return candidate_ids_df.subtract(closed_df.filter(~is_new).select(business_key))


def load_dimensions(
    warehouse: Warehouse,
    sources: Sources,
    dimensions: Iterable[Dimension] = DIMENSIONS,
    calendar_around: date | None = None,
    close_missing: bool = False,
) -> None:
    """Load dimensions, their parents and optionally the calendar concurrently.

    A child dimension detects changes while its parents load, but waits for them before writing.
    """
    to_load = list(
        dict.fromkeys(
            dim for requested in dimensions for dim in (*requested.parents, requested)
        )
    )
    load = partial(load_dimension, warehouse, sources, close_missing=close_missing)
    independent_tasks = [
        partial(load, dimension) for dimension in to_load if not dimension.parents
    ]
    if calendar_around:
        independent_tasks.append(partial(extend_calendar, warehouse, calendar_around))
    with meanwhile(warehouse.spark, independent_tasks) as wait:
        child_tasks = [
            partial(load, dim, await_parents=wait) for dim in to_load if dim.parents
        ]
        run_concurrently(warehouse.spark, child_tasks)


def load_dimension(
    warehouse: Warehouse,
    sources: Sources,
    dimension: Dimension,
    close_missing: bool = False,
    await_parents: Callable[[], object] | None = None,
) -> None:
    """Incrementally load the extracts delivered since the last load."""
    source_df = sources.read(dimension.source.name)
    merge_deliveries(
        warehouse,
        dimension,
        source_df,
        close_missing,
        await_parents,
        sources.run_number,
    )


def merge_deliveries(
    warehouse: Warehouse,
    dimension: Dimension,
    source_df: DataFrame,
    close_missing: bool = False,
    await_parents: Callable[[], object] | None = None,
    run_number: int | None = None,
) -> None:
    """Merge all rows dated on or after the load watermark, including late rows for that date.

    Older rows that were never merged would rewrite closed history, so they are deferred with a
    warning; see `backfill_extract`. An extract is skipped only if its checksum matches the last
    delivery seen for that date.
    """
    state = _read_load_state(warehouse, dimension)
    watermark = loaded_through(warehouse, dimension)
    checksums = compute_daily_checksums(
        source_df.select(*dimension.tracking.columns, "extract_date")
    )
    changed_days = sorted(
        day
        for day, checksum in checksums.items()
        if checksum != state.digests.get(str(day))
    )
    deferred_counts = dict(state.set_aside)
    if late_days := [day for day in changed_days if day < watermark]:
        counts = _defer_late_rows(
            warehouse, dimension, source_df.filter(col("extract_date").isin(late_days))
        )
        deferred_counts |= {str(day): counts.get(day) for day in late_days}
    pending_days = [day for day in changed_days if day >= watermark]
    merge_extracts(
        warehouse,
        dimension,
        source_df,
        pending_days,
        close_missing,
        await_parents,
        run_number,
    )
    if changed_days:
        state_updates = {
            "digests": {
                **state.digests,
                **{str(day): checksums[day] for day in changed_days},
            },
            "set_aside": {
                day: count for day, count in deferred_counts.items() if count
            },
        }
        warehouse.table(dimension.layout).publish(StagedLoad(), notes=state_updates)


def get_deferred_counts_by_date(
    warehouse: Warehouse, dimension: Dimension
) -> dict[date, int]:
    """Return the deferred record count for each extract date whose last delivery had any."""
    counts = _read_load_state(warehouse, dimension).set_aside
    return {date.fromisoformat(day): count for day, count in counts.items()}


def _find_unapplied_rows(
    source_df: DataFrame, versions_df: DataFrame, tracking: ChangeTracking
) -> DataFrame:
    """Return source rows whose version as of the extract date is missing or has different values."""
    history_df = versions_df.selectExpr(
        tracking.business_key, "valid_from", "valid_to", f"{tracking.state} AS _stored"
    )
    joined_df = lookup_version(
        source_df, history_df, tracking.business_key, "extract_date"
    )
    return joined_df.filter(f"_stored IS NULL OR {tracking.differs_from('_stored')}")


def _defer_late_rows(
    warehouse: Warehouse, dimension: Dimension, late_df: DataFrame
) -> dict[date, int]:
    """Save unapplied rows to the deferred table and return their distinct key counts by date."""
    tracking = dimension.tracking
    deferred_table = warehouse.table(dimension.overtaken)
    unapplied_df = _find_unapplied_rows(
        late_df, all_versions(warehouse, dimension), tracking
    )
    with staged(unapplied_df.to(deferred_table.schema)) as deferred_df:
        key_count = count_distinct(tracking.business_key)
        if counts := dict(deferred_df.groupBy("extract_date").agg(key_count).collect()):
            days = sorted(map(str, counts))
            log.warning(
                "Late rows of %s are kept in %s", days, deferred_table.layout.name
            )
            if not (
                new_df := deferred_df.subtract(deferred_table.read(days))
            ).isEmpty():
                deferred_table.append(new_df)
    return counts


def release_deferred_rows(
    warehouse: Warehouse, dimension: Dimension, day: date
) -> None:
    """Remove the deferred rows for `day` that the history now reflects, and update the count."""
    deferred_table, counts = (
        warehouse.table(dimension.overtaken),
        _read_load_state(warehouse, dimension).set_aside,
    )
    if str(day) in counts:
        deferred_df = deferred_table.read([day])
        versions_df = all_versions(warehouse, dimension)
        versions_df = prefilter_by_keys(
            versions_df, deferred_df.select(dimension.business_key)
        )
        deferred_table.replace(
            _find_unapplied_rows(deferred_df, versions_df, dimension.tracking), [day]
        )
        remaining_count = (
            deferred_table.read([day]).select(dimension.business_key).distinct().count()
        )
        counts = {
            d: count
            for d, count in {**counts, str(day): remaining_count}.items()
            if count
        }
        warehouse.table(dimension.layout).publish(
            StagedLoad(), notes={"set_aside": counts}
        )


def merge_extracts(
    warehouse: Warehouse,
    dimension: Dimension,
    extracts_df: DataFrame,
    days: Sequence[date],
    close_missing: bool = False,
    await_parents: Callable[[], object] | None = None,
    run_number: int | None = None,
) -> None:
    """Merge the extracts for `days` in one load. No date may precede the load watermark.

    With `close_missing`, extracts are treated as full snapshots and missing keys are closed.
    This applies only to the first delivery for a date, since later deliveries may be partial.
    """
    if dimension.tracking.ignore_nulls and len(days) > 1:
        for day in sorted(days):
            merge_extracts(
                warehouse,
                dimension,
                extracts_df,
                [day],
                close_missing,
                await_parents,
                run_number,
            )
        return
    table = warehouse.table(dimension.layout)
    merge = _DimensionMerge(
        warehouse, dimension, days, table.version(), close_missing, run_number
    )
    old_state = merge.old
    if days and min(days).isoformat() < old_state.loaded_through:
        raise ValueError(
            f"{min(days)} is too old: {dimension.name} has {old_state.loaded_through}"
        )
    current_df = (
        get_current_versions(warehouse, dimension) if table.partitions() else None
    )
    wait = await_parents or (lambda: None)

    if not days:
        log.info("%s has no extract to merge", dimension.name)
        wait()
        if current_df is not None and merge.changed_parents:
            merge.replace_current(continued=current_df)
        return
    versions_df = build_scd2_versions(
        extracts_df.filter(col("extract_date").isin(*days)),
        dimension.tracking,
        current_df,
        complete_on=[
            day for day in days if close_missing and str(day) > old_state.loaded_through
        ],
        one_current_per_key=not old_state.adopted,
    )
    if current_df is None and not dimension.parents:
        merge.replace_current(opened_or_closed=merge.new_versions(versions_df))
        return
    with staged(versions_df) as changes_df:
        wait()
        if current_df is None:
            merge.replace_current(opened_or_closed=merge.new_versions(changes_df))
        elif merge.changed_parents or not changes_df.isEmpty():
            updated_df = apply_to_current(
                current_df, changes_df, dimension.tracking, merge.time
            )
            upserts_df = union_by_name(
                [updated_df.filter("NOT is_current"), merge.new_versions(changes_df)]
            )
            merge.replace_current(updated_df.filter("is_current"), upserts_df)
        else:
            table.publish(
                StagedLoad(), notes={"loaded_through": merge.new.loaded_through}
            )
            log.info(
                "%s is unchanged through %s", dimension.name, merge.new.loaded_through
            )


def backfill_extract(
    warehouse: Warehouse, dimension: Dimension, extracts_df: DataFrame, day: date
) -> None:
    """Backfill the late-arriving extract for `day`, preserving existing surrogate keys.

    From later extracts, only each business key's next row is used, to end the backfilled version.
    Historical versions of child dimensions are relinked, and deferred rows that are now applied are
    removed from `<source>_overtaken`. Use `coverhouse.plans.backfill` to update the facts as well.
    """
    insert_extract(warehouse, dimension, extracts_df, day)
    for child in DIMENSIONS:
        relink_history(warehouse, child)
    release_deferred_rows(warehouse, dimension, day)


def require_contiguous_history(warehouse: Warehouse, dimension: Dimension) -> None:
    """Raise ValueError if the history may have gaps, since backfills need contiguous versions."""
    state = _read_load_state(warehouse, dimension)
    if state.adopted or state.closes_missing:
        raise ValueError(f"{dimension.name} has gaps, so it must be loaded anew")


def insert_extract(
    warehouse: Warehouse,
    dimension: Dimension,
    extracts_df: DataFrame,
    day: date,
    run_numbers: Mapping[date, int] | None = None,
) -> None:
    """Rewrite one dimension's history to include the extract for `day`.

    `run_numbers` maps each extract date to the run that delivered it. A late row that matches the
    version valid on its date is a no-op, so history is rebuilt only for the other business keys.
    """
    require_contiguous_history(warehouse, dimension)
    table = warehouse.table(dimension.layout)
    tracking = dimension.tracking
    cutoff_date = max(day, loaded_through(warehouse, dimension))
    extracts_df = extracts_df.filter(col("extract_date") <= cutoff_date)
    days = collect_extract_dates(extracts_df.filter(col("extract_date") >= day))
    merge = _DimensionMerge(warehouse, dimension, days, table.version())
    if day not in days:
        return
    extracts_df = conform_to_schema(
        extracts_df, dimension.source.types_of(*tracking.columns, "extract_date")
    )
    stored_df = table.read()
    all_columns_tracking = ChangeTracking(tracking.business_key, tracking.columns[1:])
    unapplied_df = _find_unapplied_rows(
        extracts_df.filter(col("extract_date") == day), stored_df, all_columns_tracking
    )
    with staged(unapplied_df.select(tracking.business_key).distinct()) as ids_df:
        _rebuild_history_for_ids(
            merge, stored_df, extracts_df, ids_df, day, run_numbers or {}
        )


def _rebuild_history_for_ids(
    merge: _DimensionMerge,
    stored: DataFrame,
    extracts_df: DataFrame,
    ids: DataFrame,
    day: date,
    run_numbers: Mapping[date, int],
) -> None:
    """Rebuild the history of `ids` to include their rows for `day`, and write any changes."""
    dimension = merge.dimension
    tracking, key = dimension.tracking, dimension.key
    source_df = prefilter_by_keys(extracts_df, ids).selectExpr(
        *tracking.columns, "extract_date AS valid_from"
    )
    join_condition = col(tracking.business_key).eqNullSafe(col("_id"))
    late_df = source_df.filter(col("valid_from") == day).distinct()
    late_df = late_df.join(ids.toDF("_id"), join_condition, "left_semi")
    source_df = source_df.join(late_df, tracking.business_key, "left_semi")
    subsequent_df = source_df.filter(col("valid_from") > day)
    next_rows_df = get_earliest_per_key(
        subsequent_df, tracking.business_key, source_df.columns[1:], "valid_from"
    )

    versions_df = prefilter_by_keys(stored, ids)
    mutable_columns = ["valid_from", "valid_to", *tracking.refreshed]
    rebuilt_df = insert_sightings(
        versions_df, late_df.union(next_rows_df), tracking, key
    )
    if tracking.refreshed:
        rebuilt_df = restate_type1_columns(
            rebuilt_df, versions_df, source_df, tracking, key, day
        )
    previous_values = struct(
        *mutable_columns, "created_at", col("run_number").alias("run")
    )
    previous_df = versions_df.select(key, previous_values.alias("_former"))
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM _former.{name}" for name in mutable_columns
    )
    with staged(lookup(rebuilt_df, previous_df, key).filter(has_changed)) as changes_df:
        if changes_df.isEmpty():
            return
        updated_df = _add_derived_and_audit_columns(
            changes_df.filter(isnotnull(key)), dimension, merge.time
        )
        run_number = when(expr("valid_from = _former.valid_from"), col("_former.run"))
        for extract_date in merge.days:
            run_number = run_number.when(
                col("valid_from") == extract_date, run_numbers.get(extract_date)
            )
        upserts_df = union_by_name(
            [updated_df, merge.new_versions(changes_df.filter(isnull(key)))]
        )
        upserts_df = upserts_df.withColumns(
            {
                "created_at": coalesce("_former.created_at", "created_at"),
                "is_current": isnull("valid_to"),
                "close_reason": when(isnotnull("valid_to"), "changed"),
                "run_number": run_number,
            }
        )
        merge.replace_history(
            union_by_name([stored.join(changes_df, key, "left_anti"), upserts_df]),
            [day],
        )


def relink_history(warehouse: Warehouse, dimension: Dimension) -> None:
    """Recompute the parent keys of all versions if a parent was backfilled since the last relink."""
    table = warehouse.table(dimension.layout)
    key_watermarks = _read_load_state(warehouse, dimension).past_links
    parent_backfills = [
        get_backfilled_dates_since(
            warehouse, parent, key_watermarks.get(parent.name, 0)
        )
        for parent in dimension.parents
    ]
    if any(parent_backfills) and table.partitions():
        _DimensionMerge(warehouse, dimension, [], table.version()).replace_history(
            table.read()
        )


def import_legacy_history(
    warehouse: Warehouse,
    dimension: Dimension,
    history: DataFrame,
    batch_id: str,
    is_sound: bool = False,
) -> None:
    """Seed an empty dimension with another system's history, preserving its keys, dates and flags.

    The history is not repaired, so later loads guard against overlaps unless `is_sound` is set.
    Does nothing if the dimension already has rows.
    """
    table = warehouse.table(dimension.layout)
    if table.partitions():
        return
    max_key = history.agg(F.max(dimension.key)).first()[0] or 0
    versions_df = _add_derived_and_audit_columns(
        history, dimension, dimension.stamp.time("valid_from")
    ).withColumns({"batch_id": lit(batch_id), "close_reason": lit(None).cast("string")})
    table.append(
        versions_df,
        asdict(_LoadState(keys_through=max(max_key, 0), adopted=not is_sound)),
    )


@dataclass(frozen=True)
class _LoadState:
    """A dimension's incremental load state, persisted in its table's `notes` metadata."""

    loaded_through: str = date.min.isoformat()
    keys_through: int = 0
    # Per parent: its `loaded_through` and `keys_through` as of this dimension's last load.
    parents_through: Mapping[str, list] = field(default_factory=dict)
    # Per extract date: the checksum of its last delivery, and its deferred record count.
    digests: Mapping[str, str] = field(default_factory=dict)
    set_aside: Mapping[str, int] = field(default_factory=dict)
    # Per backfilled date: `keys_through` immediately after the backfill.
    backfills: Mapping[str, int] = field(default_factory=dict)
    # Per parent: its `keys_through` when the closed versions were last relinked.
    past_links: Mapping[str, int] = field(default_factory=dict)
    adopted: bool = False
    closes_missing: bool = False

    @classmethod
    def of(cls, version: TableVersion) -> _LoadState:
        field_names = {f.name for f in fields(cls)}
        return cls(
            **{
                name: value
                for name, value in version.notes.items()
                if name in field_names
            }
        )


def _read_load_state(warehouse: Warehouse, dimension: Dimension) -> _LoadState:
    return _LoadState.of(warehouse.table(dimension.layout).version())


def _add_derived_and_audit_columns(
    versions_df: DataFrame,
    dimension: Dimension,
    load_time: Column,
    run_number: int | None = None,
) -> DataFrame:
    return versions_df.withColumns(
        {
            **dimension.derive(col("valid_from")),
            **{parent.key: lit(None).cast("bigint") for parent in dimension.parents},
            "batch_id": dimension.stamp.batch_id("valid_from"),
            "created_at": load_time,
            "updated_at": load_time,
            "run_number": lit(run_number).cast("int"),
        }
    )


@dataclass(frozen=True)
class _DimensionMerge:
    """A single dimension load that writes rows with surrogate keys, audit columns and parent keys."""

    warehouse: Warehouse
    dimension: Dimension
    days: Sequence[date]
    base: TableVersion
    close_missing: bool = False
    run_number: int | None = None

    @cached_property
    def old(self) -> _LoadState:
        return _LoadState.of(self.base)

    @cached_property
    def new(self) -> _LoadState:
        parent_states = {
            parent.name: _read_load_state(self.warehouse, parent)
            for parent in self.dimension.parents
        }
        return replace(
            self.old,
            loaded_through=max(
                [self.old.loaded_through, *map(date.isoformat, self.days)]
            ),
            keys_through=self.old.keys_through + len(self.days) * KEYS_PER_EXTRACT,
            parents_through={
                name: [state.loaded_through, state.keys_through]
                for name, state in parent_states.items()
            },
            closes_missing=self.old.closes_missing or self.close_missing,
        )

    @cached_property
    def changed_parents(self) -> list[Dimension]:
        """Parents whose key watermark has moved, since any load that changes a row reserves keys."""
        return [
            parent
            for parent in self.dimension.parents
            if self._last_linked(parent)[1] != self.new.parents_through[parent.name][1]
        ]

    def _last_linked(self, parent: Dimension) -> list:
        return self.old.parents_through.get(parent.name, [date.min.isoformat(), 0])

    @cached_property
    def time(self) -> Column:
        """The nightly batch timestamp for the latest extract of this dimension or its parents."""
        parent_watermarks = [
            loaded_through(self.warehouse, parent) for parent in self.dimension.parents
        ]
        latest_date = max(
            [date.fromisoformat(self.new.loaded_through), *parent_watermarks]
        )
        return self.dimension.stamp.time(lit(latest_date))

    def new_versions(self, changes_df: DataFrame) -> DataFrame:
        versions_df = add_surrogate_keys(
            changes_df.filter("valid_from IS NOT NULL").withColumn(
                "is_current", isnull("valid_to")
            ),
            self.dimension.key,
            self.dimension.business_key,
            self.days,
            above=self.old.keys_through,
        )
        return _add_derived_and_audit_columns(
            versions_df, self.dimension, self.time, self.run_number
        )

    def replace_current(
        self,
        continued: DataFrame | None = None,
        opened_or_closed: DataFrame | None = None,
    ) -> None:
        """Overwrite the current partition and append any closed rows to the closed partition."""
        linked_dfs = [
            reduce(link_fn, parents, df)
            for df, link_fn, parents in (
                (continued, self._follow, self.changed_parents),
                (opened_or_closed, self._link, self.dimension.parents),
            )
            if df is not None
        ]
        table = self.warehouse.table(self.dimension.layout)
        table.replace(union_by_name(linked_dfs), [True], asdict(self.new), self.base)
        log.info(
            "%s is loaded through %s", self.dimension.name, self.new.loaded_through
        )

    def replace_history(
        self, versions_df: DataFrame, backfilled_days: Iterable[date] = ()
    ) -> None:
        """Overwrite the whole table, recomputing parent keys from each parent's latest history."""
        state = replace(
            self.new,
            backfills={
                **self.old.backfills,
                **{str(d): self.new.keys_through for d in backfilled_days},
            },
            past_links={
                name: key_watermark
                for name, (_, key_watermark) in self.new.parents_through.items()
            },
        )
        linked_df = reduce(self._link, self.dimension.parents, versions_df)
        self.warehouse.table(self.dimension.layout).replace(
            linked_df, None, asdict(state), self.base
        )

    def _link(self, df: DataFrame, parent: Dimension) -> DataFrame:
        """Look up the parent key as of each row's last valid date; current rows get the latest."""
        key_history_df = get_key_history(self.warehouse, parent).withColumnRenamed(
            parent.key, "_link"
        )
        last_valid_date = "coalesce(date_sub(valid_to, 1), DATE '9999-12-31')"
        joined_df = lookup_version(
            df, key_history_df, parent.business_key, last_valid_date
        )
        return self._pointed_at(joined_df, parent, col("_link")).drop("_link")

    def _follow(self, df: DataFrame, parent: Dimension) -> DataFrame:
        """Relink current rows using only parent versions opened or closed since the last load."""
        parent_state = _read_load_state(self.warehouse, parent)
        since, key_watermark = self._last_linked(parent)
        if parent_state.adopted or not key_watermark:
            return self._link(df, parent)
        changes_df = get_current_versions(self.warehouse, parent).filter(
            col(parent.key) > key_watermark
        )
        if parent_state.closes_missing:
            closed_as_missing = (
                f"close_reason = 'missing' AND valid_to > DATE '{since}'"
            )
            changes_df = changes_df.union(
                all_versions(self.warehouse, parent).filter(closed_as_missing)
            )
        latest_keys_df = changes_df.groupBy(parent.business_key).agg(
            expr(f"struct(max(IF(is_current, {parent.key}, NULL)) AS link) AS _news")
        )
        parent_key = expr(f"IF(_news IS NULL, {parent.key}, _news.link)")
        joined_df = lookup(df, latest_keys_df, parent.business_key)
        return self._pointed_at(joined_df, parent, parent_key).drop("_news")

    def _pointed_at(self, df: DataFrame, parent: Dimension, link: Column) -> DataFrame:
        is_unchanged = col(parent.key).eqNullSafe(link)
        updated_at = when(is_unchanged, col("updated_at")).otherwise(self.time)
        return df.withColumns({"updated_at": updated_at, parent.key: link})
