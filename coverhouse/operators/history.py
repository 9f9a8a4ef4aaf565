"""SCD Type 2 operators that turn successive extracts into versions with validity intervals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    format_string,
    get,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    raise_error,
    struct,
    when,
)

from coverhouse.operators.lookups import lookup, lookup_version, valid_on
from coverhouse.operators.ordered import add_next_value


@dataclass(frozen=True)
class ChangeTracking:
    """Change detection rules for rows that share a business key.

    A change in a `tracked` (Type 2) column opens a new version. Comparisons are null-safe, and the
    `blank_equals_null` columns also treat empty strings as null. A `refreshed` (Type 1) column
    takes its latest value within a version.

    With `ignore_nulls`, changes to or from null are ignored, as with SQL's `!=`. Each row must then
    be compared with its version rather than the previous row, so process one extract at a time.
    """

    business_key: str
    tracked: tuple[str, ...]
    refreshed: tuple[str, ...] = ()
    blank_equals_null: tuple[str, ...] = ()
    ignore_nulls: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.business_key, *self.tracked, *self.refreshed

    @property
    def state(self) -> str:
        """SQL for a struct of the tracked values, used instead of a hash to avoid collisions."""
        fields = [
            f"nullif({name}, '') AS {name}" if name in self.blank_equals_null else name
            for name in self.tracked
        ]
        return f"struct({', '.join(fields)})"

    def differs_from(self, other: str) -> str:
        """Return a SQL predicate that is true when the row's state differs from `other`."""
        if self.ignore_nulls:
            return " OR ".join(
                f"{self.state}.{name} != {other}.{name}" for name in self.tracked
            )
        return f"{self.state} != {other}"


def build_scd2_versions(
    extracts_df: DataFrame,
    tracking: ChangeTracking,
    current_df: DataFrame | None = None,
    complete_on: Sequence[date] = (),
    one_current_per_key: bool = True,
) -> DataFrame:
    """Build SCD Type 2 versions from any number of extracts in a single pass.

    Returns `tracking.columns` plus `valid_from`, `valid_to`, `close_reason` and `is_first` (the key
    has no known earlier version). If `current_df` is given, the history continues from those stored
    rows: a stored version that is closed or refreshed is returned with a null `valid_from`, for
    `apply_to_current`. If `complete_on` lists the extract dates, the extracts are treated as full
    snapshots and a key missing from one is closed.

    Disable `one_current_per_key` for legacy history where a key may have several current rows.
    Each task deduplicates a key's rows before the only shuffle, so duplicates are not shuffled. The
    window sees at most one row per key and extract, and skips keys that match their stored row.
    """
    key = tracking.business_key
    timeline_df = extracts_df.select(*tracking.columns, "extract_date")
    timeline_df = timeline_df.withColumn("_inconsistent", lit(False))
    if current_df is not None:
        stored_df = current_df.select(*tracking.columns)
        if not one_current_per_key:
            stored_df = _deduplicate_current_rows(stored_df, tracking)
        timeline_df = timeline_df.unionByName(stored_df, allowMissingColumns=True)

    distinct_rows = collect_set(struct(timeline_df.columns[1:])).alias("rows")
    timeline_df = timeline_df.groupBy(key).agg(distinct_rows)
    if current_df is not None and not complete_on:
        timeline_df = timeline_df.filter(~_matches_stored_row(tracking))
    timeline_df = timeline_df.select(key, inline_outer("rows"))
    window = f"PARTITION BY {key} ORDER BY extract_date"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    record = (
        f"struct({', '.join(['extract_date', '_inconsistent', *tracking.refreshed])})"
    )
    compared_df = timeline_df.selectExpr(
        "*",
        f"lag({tracking.state}) OVER ({window}) AS _state_before",
        f"lag({record}) OVER ({window}) AS _before",
        f"last({record}) OVER ({full_window}) AS _latest",
    )
    has_changed = tracking.differs_from("_state_before")
    opens_version = expr(f"_before IS NULL OR _before._inconsistent OR {has_changed}")
    if complete_on:
        opens_version |= _next_extract_date(complete_on, "_before.extract_date") < col(
            "extract_date"
        )

    # A version's last record is the one before the next version starts, or else the key's latest.
    version_starts_df = compared_df.filter(opens_version).selectExpr(
        "*",
        f"lead(extract_date) OVER ({window}) AS _next",
        f"coalesce(lead(_before) OVER ({window}), _latest) AS _last_seen",
    )
    end_date = col("_next")
    if complete_on:
        end_date = least(
            end_date, _next_extract_date(complete_on, "_last_seen.extract_date")
        )
    has_key_conflict = expr("_before.extract_date = extract_date")
    valid_to = when(has_key_conflict, _raise_key_conflict(key)).otherwise(end_date)
    needs_write = ["extract_date IS NOT NULL", "valid_to IS NOT NULL"]
    needs_write += [
        f"{name} IS DISTINCT FROM _last_seen.{name}" for name in tracking.refreshed
    ]
    return (
        version_starts_df.withColumn("valid_to", valid_to)
        .filter(" OR ".join(needs_write))
        .selectExpr(
            key,
            *tracking.tracked,
            *[f"_last_seen.{name}" for name in tracking.refreshed],
            "extract_date AS valid_from",
            "valid_to",
            "CASE WHEN valid_to = _next THEN 'changed' WHEN valid_to IS NOT NULL THEN 'missing' END"
            " AS close_reason",
            "_before IS NULL AS is_first",
        )
    )


def _matches_stored_row(tracking: ChangeTracking) -> Column:
    """Check that a key's collected `rows` include a consistent stored row and all values match."""
    values_match = " AND ".join(
        f"one.{name} <=> rows[0].{name}" for name in tracking.columns[1:]
    )
    is_stored = "one.extract_date IS NULL AND one._inconsistent IS NOT TRUE"
    return expr(
        f"exists(rows, one -> {is_stored}) AND forall(rows, one -> {values_match})"
    )


def _raise_key_conflict(key: str) -> Column:
    return raise_error(
        format_string(f"One extract holds different rows for {key} %s", key)
    )


def _deduplicate_current_rows(
    current_df: DataFrame, tracking: ChangeTracking
) -> DataFrame:
    """Return one current row per key, flagging conflicts so any incoming row counts as a change."""
    state = expr(tracking.state)
    return (
        current_df.filter(isnotnull(tracking.business_key))
        .groupBy(tracking.business_key)
        .agg(
            F.min(state).alias("lowest"),
            F.max(state).alias("highest"),
            *[F.max(name).alias(name) for name in tracking.refreshed],
        )
        .selectExpr(
            tracking.business_key,
            "lowest.*",
            *tracking.refreshed,
            "lowest != highest AS _inconsistent",
        )
    )


def _next_extract_date(dates: Sequence[date], date_col: str) -> Column:
    """Return the first of `dates` after `date_col`. A stored row's null date precedes them all."""
    later_dates = F.filter(
        lit(sorted(dates)), lambda day: isnull(date_col) | (day > col(date_col))
    )
    return get(later_dates, 0)


def apply_to_current(
    current_df: DataFrame,
    changes_df: DataFrame,
    tracking: ChangeTracking,
    updated_at: Column,
) -> DataFrame:
    """Close or refresh the current rows identified by `build_scd2_versions`; keep the rest as is."""
    update_struct = struct("valid_to", "close_reason", *tracking.refreshed).alias(
        "_news"
    )
    updates_df = changes_df.filter("valid_from IS NULL").select(
        tracking.business_key, update_struct
    )
    has_update = col("_news").isNotNull()
    new_values = {name: col(f"_news.{name}") for name in tracking.refreshed}
    new_values |= {
        "valid_to": coalesce("_news.valid_to", "valid_to"),
        "close_reason": col("_news.close_reason"),
        "is_current": col("_news.valid_to").isNull(),
        "updated_at": updated_at,
    }
    return (
        lookup(current_df, updates_df, tracking.business_key)
        .withColumns(
            {
                name: when(has_update, new).otherwise(col(name))
                for name, new in new_values.items()
            }
        )
        .drop("_news")
    )


def insert_sightings(
    versions: DataFrame, sightings: DataFrame, tracking: ChangeTracking, key: str
) -> DataFrame:
    """Merge late-arriving records into a contiguous history; return all versions of their keys.

    A stored version keeps its surrogate `key`, even if a late record moves its start date earlier.
    New versions have a null surrogate key. Stored versions sort before late records with the same
    date, and `sightings` may contain only one record per business key and date.
    """
    columns = (*tracking.columns, "valid_from")
    affected_keys_df = sightings.select(tracking.business_key).distinct()
    timeline_df = (
        versions.join(affected_keys_df, tracking.business_key, "left_semi")
        .select(*columns, key)
        .unionByName(sightings.select(*columns), allowMissingColumns=True)
    )
    window = (
        f"PARTITION BY {tracking.business_key} ORDER BY valid_from, {key} NULLS LAST"
    )
    prev_state, next_state = (
        f"{func}({tracking.state}) OVER ({window})" for func in ("lag", "lead")
    )
    flagged_df = timeline_df.selectExpr(
        "*",
        f"{key} IS NULL AND {tracking.state} IS DISTINCT FROM {prev_state} AS _opens",
        f"IF({tracking.state} = {next_state}, lead({key}) OVER ({window}), NULL) AS _taken_over",
        f"valid_from = lag(IF({key} IS NULL, valid_from, NULL)) OVER ({window}) AS _is_second",
    )
    is_version = expr(f"_opens OR {key} IS NOT NULL")
    version_filter = when(
        col("_is_second"), _raise_key_conflict(tracking.business_key)
    ).otherwise(is_version)
    is_superseded = expr(f"({key} = lag(_taken_over) OVER ({window})) IS TRUE")
    return (
        flagged_df.filter(version_filter)
        .withColumn("_is_taken_over", is_superseded)
        .filter("NOT _is_taken_over")
        .selectExpr(
            f"coalesce({key}, _taken_over) AS {key}",
            *columns,
            f"lead(valid_from) OVER ({window}) AS valid_to",
        )
    )


def restate_type1_columns(
    merged_df: DataFrame,
    stored_df: DataFrame,
    records_df: DataFrame,
    tracking: ChangeTracking,
    key: str,
    late_date: date,
) -> DataFrame:
    """Set the `refreshed` columns of each version from `insert_sightings` from its last record.

    The late record for `late_date` only affects versions that now end with it or with the record
    just before it; `records_df` contains both. Every other version takes its values from the
    `stored_df` version with the same surrogate key, or from the version it was split from.
    """
    business_key = tracking.business_key
    record_date = col("valid_from")
    record = struct("valid_from", *tracking.refreshed)
    adjacent_df = records_df.groupBy(business_key).agg(
        F.max(when(record_date < late_date, record)).alias("_before"),
        F.max(when(record_date == late_date, record)).alias("_late"),
        F.min(when(record_date > late_date, record)).alias("_after"),
    )
    intervals_df = stored_df.select(
        business_key, "valid_from", "valid_to", record.alias("_split")
    )
    joined_df = lookup(merged_df, stored_df.select(key, record.alias("_own")), key)
    joined_df = lookup_version(
        lookup(joined_df, adjacent_df, business_key),
        intervals_df,
        business_key,
        "valid_from",
    )
    existing_record = coalesce("_own", "_split", record)
    last_record = (
        when(valid_on("_after.valid_from"), existing_record)
        .when(valid_on("_late.valid_from"), col("_late"))
        .when(valid_on("_before.valid_from"), col("_before"))
        .otherwise(existing_record)
    )
    restated_df = joined_df.withColumn("_last", last_record)
    type1_values = {name: col(f"_last.{name}") for name in tracking.refreshed}
    return restated_df.withColumns(type1_values).select(merged_df.columns)


def rebuild_validity_intervals(
    history_df: DataFrame, business_key: str, key: str
) -> DataFrame:
    """End each version where the next starts and mark the last as current. No rows are dropped."""
    with_next_df = add_next_value(
        history_df, business_key, ["valid_from", key], "_next"
    )
    validity_columns = {"valid_to": col("_next"), "is_current": isnull("_next")}
    return with_next_df.withColumns(validity_columns).drop("_next")


def compare_extracts(
    old_df: DataFrame, new_df: DataFrame, tracking: ChangeTracking
) -> DataFrame:
    """Classify each key as new, missing, changed or unchanged, and list its changed columns."""
    key = tracking.business_key
    old_state_df = old_df.selectExpr(key, f"{tracking.state} AS old")
    new_state_df = new_df.selectExpr(key, f"{tracking.state} AS new")
    paired_df = (
        old_state_df.unionByName(new_state_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    has_changed = expr("old != new")
    changed_columns = [
        when(expr(f"old.{name} IS DISTINCT FROM new.{name}"), name)
        for name in tracking.tracked
    ]
    return paired_df.select(
        key,
        when(isnull("old"), "new")
        .when(isnull("new"), "missing")
        .when(has_changed, "changed")
        .otherwise("unchanged")
        .alias("change_type"),
        when(has_changed, concat_ws(",", *changed_columns)).alias("changed_columns"),
    )
