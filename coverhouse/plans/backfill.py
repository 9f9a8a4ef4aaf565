"""Backfill late-arriving extracts across the warehouse, so results do not depend on arrival order.

A backfill affects more than its own dimension. Historical policy versions reference the customer
and product versions valid at the time, rejected records may depend on an id found only in the late
extract, and claims must be relinked when a policy's last known holder changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from coverhouse.operators.records import collect_extract_dates
from coverhouse.plans.audit import AUDIT, write_audit
from coverhouse.plans.dimensions import (
    DIMENSIONS,
    Dimension,
    get_delivered_dates,
    insert_extract,
    release_deferred_rows,
    relink_history,
    require_contiguous_history,
    get_deferred_counts_by_date,
)
from coverhouse.plans.facts import FACTS, Fact, loaded_for
from coverhouse.plans.incremental import update_facts
from coverhouse.plans.lineage import get_runs_by_extract_date, mark_deliveries_applied
from coverhouse.plans.received import received_layout
from coverhouse.session import create_literal_df, run_concurrently
from coverhouse.sources.catalog import MissingSourceError, Sources
from coverhouse.sources.stores import DataFrameStore
from coverhouse.storage.table import Warehouse, to_ddl


def backfill(
    warehouse: Warehouse,
    sources: Sources,
    days: Sequence[date] | None = None,
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> dict[str, list[date]]:
    """Backfill the extracts for `days` and return the backfilled dates for each dimension.

    `days` defaults to the dates with deferred records. `sources` must contain those extracts and
    the adjacent ones, which is validated before any write. All surrogate keys are preserved. Each
    step is idempotent and deferred records are released last, so a failed backfill can be rerun.
    """
    spark, dimensions = warehouse.spark, list(dimensions)
    checks = [
        partial(_get_backfill_dates, warehouse, sources, dim, days)
        for dim in dimensions
    ]
    pending = {
        dim: dates
        for dim, dates in zip(dimensions, run_concurrently(spark, checks))
        if dates
    }

    def insert_extracts(dimension: Dimension) -> None:
        extracts_df = sources.read(dimension.source.name)
        runs = get_runs_by_extract_date(warehouse, dimension)
        # Insert newest first, so the record following a late one is always already in the history.
        for day in reversed(pending[dimension]):
            insert_extract(warehouse, dimension, extracts_df, day, runs)

    def release_deferred(dimension: Dimension) -> None:
        for day in pending[dimension]:
            release_deferred_rows(warehouse, dimension, day)

    run_concurrently(
        spark, [partial(insert_extracts, dim) for dim in pending if not dim.parents]
    )
    run_concurrently(
        spark, [partial(insert_extracts, dim) for dim in pending if dim.parents]
    )
    for dimension in DIMENSIONS:
        relink_history(warehouse, dimension)
    if pending or days:
        run_concurrently(
            spark, [partial(_relink_fact, warehouse, fact) for fact in FACTS]
        )
        last_run_date = max(loaded_for(warehouse, fact) for fact in FACTS)
        if str(last_run_date) in warehouse.table(AUDIT).partitions():
            write_audit(warehouse, last_run_date)
    run_concurrently(spark, [partial(release_deferred, dim) for dim in pending])
    mark_deliveries_applied(warehouse)
    return {dimension.name: dates for dimension, dates in pending.items()}


def _get_backfill_dates(
    warehouse: Warehouse,
    sources: Sources,
    dimension: Dimension,
    days: Sequence[date] | None,
) -> list[date]:
    """Return the requested dates that precede the latest delivered extract, in ascending order.

    The next extract is also required, or a late state would wrongly stay valid until the next change.
    """
    delivered = get_delivered_dates(warehouse, dimension)
    deferred = get_deferred_counts_by_date(warehouse, dimension)
    late_dates = {
        day
        for day in (deferred if days is None else days)
        if day < max(delivered, default=day)
    }
    if not late_dates:
        return []
    require_contiguous_history(warehouse, dimension)
    source_name = dimension.source.name
    available = set(collect_extract_dates(sources.read(source_name)))
    next_dates = {
        min(other for other in delivered if other > day)
        for day in late_dates & available
    }
    if missing := sorted(
        map(str, (next_dates | late_dates.intersection(deferred)) - available)
    ):
        raise MissingSourceError(
            f"A backfill needs the {source_name} of {', '.join(missing)}", [source_name]
        )
    return sorted(late_dates & available)


def _relink_fact(warehouse: Warehouse, fact: Fact) -> None:
    """Rerun the fact's last update with an empty batch, if its source rows are still available."""
    spark = warehouse.spark
    run_date = loaded_for(warehouse, fact)
    if fact.holds_events:
        has_source_rows = run_date > date.min
    else:
        has_source_rows = (
            str(run_date)
            in warehouse.table(received_layout(fact.reads[0])).partitions()
        )
    if has_source_rows:
        empty_dfs = {
            source.name: create_literal_df(spark, [], to_ddl(source.columns))
            for source in fact.reads
        }
        update_facts(
            warehouse, Sources(spark, (DataFrameStore(empty_dfs),)), run_date, [fact]
        )
