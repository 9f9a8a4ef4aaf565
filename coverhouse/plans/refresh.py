"""Nightly pipeline: initialize, load dimensions, reload or update facts, export dashboards."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame

from coverhouse.plans.audit import write_audit
from coverhouse.plans.calendar import CALENDAR, extend_calendar
from coverhouse.plans.dashboards import (
    DEFAULT_LOOKBACK_MONTHS,
    select_dashboards,
    export,
)
from coverhouse.plans.dimensions import DIMENSIONS, all_versions, load_dimensions
from coverhouse.plans.facts import FACTS, accepted_rows, validate_run_date
from coverhouse.plans.incremental import reload_facts, update_facts
from coverhouse.plans.lineage import begin_run, finish_run, is_run_complete
from coverhouse.session import run_concurrently
from coverhouse.sources.catalog import Sources
from coverhouse.storage.table import Warehouse

STAR_SCHEMA = (CALENDAR, *(table.layout for table in (*DIMENSIONS, *FACTS)))


class RunMode(str, Enum):
    FULL = "full"
    DIMENSION_ONLY = "dimension_only"
    FACT_ONLY = "fact_only"


def initialize(warehouse: Warehouse, run_date: date) -> list[str]:
    """Create missing tables, load the calendar and return the names of the new tables."""
    created = run_concurrently(
        warehouse.spark, [warehouse.table(spec).create for spec in STAR_SCHEMA]
    )
    extend_calendar(warehouse, run_date)
    return [spec.name for spec, is_new in zip(STAR_SCHEMA, created) if is_new]


def refresh(
    sources: Sources,
    warehouse: Warehouse,
    export_dir: str,
    run_date: date,
    *,
    run_mode: RunMode | str = RunMode.FULL,
    skip_init: bool = False,
    close_missing: bool = False,
    months_lookback: int = DEFAULT_LOOKBACK_MONTHS,
    dashboards: Iterable[str] | None = None,
    incremental: bool = False,
    require_rows: bool = False,
    native_headers: bool = False,
    run_id: str | None = None,
    max_rejected_pct: float = 100,
) -> dict[str, str]:
    """Refresh the warehouse from `sources` and return the exported file paths by dashboard.

    With `incremental`, the sources only need the rows received since the last run, even if that is
    a partial extract, and event facts are not reloaded. With `require_rows`, an empty source fails
    the run just like a missing one. The run's deliveries are recorded with the scheduler's `run_id`,
    if given; see `coverhouse.plans.lineage`.

    If a fact would reject more than `max_rejected_pct` of its records, it is left unchanged and the
    run fails. For upserts, the threshold applies only to new and changed records.

    Arguments and sources are validated before any write. A failure stops the run before the next
    stage, and every step is idempotent, so recover by retrying the same run. If the sources are
    unchanged, a retried full run keeps the facts it already published.
    """
    mode = RunMode(run_mode)
    dimensions = () if mode is RunMode.FACT_ONLY else DIMENSIONS
    facts = () if mode is RunMode.DIMENSION_ONLY else FACTS
    dashboard_names = [dashboard.name for dashboard in select_dashboards(dashboards)]
    required_sources = {dimension.source.name for dimension in dimensions}
    required_sources |= {table.name for fact in facts for table in fact.reads}
    if not 0 <= max_rejected_pct <= 100:
        raise ValueError(
            f"max_rejected_pct must be from 0 to 100, not {max_rejected_pct}"
        )
    facts_with_threshold = [
        replace(fact, max_rejected_pct=max_rejected_pct) for fact in facts
    ]
    sources.require(required_sources, require_rows)
    for fact in facts:
        validate_run_date(warehouse, fact, run_date)
    if skip_init:
        require_initialized(warehouse)

    with sources.landed(required_sources) as sources:
        setup_tasks = [
            partial(
                begin_run, warehouse, sources, (*dimensions, *facts), run_date, run_id
            )
        ]
        if not skip_init:
            setup_tasks.append(partial(initialize, warehouse, run_date))
        sources = replace(
            sources, run_number=run_concurrently(warehouse.spark, setup_tasks)[0]
        )
        if dimensions:
            load_dimensions(warehouse, sources, dimensions, run_date, close_missing)
        if incremental:
            update_facts(warehouse, sources, run_date, facts_with_threshold)
        else:
            # Only a full run has fingerprints of every source that the facts read.
            resume = mode is RunMode.FULL and not is_run_complete(
                warehouse, sources.run_number
            )
            reload_facts(warehouse, sources, run_date, facts_with_threshold, resume)

    export_task = partial(
        export, warehouse, export_dir, run_date, months_lookback, dashboard_names
    )
    report_tasks = [
        partial(export_task, native_headers=native_headers),
        partial(finish_run, warehouse, sources.run_number),
    ]
    if facts:
        report_tasks.append(partial(write_audit, warehouse, run_date))
    return run_concurrently(warehouse.spark, report_tasks)[0]


def require_initialized(warehouse: Warehouse) -> None:
    if missing := [
        spec.name for spec in STAR_SCHEMA if not warehouse.table(spec).exists()
    ]:
        raise FileNotFoundError(
            f"{warehouse.root} lacks {', '.join(missing)}; initialize it first"
        )


def star_schema_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the eleven star schema tables by name, excluding rejected fact rows."""
    readers = {
        CALENDAR.name: warehouse.table(CALENDAR).read,
        **{dim.name: partial(all_versions, warehouse, dim) for dim in DIMENSIONS},
        **{fact.name: partial(accepted_rows, warehouse, fact) for fact in FACTS},
    }
    return dict(zip(readers, run_concurrently(warehouse.spark, readers.values())))
