"""Load audit: input, loaded and rejected record counts for each fact load."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date

from coverhouse.plans.facts import FACTS, Fact, kept_old_rows, get_stored_metrics
from coverhouse.session import create_literal_df
from coverhouse.storage.table import TableSpec, Warehouse, to_ddl

AUDIT = TableSpec(
    "load_audit",
    {
        "fact_name": "string",
        "lookup": "string",
        "rows_in": "bigint",
        "misses": "bigint",
        "rows_rejected": "bigint",
        "rows_kept": "bigint",
        "run_date": "date",
    },
    partition_by="run_date",
    rebalance=True,
)


def write_audit(
    warehouse: Warehouse, run_date: date, facts: Iterable[Fact] = FACTS
) -> None:
    """Save the loads' write metrics to the `run_date` partition, without scanning any fact table.

    After an upsert the counts cover all records received so far, as they would after a full reload.
    """
    rows = [
        (*counts, run_date)
        for fact in facts
        for counts in _lookup_counts(warehouse, fact)
    ]
    audit_df = create_literal_df(warehouse.spark, rows, to_ddl(AUDIT.columns))
    warehouse.table(AUDIT).replace(audit_df, [run_date])


def _lookup_counts(warehouse: Warehouse, fact: Fact) -> Iterator[tuple]:
    """Yield one audit row per required lookup. A record that fails several is rejected once."""
    metrics = get_stored_metrics(warehouse, fact)
    fact_name = fact.name.removeprefix("fact_")
    loaded = 0 if kept_old_rows(warehouse, fact) else metrics["kept"]
    rejected = metrics["rejected"]
    for lookup in fact.required:
        yield fact_name, lookup, loaded + rejected, metrics[
            f"no_{lookup}"
        ], rejected, loaded
