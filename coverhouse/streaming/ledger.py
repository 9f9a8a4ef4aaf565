"""Exactly-once incremental aggregation of events that may be late or duplicated.

Each batch first appends its new events to a ledger under the next arrival sequence number. The
aggregate then merges the arrivals after its bookmark and commits the new bookmark atomically with
its rows. A replayed batch appends nothing, and a failure between the two steps loses no data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from coverhouse.functions.dates import month_key
from coverhouse.operators.merges import filter_new_rows, get_affected_partitions
from coverhouse.sources.schemas import SourceTable
from coverhouse.storage.table import TableSpec, Metadata, Table, Warehouse
from coverhouse.streaming.arrivals import Feed


@dataclass(frozen=True)
class IncrementalAggregate:
    """A table aggregated from the events in `source` that have a non-null `event_time`.

    `fold(table, events, bookmark)` merges new events into the table, with `bookmark` as metadata.
    """

    layout: TableSpec
    source: SourceTable
    event_time: str
    measures: tuple[str, ...]
    fold: Callable[[Table, DataFrame, Metadata], None]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.source.id_column, self.event_time, *self.measures

    @property
    def feed(self) -> Feed:
        return Feed(self.layout.name, self.source, self.columns, self.apply)

    def ledger(self, warehouse: Warehouse) -> Table:
        columns = {
            **self.source.types_of(*self.columns),
            "arrival": "bigint",
            "event_month": "int",
        }
        name = f"{self.layout.name}_ledger"
        return warehouse.table(TableSpec(name, columns, "event_month", rebalance=True))

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> None:
        ledger = self.ledger(warehouse)
        self._record(ledger, batch)
        self._catch_up(ledger, warehouse.table(self.layout))
        ledger.compact()

    def _record(self, ledger: Table, batch: DataFrame) -> None:
        """Append events not yet in the ledger. Duplicates always share a month partition."""
        events_df = batch.select(
            *self.columns, month_key(self.event_time).alias("event_month")
        )
        events_df = events_df.filter(isnotnull(self.event_time))
        new_events_df = events_df.distinct()
        if ledger.partitions():
            existing_df = ledger.read(get_affected_partitions(events_df, ledger))
            new_events_df = filter_new_rows(
                new_events_df, existing_df, self.source.id_column
            )
        last_arrivals = _last_arrival_by_month(ledger)
        next_arrival = max(last_arrivals.values(), default=0) + 1
        load = ledger.write(new_events_df.withColumn("arrival", lit(next_arrival)))
        ledger.publish(
            load,
            notes={
                "arrivals": last_arrivals | dict.fromkeys(load.partitions, next_arrival)
            },
        )

    def _catch_up(self, ledger: Table, aggregate_table: Table) -> None:
        last_arrivals = _last_arrival_by_month(ledger)
        high_water_mark = aggregate_table.notes().get("folded_through", 0)
        if pending_months := [
            month
            for month, arrival in last_arrivals.items()
            if arrival > high_water_mark
        ]:
            events_df = ledger.read(pending_months).filter(
                col("arrival") > high_water_mark
            )
            self.fold(
                aggregate_table,
                events_df,
                {"folded_through": max(last_arrivals.values())},
            )


def _last_arrival_by_month(ledger: Table) -> dict[str, int]:
    return ledger.notes().get("arrivals", {})
