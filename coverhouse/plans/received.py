"""Persist source rows that later runs need but will not receive again.

Two facts are reloaded from complete source tables. A daily extract may arrive in parts over several
runs, so the parts accumulate until that day has passed. Investment returns are kept indefinitely.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, year

from coverhouse.operators.lookups import lookup
from coverhouse.operators.merges import filter_new_rows, get_affected_partitions
from coverhouse.plans.facts import REGISTRATION_INPUTS, Fact
from coverhouse.session import run_concurrently
from coverhouse.sources.catalog import LINEAGE_COLUMNS, Sources
from coverhouse.sources.schemas import DeliveryMode, SourceTable
from coverhouse.sources.stores import DataFrameStore
from coverhouse.storage.table import TableSpec, Warehouse


def received_layout(source: SourceTable) -> TableSpec:
    """Return the table spec, partitioned by delivery year for events and due date for extracts."""
    schema = source.types_of(
        source.id_column, *REGISTRATION_INPUTS.get(source.name, source.columns)
    )
    partition = (
        {"delivered_in": "int"} if _is_event_source(source) else {"due_on": "date"}
    )
    return TableSpec(
        f"{source.name}_received", schema | LINEAGE_COLUMNS | partition, *partition
    )


def restart_gathering(
    warehouse: Warehouse, sources: Sources, source: SourceTable, run_date: date
) -> None:
    """Overwrite the accumulated rows with those that later runs need from a complete source."""
    warehouse.table(received_layout(source)).replace(
        _get_incoming_rows(sources, source, run_date)
    )


def accumulate_sources(
    warehouse: Warehouse, batch: Sources, fact: Fact, run_date: date
) -> Sources:
    """Merge a batch into the rows from earlier runs and return the fact's complete sources."""
    tasks = [
        partial(_merge_source_batch, warehouse, batch, source, run_date)
        for source in fact.reads
    ]
    names = [source.name for source in fact.reads]
    return Sources(
        batch.spark,
        (DataFrameStore(dict(zip(names, run_concurrently(batch.spark, tasks)))),),
    )


def _is_event_source(source: SourceTable) -> bool:
    return source.delivery is DeliveryMode.COPIES


def _get_incoming_rows(
    sources: Sources, source: SourceTable, run_date: date
) -> DataFrame:
    df = sources.traced(source.name)
    if _is_event_source(source):
        return df.withColumn("delivered_in", year("extract_date"))
    due_on = coalesce("extract_date", lit(run_date))
    return df.withColumn("due_on", due_on).filter(
        isnull("extract_date") | (col("extract_date") >= run_date)
    )


def _merge_source_batch(
    warehouse: Warehouse, batch: Sources, source: SourceTable, run_date: date
) -> DataFrame:
    """Append events not already stored, or upsert extract records, and return all stored rows."""
    table = warehouse.table(received_layout(source))
    incoming_df = _get_incoming_rows(batch, source, run_date).to(table.schema)
    if _is_event_source(source):
        if table.partitions():
            stored_df = table.read(get_affected_partitions(incoming_df, table))
            incoming_df = filter_new_rows(incoming_df, stored_df, source.id_column)
        table.append(incoming_df)
    else:
        partitions_to_replace = set(table.partitions())
        if active_dates := {
            day for day in partitions_to_replace if day >= run_date.isoformat()
        }:
            key = [source.id_column, "due_on"]
            existing_df = table.read(active_dates)
            keys_df = incoming_df.select(key).distinct()
            # If the batch updates no existing records, append it without rewriting earlier parts.
            if lookup(existing_df.select(key), keys_df, key, "semi").isEmpty():
                partitions_to_replace -= active_dates
            else:
                incoming_df = incoming_df.unionByName(
                    lookup(existing_df, keys_df, key, "anti")
                )
        table.replace(incoming_df, partitions_to_replace)
    table.compact()
    return table.read()
