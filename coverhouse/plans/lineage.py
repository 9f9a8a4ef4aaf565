"""Lineage tracking from source deliveries to target tables and stored rows.

A delivery is the set of rows that one run receives for a source and extract date. Each run records
its deliveries before loading, and tags every dimension version and fact row it writes with its run
number. Unchanged rows are not rewritten when redelivered, so they keep their original run number.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from coverhouse.operators.lookups import lookup
from coverhouse.operators.merges import get_affected_partitions
from coverhouse.operators.records import hash_sum, row_hash
from coverhouse.operators.screens import flag_possible_duplicates
from coverhouse.operators.summaries import union_by_name
from coverhouse.plans.dimensions import (
    DIMENSIONS,
    Dimension,
    all_versions,
    get_deferred_counts_by_date,
)
from coverhouse.plans.facts import (
    FACTS,
    INVESTMENT,
    REGISTRATION,
    Fact,
    accepted_rows,
    read_fact_with_rejects,
    kept_old_rows,
)
from coverhouse.plans.received import received_layout
from coverhouse.sources.catalog import Sources
from coverhouse.sources.schemas import INVESTMENT_RETURNS, SOURCE_TABLES
from coverhouse.sources.stores import DataFrameStore
from coverhouse.sources.views import reported_returns
from coverhouse.storage.table import TableSpec, Warehouse

DELIVERIES = TableSpec(
    "deliveries",
    {
        "run_date": "date",
        "run_id": "string",
        "source_name": "string",
        "extract_date": "date",
        "table_name": "string",
        "batch_id": "string",
        "rows_received": "bigint",
        "records": "bigint",
        # Identical for deliveries that contain the same set of rows.
        "fingerprint": "string",
        # 'pending' until the run has loaded its tables, then 'applied' or 'set_aside'.
        "outcome": "string",
        "records_set_aside": "bigint",
        "run_number": "int",
    },
    partition_by="run_number",
)

_DELIVERY_KEY = ("run_number", "source_name", "extract_date", "table_name")


def get_latest_run_number(warehouse: Warehouse) -> int:
    """Return the number of the most recently started run, or 0 if there is none."""
    return warehouse.table(DELIVERIES).notes().get("run_number", 0)


def begin_run(
    warehouse: Warehouse,
    sources: Sources,
    tables: Sequence[Dimension | Fact],
    run_date: date,
    run_id: str | None = None,
) -> int:
    """Record the deliveries to be loaded into `tables` and return the run number.

    A run with the same date, id and deliveries as the previous one is treated as a rerun, whether
    or not that run failed. It reuses the run number and records nothing new.
    """
    table = warehouse.table(DELIVERIES)
    base_version = table.version()
    number = get_latest_run_number(warehouse) + 1
    deliveries_df = _build_delivery_records(sources, tables, run_date).withColumns(
        {
            "run_number": lit(number),
            "run_date": lit(run_date),
            "run_id": lit(run_id),
            "outcome": lit("pending"),
            "records_set_aside": lit(None),
        }
    )
    observation = Observation()
    checksum = bit_xor(xxhash64("table_name", "fingerprint"))
    load = table.write(
        deliveries_df, lambda df: df.observe(observation, checksum.alias("content"))
    )
    identity = [run_date.isoformat(), run_id, observation.get["content"]]
    if identity == base_version.notes.get("identity"):
        return number - 1
    table.publish(
        load, [number], {"run_number": number, "identity": identity}, base_version
    )
    return number


def finish_run(warehouse: Warehouse, number: int) -> None:
    """Mark a run as finished and record how many records of each delivery were not applied.

    Dimensions defer late-arriving records superseded by a newer extract. Registrations use only the
    run date's extract, and a fact table that accepts no records keeps its existing rows.
    """

    def targets_table(name: str) -> Column:
        return col("table_name") == name

    is_unused = targets_table(REGISTRATION.name) & expr("extract_date != run_date")
    is_unused |= col("table_name").isin(
        [f.name for f in FACTS if kept_old_rows(warehouse, f)]
    )
    unapplied_count = when(is_unused, col("records"))
    for dimension in DIMENSIONS:
        for day, count in get_deferred_counts_by_date(warehouse, dimension).items():
            is_deferred = targets_table(dimension.name) & (col("extract_date") == day)
            unapplied_count = unapplied_count.when(is_deferred, count)
    table = warehouse.table(DELIVERIES)
    counts_df = table.read([number]).withColumn(
        "records_set_aside", unapplied_count.otherwise(0)
    )
    updated_df = counts_df.withColumn(
        "outcome", _delivery_outcome(col("records_set_aside"))
    )
    table.replace(updated_df, [number], {"finished": number})


def is_run_complete(warehouse: Warehouse, number: int) -> bool:
    """Return whether any attempt at the run loaded all tables. `number` must be the latest run."""
    return warehouse.table(DELIVERIES).notes().get("finished") == number


def _delivery_outcome(unapplied_count: Column) -> Column:
    return when(unapplied_count > 0, "set_aside").otherwise("applied")


def get_runs_by_extract_date(
    warehouse: Warehouse, dimension: Dimension
) -> dict[date, int]:
    """Map each extract date to the first run that deferred it, or else the first to receive it."""
    deliveries_df = (
        warehouse.table(DELIVERIES).read().filter(col("table_name") == dimension.name)
    )
    first_run = expr("min_by(run_number, struct(outcome != 'set_aside', run_number))")
    return dict(deliveries_df.groupBy("extract_date").agg(first_run).collect())


def mark_deliveries_applied(warehouse: Warehouse) -> None:
    """Update delivery counts and outcomes after a backfill applies deferred records."""
    table = warehouse.table(DELIVERIES)
    name = col("table_name")
    count_col = "records_set_aside"
    pending = when(
        ~name.isin([dimension.name for dimension in DIMENSIONS]), col(count_col)
    )
    for dimension in DIMENSIONS:
        for day, count in get_deferred_counts_by_date(warehouse, dimension).items():
            pending = pending.when(
                (name == dimension.name) & (col("extract_date") == day), count
            )
    df = table.read().withColumn("waiting", pending.otherwise(0))
    has_decreased = col("waiting") < col(count_col)
    if runs := get_affected_partitions(df.filter(has_decreased), table):
        values = {
            count_col: col("waiting"),
            "outcome": _delivery_outcome(col("waiting")),
        }
        updates = {
            c: when(has_decreased, new).otherwise(col(c)) for c, new in values.items()
        }
        table.replace(
            df.filter(col("run_number").isin(runs)).withColumns(updates), runs
        )


def get_delivery_usage(warehouse: Warehouse) -> DataFrame:
    """Return every delivery with its current `records_used` and `records_rejected` counts."""
    counts_df = (
        union_by_name(
            [
                _get_row_origins(warehouse, (*DIMENSIONS, *FACTS)),
                _get_return_origins(warehouse),
            ]
        )
        .groupBy(*_DELIVERY_KEY)
        .agg(
            count_if(isnull("reject_reason")).alias("records_used"),
            F.count("reject_reason").alias("records_rejected"),
        )
    )
    usage_df = _join_on_delivery(warehouse.table(DELIVERIES).read(), counts_df)
    return usage_df.fillna(0, ["records_used", "records_rejected"])


def get_row_lineage(
    warehouse: Warehouse, tables: Iterable[Dimension | Fact] = (*DIMENSIONS, *FACTS)
) -> DataFrame:
    """Return the `record_id`, `reject_reason` and delivery of each dimension version and fact row.

    Rows written by a stream or a standalone load have no run and identify only their extract.
    """
    return _join_on_delivery(
        _get_row_origins(warehouse, tables), warehouse.table(DELIVERIES).read()
    )


def _get_upstream_sources(table: Dimension | Fact) -> list[str]:
    """Return the names of a table's sources, excluding the registrations' policyholder lookup."""
    if isinstance(table, Dimension):
        return [table.source.name]
    return [
        source.name for source in table.reads[: 1 if table is REGISTRATION else None]
    ]


def _build_delivery_records(
    sources: Sources, tables: Sequence[Dimension | Fact], run_date: date
) -> DataFrame:
    """Build one row per delivery and target table."""

    def hash_source_rows(name: str) -> DataFrame:
        source = SOURCE_TABLES[name]
        return sources.traced(name).select(
            lit(name).alias("source_name"),
            "extract_date",
            expr(f"string({source.id_column}) AS id"),
            row_hash(source.columns).alias("hash"),
        )

    def build_target_struct(name: str, table: Dimension | Fact) -> Column:
        batch_date = (
            col("extract_date") if isinstance(table, Dimension) else lit(run_date)
        )
        return struct(lit(name), lit(table.name), table.stamp.batch_id(batch_date))

    source_targets = [
        (name, table) for table in tables for name in _get_upstream_sources(table)
    ]
    targets = inline(array(*[build_target_struct(*pair) for pair in source_targets]))
    return (
        _summarize_deliveries(
            union_by_name(map(hash_source_rows, dict(source_targets)))
        )
        .select("*", targets.alias("feeder", "table_name", "batch_id"))
        .filter("feeder = source_name")
    )


def _summarize_deliveries(df: DataFrame) -> DataFrame:
    """Compute each delivery's row count, distinct `id` count and fingerprint of distinct hashes.

    Rows with a known unique id are aggregated map-side. Only possible duplicates are deduplicated.
    """
    delivery_key = ("source_name", "extract_date")
    may_repeat = col("may_repeat")
    dedup_key = [
        when(may_repeat, col(name)).alias(f"shared_{name}") for name in ("id", "hash")
    ]
    distinct_hash_sum = "coalesce(sum(DISTINCT CAST(shared_hash AS decimal(20,0))), 0)"
    return (
        flag_possible_duplicates(df, (*delivery_key, "id"))
        .groupBy(*delivery_key, *dedup_key)
        .agg(
            F.count("*").alias("received"),
            F.count(when(~may_repeat, col("id"))).alias("single_ids"),
            hash_sum(expr("IF(may_repeat, 0, hash)")).alias("single_hashes"),
        )
        .groupBy(*delivery_key)
        .agg(
            F.sum("received").alias("rows_received"),
            expr("sum(single_ids) + count(DISTINCT shared_id) AS records"),
            expr(
                f"md5(string(sum(single_hashes) + {distinct_hash_sum})) AS fingerprint"
            ),
        )
    )


def _get_row_origins(
    warehouse: Warehouse, tables: Iterable[Dimension | Fact]
) -> DataFrame:
    def get_table_origins(table: Dimension | Fact) -> DataFrame:
        if isinstance(table, Dimension):
            df = all_versions(warehouse, table)
            id_col = table.business_key
            extra_cols = ["valid_from AS extract_date", "string(NULL) AS reject_reason"]
        else:
            df = read_fact_with_rejects(warehouse, table)
            id_col = table.grain
            extra_cols = ["extract_date", "reject_reason"]
        names = [
            f"'{table.name}' AS table_name",
            f"'{_get_upstream_sources(table)[0]}' AS source_name",
        ]
        return df.selectExpr(
            *names, f"string({id_col}) AS record_id", "run_number", *extra_cols
        )

    return union_by_name(map(get_table_origins, tables))


def _get_return_origins(warehouse: Warehouse) -> DataFrame:
    """Get the lineage of each return used to calculate the growth of an accepted investment."""
    name = INVESTMENT_RETURNS.name
    table = warehouse.table(received_layout(INVESTMENT_RETURNS))
    sources = Sources(warehouse.spark, (DataFrameStore({name: table.read()}),))
    returns_df = reported_returns(sources, "run_number", "extract_date")
    accepted_df = accepted_rows(warehouse, INVESTMENT).select("investment_id")
    return lookup(returns_df, accepted_df, "investment_id", "semi").withColumns(
        {"table_name": lit(INVESTMENT.name), "source_name": lit(name)}
    )


def _join_on_delivery(df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Join on the delivery key, using a struct so the investments' null extract dates match."""
    join_key = struct(*_DELIVERY_KEY)
    lookup_df = deliveries_df.withColumn("delivery", join_key).drop(*_DELIVERY_KEY)
    return lookup(df.withColumn("delivery", join_key), lookup_df, "delivery").drop(
        "delivery"
    )
