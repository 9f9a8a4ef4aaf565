"""Stream sales activities into their fact table, quarantining invalid rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from coverhouse.plans.facts import SALES_ACTIVITY
from coverhouse.plans.incremental import append_new_to_fact
from coverhouse.sources.catalog import Sources
from coverhouse.sources.schemas import SALES_ACTIVITIES
from coverhouse.sources.stores import DataFrameStore
from coverhouse.storage.table import Warehouse
from coverhouse.streaming.arrivals import Feed


def build_sales_feed(run_date: date | Callable[[], date]) -> Feed:
    """Build a feed that validates each batch against the current dimensions and stamps `run_date`.

    For a stream that runs past midnight, pass a callable, which is evaluated for each batch.
    """

    def append_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        batch_sources = Sources(
            warehouse.spark, (DataFrameStore({SALES_ACTIVITIES.name: batch}),)
        )
        batch_date = run_date() if callable(run_date) else run_date
        append_new_to_fact(warehouse, batch_sources, SALES_ACTIVITY, batch_date)
        warehouse.table(SALES_ACTIVITY.layout).compact()

    columns = [name for name in SALES_ACTIVITIES.columns if name != "notes"]
    return Feed("sales", SALES_ACTIVITIES, columns, append_batch)
