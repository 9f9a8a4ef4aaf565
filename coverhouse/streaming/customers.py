"""Maintain customer history from a stream of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coverhouse.plans.dimensions import CUSTOMER, merge_deliveries
from coverhouse.sources.schemas import POLICYHOLDERS
from coverhouse.storage.table import Warehouse
from coverhouse.streaming.arrivals import Feed

SUPERSEDED_EXTRACTS = CUSTOMER.overtaken


def merge_customer_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge a batch into the customer dimension. It may contain multiple or partial extracts."""
    merge_deliveries(warehouse, CUSTOMER, batch)


CUSTOMER_FEED = Feed(
    "customers",
    POLICYHOLDERS,
    [*POLICYHOLDERS.columns],
    merge_customer_batch,
    in_date_order=True,
)
