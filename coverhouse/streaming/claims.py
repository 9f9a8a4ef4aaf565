"""Maintain the latest state of each claim from out-of-order change records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from coverhouse.functions.insurance import claim_outcome
from coverhouse.operators.merges import apply_inserts_and_deletes, scan_matching_rows
from coverhouse.operators.records import get_latest_per_key
from coverhouse.sources.schemas import CLAIMS
from coverhouse.storage.scratch import staged
from coverhouse.storage.table import TableSpec, Warehouse
from coverhouse.streaming.arrivals import Feed

_STATE_COLUMNS = (
    "policy_id",
    "claim_date",
    "claim_type",
    "claim_amount",
    "approved_amount",
    "status",
)
_CHANGE_COLUMNS = (*_STATE_COLUMNS, "decision_date", "extract_date")

# Partitioned by the month of the last change, so settled claims stay in cold partitions that later
# batches do not rewrite.
CLAIM_STATES = TableSpec(
    "claim_states",
    {
        **CLAIMS.types_of("claim_id", *_STATE_COLUMNS),
        "processing_days": "int",
        "rejection_flag": "boolean",
        "paid_flag": "boolean",
        "extract_date": "date",
        "changed_in": "date",
    },
    partition_by="changed_in",
    rebalance=True,
    sort_by="claim_id",
)


def upsert_claim_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert each claim's latest record in the batch, unless the stored one is at least as recent."""
    table = warehouse.table(CLAIM_STATES)
    base_version = table.version()
    latest_df = get_latest_per_key(batch, "claim_id", _CHANGE_COLUMNS).withColumns(
        {**claim_outcome(), "changed_in": trunc("extract_date", "month")}
    )
    if not base_version.loads_by_partition:
        table.append(latest_df)
        return
    existing_df = scan_matching_rows(
        table.read(), [batch.select("claim_id")]
    ).selectExpr("claim_id", "struct(extract_date, changed_in) AS stored")
    joined_df = latest_df.join(existing_df, "claim_id", "left")
    with staged(
        joined_df.filter("stored IS NULL OR stored.extract_date < extract_date")
    ) as upserts_df:
        deletes_df = upserts_df.filter("stored IS NOT NULL").select(
            "claim_id", "stored.changed_in"
        )
        apply_inserts_and_deletes(table, upserts_df, deletes_df, base_version)


CLAIM_FEED = Feed("claims", CLAIMS, ("claim_id", *_CHANGE_COLUMNS), upsert_claim_batch)
