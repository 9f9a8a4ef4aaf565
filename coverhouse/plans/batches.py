"""Batch IDs and audit timestamps, derived from the business date so reruns write identical rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, timestamp_add

from coverhouse.functions import ColumnOrName, as_column

# Start hour of each layer in the nightly schedule.
DIMENSION_HOUR = 1
FACT_HOUR = 2


@dataclass(frozen=True)
class BatchStamp:
    prefix: str
    hour: int

    def batch_id(self, date_col: ColumnOrName) -> Column:
        """Return the batch ID for a business date, e.g. CUST_LOAD_20250709_010000."""
        return date_format(date_col, f"'{self.prefix}_'yyyyMMdd'_{self.hour:02d}0000'")

    def time(self, date_col: ColumnOrName) -> Column:
        return timestamp_add(
            "HOUR", lit(self.hour), as_column(date_col).cast("timestamp_ntz")
        )
