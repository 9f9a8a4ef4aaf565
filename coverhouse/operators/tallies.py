"""Row metrics collected during a write, which avoids a second scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class WriteMetrics:
    """Sums of numeric or boolean columns, and the maximum key (`greatest`), for a single write.

    Call `watch` after the last shuffle. Spark counts each task in a job's final stage once, but
    double-counts earlier tasks that are rerun after an executor is lost.
    """

    def __init__(self, key: str, counts: Mapping[str, Column]):
        self._observation = Observation()
        sums = [F.sum(value.cast("long")).alias(name) for name, value in counts.items()]
        self._measures = [F.max(key).alias("greatest"), *sums]

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, *self._measures)

    def added_to(self, previous: Mapping) -> dict:
        """Merge the observed metrics with `previous` metrics. Blocks until the write finishes."""
        observed = self._observation.get
        max_keys = {observed.pop("greatest"), previous.get("greatest")} - {None}
        sums = {
            name: previous.get(name, 0) + (count or 0)
            for name, count in observed.items()
        }
        return sums | {"greatest": max(max_keys, default=None)}
