"""The working folder where a job stores its outputs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from coverhouse.sources.catalog import SourceLocation, Sources, open_sources
from coverhouse.storage.scratch import new_scratch_dir
from coverhouse.storage.table import Warehouse


@dataclass(frozen=True)
class Workspace:
    sources: Sources
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, source: SourceLocation, folder: str | None
    ) -> Workspace:
        return cls(open_sources(spark, source), folder or new_scratch_dir(spark, "job"))

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.sources.spark, f"{self.folder}/warehouse")

    @property
    def exports(self) -> str:
        return f"{self.folder}/dashboards"
