"""A common interface for reading source tables from any store."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coverhouse.operators.records import get_latest_per_key
from coverhouse.operators.screens import flag_possible_duplicates
from coverhouse.session import run_concurrently
from coverhouse.sources.schemas import MASTER_TABLES, SOURCE_TABLES, DeliveryMode
from coverhouse.sources.stores import DataFrameStore, ParquetFolder, Store
from coverhouse.storage.files import TemporaryFolder
from coverhouse.storage.scratch import get_checkpoint_dir

# Columns that identify the delivery a row came from.
LINEAGE_COLUMNS = {"extract_date": "date", "run_number": "int"}


class MissingSourceError(LookupError):
    """Raised when no store contains a table. Missing tables are never treated as empty."""

    def __init__(self, message: str, tables: Iterable[str] = ()):
        super().__init__(message)
        self.tables = tuple(tables)


class DeduplicationMode(Enum):
    """Strategy for handling duplicates in reads that return one row per id."""

    GROUPED = "all rows are grouped, in one scan"
    SCREENED = "only rows whose id may repeat are grouped, so most rows are not shuffled for it"
    KEPT = "they are left to the caller, who groups by id anyway"


@dataclass(frozen=True)
class Sources:
    """A view of the source tables, each read from the first of `stores` that contains it.

    `after` (exclusive) and `through` (inclusive) filter rows by extract date. `run_number`
    identifies the refresh that ingested them, if any.
    """

    spark: SparkSession
    stores: tuple[Store, ...]
    after: date | None = None
    through: date | None = None
    run_number: int | None = None
    copies: DeduplicationMode = DeduplicationMode.GROUPED

    def delivered(
        self, after: date | None = None, through: date | None = None
    ) -> Sources:
        """Return a view limited to the intersection of the current and given date ranges."""
        return replace(
            self,
            after=max(filter(None, (self.after, after)), default=None),
            through=min(filter(None, (self.through, through)), default=None),
        )

    def batches(self, cutoffs: Iterable[date]) -> list[Sources]:
        """Split deliveries into one batch ending at each cutoff and a final batch for the rest."""
        end_dates = sorted(cutoffs)
        return [
            self.delivered(*period)
            for period in zip([None, *end_dates], [*end_dates, None])
        ]

    def without_extracts_of(self, day: date) -> Sources:
        """Return a view that excludes one day's master table extracts to simulate late arrival."""
        available = [table.name for table in MASTER_TABLES if self.locate(table.name)]
        filtered = {
            name: self.read(name).filter(col("extract_date") != day)
            for name in available
        }
        return replace(self, stores=(DataFrameStore(filtered), *self.stores))

    def locate(self, name: str) -> Store | None:
        return next(
            (store for store in self.stores if store.has(self.spark, name)), None
        )

    def require(self, names: Iterable[str], non_empty: bool = False) -> None:
        """Raise an error listing any missing tables, plus empty ones if `non_empty` is set."""

        def is_unavailable(name: str) -> bool:
            return self.locate(name) is None or (
                non_empty and self.read(name).isEmpty()
            )

        if unavailable := sorted(filter(is_unavailable, set(names))):
            reason = "Missing or empty" if non_empty else "Missing"
            raise MissingSourceError(
                f"{reason} source tables: {', '.join(unavailable)}", unavailable
            )

    @contextmanager
    def landed(self, names: Iterable[str]) -> Iterator[Sources]:
        """Yield this view with database and CSV tables staged as temporary Parquet files.

        Each table is fetched and parsed once, so all loads in a run see the same snapshot.
        """
        to_land = [name for name in names if self.locate(name).needs_landing]
        with TemporaryFolder(self.spark, get_checkpoint_dir(self.spark)) as folder:
            landing = ParquetFolder(folder)
            steps = [
                partial(self.read(name).write.parquet, landing.path(name))
                for name in to_land
            ]
            run_concurrently(self.spark, steps)
            yield replace(self, stores=(landing, *self.stores)) if to_land else self

    def read(self, name: str) -> DataFrame:
        """Read all rows in the view's date range, including duplicates and older extracts."""
        store = self.locate(name)
        if store is None:
            raise MissingSourceError(f"Missing source table: {name}", [name])
        table = SOURCE_TABLES[name]
        rows = store.read(self.spark, table)
        if self.after and "extract_date" in table.columns:
            rows = rows.filter(col("extract_date") > self.after)
        if self.through and "extract_date" in table.columns:
            rows = rows.filter(col("extract_date") <= self.through)
        return rows

    def traced(self, name: str) -> DataFrame:
        """Read a table and add any missing `LINEAGE_COLUMNS`, preserving existing ones."""
        rows = self.read(name)
        defaults = {"run_number": self.run_number}
        missing = {
            c: dtype for c, dtype in LINEAGE_COLUMNS.items() if c not in rows.columns
        }
        return rows.withColumns(
            {c: lit(defaults.get(c)).cast(dtype) for c, dtype in missing.items()}
        )

    def records(self, name: str, *columns: str) -> DataFrame:
        """Return the latest record per id, with the id and the given data or lineage columns."""
        table = SOURCE_TABLES[name]
        rows = self._offering(name, columns)
        if table.delivery is DeliveryMode.VERSIONS and columns:
            return get_latest_per_key(rows, table.id_column, columns)
        rows = rows.select(table.id_column, *columns)
        if table.delivery is DeliveryMode.ONCE:
            return rows
        return self._without_copies(name, rows, _deduplicate_deliveries)

    def extract(self, name: str, day: date, *columns: str) -> DataFrame:
        """Return one row per id from the given day's extract."""
        rows = self._offering(name, columns).filter(col("extract_date") == day)
        rows = rows.select(SOURCE_TABLES[name].id_column, *columns)
        return self._without_copies(name, rows, lambda df: df.distinct())

    def _without_copies(
        self, name: str, rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Deduplicate rows according to the configured `DeduplicationMode`.

        `SCREENED` scans the table three times, so it only suits wide rows in a fast, stable store.
        """
        if self.copies is DeduplicationMode.KEPT:
            return rows
        is_narrow = len(rows.columns) <= 2
        if (
            self.copies is DeduplicationMode.GROUPED
            or is_narrow
            or self.locate(name).needs_landing
        ):
            return deduplicate(rows)
        flagged = flag_possible_duplicates(rows, [SOURCE_TABLES[name].id_column])
        unique = flagged.filter("NOT may_repeat").select(rows.columns)
        return deduplicate(
            flagged.filter("may_repeat").select(rows.columns)
        ).unionByName(unique)

    def _offering(self, name: str, columns: Iterable[str]) -> DataFrame:
        return self.traced(name) if "run_number" in columns else self.read(name)


def _deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    """Deduplicate on the data columns, keeping the maximum of each lineage column present."""
    if lineage_aggs := [
        F.max(c).alias(c) for c in rows.columns if c in LINEAGE_COLUMNS
    ]:
        return rows.groupBy(rows.drop(*LINEAGE_COLUMNS).columns).agg(*lineage_aggs)
    return rows.distinct()


SourceLocation = str | os.PathLike | Sources


def open_sources(spark: SparkSession, source: SourceLocation) -> Sources:
    """Return an existing `Sources` unchanged, or create one from a folder of Parquet tables."""
    if isinstance(source, Sources):
        return source
    return Sources(spark, (ParquetFolder(os.fspath(source)),))
