"""Partitioned Parquet tables with atomic commits.

Spark writes each load to its own directory. Only after the write succeeds is a small, numbered
JSON manifest created, listing the partition directories that now make up the table:

    fact_claim/load=3f2a.../event_month=202507/part-....parquet
    fact_claim/_versions/0000000002.json

Files are never modified or deleted, so a failed load is invisible and a load can read the table
it overwrites. A commit is rejected if another writer has modified the partitions it overwrites.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property, lru_cache
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from coverhouse.session import create_literal_df
from coverhouse.storage import files

Metadata = Mapping[str, Any]
# An update that depends on the stored metadata is a callable, which is applied at commit time.
MetadataUpdate = Metadata | Callable[[Metadata], Metadata] | None


class ConflictingWriteError(RuntimeError):
    """The commit would discard another writer's rows. The table is unchanged; retry the load."""


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _format_partition_values(partitions: Iterable[object]) -> set[str]:
    """Format numbers, dates and booleans as Spark does in partition directory names."""
    return {str(value).lower() for value in partitions}


def _bloom_filter_options(column: str) -> dict[str, object]:
    """Return writer options that enable an adaptive Bloom filter on `column`.

    Parquet sizes the filter per row group, from 1 KiB up to 4 MiB for two million rows.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.001,
        f"parquet.bloom.filter.candidates.number#{column}": 13,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 4 << 20,
    }


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout. `partition_by` is a non-null number, date or boolean.

    With `rebalance`, rows are shuffled by the partition column before writing. Spark splits large
    partitions and coalesces small ones, which avoids both oversized files and many small files.
    Files are sorted by `sort_by` and have a Bloom filter on it, so key lookups can skip most row
    groups and pages. Rows with a value in a sparse (`rare`) column are clustered in the last pages.
    The `quarantine` partition is read only on request. `generated` maps derived columns to their
    SQL expressions; they are computed last to keep them out of shuffles.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str
    rebalance: bool = False
    sort_by: str | None = None
    rare: tuple[str, ...] = ()
    quarantine: object = None
    generated: Mapping[str, str] = field(default_factory=dict)
    compression: str | None = None


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot. `notes` holds loader bookmarks, committed atomically with the data."""

    number: int = 0
    loads_by_partition: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Metadata = field(default_factory=dict)


@dataclass(frozen=True)
class StagedLoad:
    """A load that has been written but not yet committed."""

    name: str = ""
    partitions: frozenset[str] = frozenset()


class Table:
    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.layout = spec
        self.folder = f"{root}/{spec.name}"
        self._known = TableVersion()
        self._last_read: TableVersion | None = None
        self._publishing = Lock()
        # Committed directories are immutable, so their file listings are safe to cache.
        self._scan = lru_cache(maxsize=4)(self._open)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(to_ddl(self.layout.columns))

    def version(self) -> TableVersion:
        """Return the latest committed version, or version 0 if the table does not exist.

        Streams commit too many versions to list. Numbers are consecutive, so an exponential
        search finds the latest in a few probes.
        """
        version = self._known
        number, step = version.number, 1
        while step:
            if files.exists(self.spark, self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > version.number:
            manifest = files.read_text(self.spark, self._version_file(number))
            version = self._known = TableVersion(**json.loads(manifest))
        return version

    def exists(self) -> bool:
        return self.version().number > 0

    def notes(self) -> Metadata:
        return self.version().notes

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self.version().loads_by_partition)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later loads do not affect it."""
        version = self._last_read = self.version()
        if partitions is None:
            partitions = version.loads_by_partition.keys() - _format_partition_values(
                [self.layout.quarantine]
            )
        return self._scan(*self._folders(version, partitions))

    def create(self) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        is_missing = not self.exists()
        if is_missing:
            self.publish(StagedLoad())
        return is_missing

    def append(self, df: DataFrame, notes: MetadataUpdate = None) -> None:
        self.publish(self.write(df), notes=notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        notes: MetadataUpdate = None,
        based_on: TableVersion | None = None,
    ) -> None:
        """Atomically truncate the given partitions (all by default) and insert `df`.

        The partitions must be unchanged since `based_on`, which defaults to the last version read.
        """
        based_on = based_on or self._last_read or self.version()
        load = self.write(df)
        self.publish(
            load,
            self.partitions() if partitions is None else partitions,
            notes,
            based_on,
        )

    def write(
        self, df: DataFrame, observe: Callable[[DataFrame], DataFrame] | None = None
    ) -> StagedLoad:
        """Stage the declared columns of `df` in a new directory that is not yet visible to readers.

        `observe` is an optional hook for observing the rows after the final shuffle.
        """
        partition_col = self.layout.partition_by
        load_id = uuid4().hex
        options = {}
        df = df.to(self.schema)
        if self.layout.rebalance:
            df = df.hint("rebalance", partition_col)
        for generated_col, sql in self.layout.generated.items():
            df = df.withColumn(generated_col, expr(sql))
        if observe:
            df = observe(df)
        if sort_key := self.layout.sort_by:
            not_null_flags = [df[column].isNotNull() for column in self.layout.rare]
            df, options = df.sortWithinPartitions(
                partition_col, *not_null_flags, sort_key
            ), _bloom_filter_options(sort_key)
        load_dir = f"{self.folder}/load={load_id}"
        writer = df.write.options(**options).partitionBy(partition_col)
        writer.parquet(load_dir, compression=self.layout.compression)
        entries = [
            entry.partition("=") for entry in files.list_directory(self.spark, load_dir)
        ]
        return StagedLoad(
            load_id,
            frozenset(value for prefix, _, value in entries if prefix == partition_col),
        )

    def publish(
        self,
        load: StagedLoad,
        overwrite_partitions: Iterable[object] = (),
        notes: MetadataUpdate = None,
        based_on: TableVersion | None = None,
    ) -> None:
        """Commit a staged load, replacing the partitions in `overwrite_partitions`."""
        overwritten = _format_partition_values(overwrite_partitions)
        with self._publishing:
            current, self._last_read = self.version(), None
            if based_on and self._folders(based_on, overwritten) != self._folders(
                current, overwritten
            ):
                raise ConflictingWriteError(
                    f"{self.layout.name} has changed since it was read"
                )
            loads = {
                p: load_ids
                for p, load_ids in current.loads_by_partition.items()
                if p not in overwritten
            }
            for partition in load.partitions:
                loads[partition] = [*loads.get(partition, []), load.name]
            metadata_updates = notes(current.notes) if callable(notes) else notes or {}
            new_version = TableVersion(
                current.number + 1, loads, {**current.notes, **metadata_updates}
            )
            if not current.number or (loads, new_version.notes) != (
                current.loads_by_partition,
                current.notes,
            ):
                manifest = json.dumps(asdict(new_version), indent=1, sort_keys=True)
                files.create_text(
                    self.spark, self._version_file(new_version.number), manifest
                )
                self._known = new_version

    def compact(self, max_loads: int = 32) -> None:
        """Rewrite partitions that appends have fragmented across more than `max_loads` loads."""
        version = self.version()
        loads = version.loads_by_partition
        if fragmented := [
            partition for partition in loads if len(loads[partition]) > max_loads
        ]:
            self.replace(self.read(fragmented), fragmented, based_on=version)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded, failed and in-progress loads for a retention job."""
        active_paths = set(self._folders(self.version(), None))
        loads = [
            name
            for name in files.list_directory(self.spark, self.folder)
            if "=" in name
        ]
        paths = [
            f"{self.folder}/{load}/{name}"
            for load in loads
            for name in files.list_directory(self.spark, f"{self.folder}/{load}")
            if "=" in name
        ]
        return [path for path in paths if path not in active_paths]

    def _open(self, *paths: str) -> DataFrame:
        ddl = to_ddl(self.layout.columns)
        if not paths:
            return create_literal_df(self.spark, [], ddl)
        reader = self.spark.read.schema(f"{ddl}, load string").option(
            "basePath", self.folder
        )
        return reader.parquet(*paths).to(self.schema)

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:010d}.json"

    def _folders(
        self, version: TableVersion, partitions: Iterable[object] | None
    ) -> list[str]:
        loads = version.loads_by_partition
        selected = (
            loads.keys()
            if partitions is None
            else loads.keys() & _format_partition_values(partitions)
        )
        return [
            f"{self.folder}/load={load_id}/{self.layout.partition_by}={partition}"
            for partition in sorted(selected)
            for load_id in loads[partition]
        ]


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        return self._tables.setdefault(spec.name, Table(self.spark, self.root, spec))
