"""Storage backends for source tables. Each returns a table in its declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, replace

from coverhouse.sources.schemas import SourceTable
from coverhouse.storage import files
from coverhouse.storage.generations import new_generation, get_latest_generation

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Store(Protocol):
    kind: str
    # Whether to read the source only once per run because reads are slow or the data may change.
    needs_landing: bool

    def has(self, spark: SparkSession, name: str) -> bool: ...

    def read(self, spark: SparkSession, table: SourceTable) -> DataFrame: ...


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order and cast them to their declared types."""
    return df.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()]
    )


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one `<table>.parquet` file or subfolder for each table."""

    folder: str
    kind: ClassVar[str] = "table"
    needs_landing: ClassVar[bool] = False

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, spark: SparkSession, name: str) -> bool:
        return files.exists(spark, self.path(name))

    def read(self, spark: SparkSession, table: SourceTable) -> DataFrame:
        return spark.read.schema(table.ddl).parquet(self.path(table.name))


@dataclass(frozen=True)
class CsvFolder:
    """A folder with one `<table>.csv` file or subfolder for each table.

    CSV cannot distinguish null from '', so both are read as null. Spark can split a file across
    tasks only if it has no multiline values. These are detected per table unless `multiline` is
    set, and backups are written as multiple files to keep reads parallel. For files from other
    tools, `line_ending=None` detects Unix or Windows line endings.
    """

    folder: str
    line_ending: str | None = "\n"
    multiline: bool | None = None
    rows_per_file: int = 1_000_000
    kind: ClassVar[str] = "csv"
    needs_landing: ClassVar[bool] = True

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.csv"

    def has(self, spark: SparkSession, name: str) -> bool:
        return files.exists(spark, self.path(name))

    def read(self, spark: SparkSession, table: SourceTable) -> DataFrame:
        """Read a table using the header's column order and the declared schema's types.

        A missing column, a malformed value or a header mismatch between files raises an error.
        """
        path = get_latest_generation(spark, self.path(table.name))
        multiline = (
            self._spans_lines(spark, path) if self.multiline is None else self.multiline
        )
        reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
        read = partial(reader.csv, path, lineSep=self.line_ending)
        ddl_fields = [
            f"`{name}` {table.columns.get(name, 'string')}" for name in read().columns
        ]
        return read(schema=", ".join(ddl_fields), enforceSchema=False).select(
            *table.columns
        )

    def _spans_lines(self, spark: SparkSession, path: str) -> bool:
        """Detect multiline values by checking for lines with an odd number of quotes."""
        lines_df = spark.read.text(path, lineSep=self.line_ending)
        quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
        return not lines_df.filter(quote_count % 2 == 1).isEmpty()

    def written_on(self, spark: SparkSession, name: str) -> date:
        return files.get_modified_date(
            spark, get_latest_generation(spark, self.path(name))
        )

    def write(self, df: DataFrame, name: str) -> None:
        """Overwrite a table. Readers see the previous generation until the write completes."""
        with new_generation(df.sparkSession, self.path(name)) as path:
            df.write.options(
                **CSV_WRITE_OPTIONS, maxRecordsPerFile=self.rows_per_file
            ).csv(path)


@dataclass(frozen=True)
class CatalogSchema:
    """The tables of one schema in the session's catalog."""

    schema: str
    kind: ClassVar[str] = "table"
    needs_landing: ClassVar[bool] = False

    def has(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(f"{self.schema}.{name}")

    def read(self, spark: SparkSession, table: SourceTable) -> DataFrame:
        return conform_to_schema(
            spark.table(f"{self.schema}.{table.name}"), table.columns
        )


@dataclass(frozen=True)
class DataFrameStore:
    """DataFrames keyed by table name, such as a micro-batch. No schema is enforced."""

    frames: Mapping[str, DataFrame]
    kind: ClassVar[str] = "frame"
    needs_landing: ClassVar[bool] = False

    def has(self, spark: SparkSession, name: str) -> bool:
        return name in self.frames

    def read(self, spark: SparkSession, table: SourceTable) -> DataFrame:
        return self.frames[table.name]
