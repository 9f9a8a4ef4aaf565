"""Helpers for applying Python functions to Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from coverhouse.storage.files import create_file, qualify_path
from coverhouse.storage.scratch import new_scratch_dir

# The values of each output column, in schema order.
Columns = Sequence

SLICE_SIZE = 2 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package so executors can import it, regardless of its location on the driver."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = qualify_path(spark, f"{new_scratch_dir(spark, _PACKAGE_DIR.name)}.zip")
    create_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _make_batch_builder(
    spark: SparkSession, ddl: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def to_array(values, arrow_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    return lambda columns: pa.record_batch(
        [*map(to_array, columns, schema.types)], schema=schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through `func`."""
    to_batch = _make_batch_builder(df.sparkSession, ddl)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), ddl)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to each size-bounded slice produced by `slice_batches`."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, sized_by)), ddl
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for bounding the group size."""
    to_batch = _make_batch_builder(df.sparkSession, ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(to_batch(func(group))), ddl
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by `keys`. Either side may be empty."""
    to_batch = _make_batch_builder(left.sparkSession, ddl)
    # Re-alias the right side to avoid ambiguous columns when both sides share a source DataFrame.
    cogrouped = left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.table(to_batch(func(lhs, rhs))), ddl
    )


def memoized_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per distinct argument tuple in each batch.

    Only the argument columns are sent to Python, so other large columns are never converted.
    """
    _ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        index_by_row: dict[tuple, int] = {}
        rows = zip(*[column.to_pylist() for column in columns])
        indices = [index_by_row.setdefault(row, len(index_by_row)) for row in rows]
        return pa.array([func(*row) for row in index_by_row], arrow_type).take(
            np.array(indices, int)
        )

    return arrow_udf(evaluate_batch, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so `sized_by` holds at most `SLICE_SIZE` bytes or elements, plus one row."""
    for batch in filter(len, batches):
        column = batch[sized_by]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        sizes = length_fn(column).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_SIZE
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
            # Arrow's pool would otherwise retain freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
