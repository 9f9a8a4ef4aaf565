"""Versioned outputs that each run fully replaces, such as backups, models and check results.

Each run writes a numbered subfolder (a generation), which becomes current once it is complete.
Overwriting in place would delete the old output before the new one exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coverhouse.storage import files
from coverhouse.storage.scratch import write_and_reread

_PREFIX = "generation-"
_MARKER = "_COMPLETE"


def _list_generations(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in files.list_directory(spark, folder) if name.startswith(_PREFIX)
    ]


@contextmanager
def new_generation(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the next generation's path and mark it complete if the block succeeds."""
    latest = max(
        (int(name.removeprefix(_PREFIX)) for name in _list_generations(spark, folder)),
        default=0,
    )
    path = f"{folder}/{_PREFIX}{latest + 1:06d}"
    yield path
    files.create_text(spark, f"{path}/{_MARKER}", "")


def get_latest_generation(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete generation, or `folder` if it is unversioned."""
    generations = _list_generations(spark, folder)
    if not generations:
        return folder
    for name in reversed(generations):
        if files.exists(spark, f"{folder}/{name}/{_MARKER}"):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"No run has finished writing {folder}")


def write_generation(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as a new generation under `folder` and read it back."""
    with new_generation(df.sparkSession, folder) as path:
        return write_and_reread(df, path)


def read_latest_generation(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(get_latest_generation(spark, folder))
