"""Helpers for reading corpus tables and normalizing them for the operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from coverhouse.storage.scratch import materialize

# Captures the partition number and per-partition file number from a Spark part file name.
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def with_text(doc: Column, text: Column, schema: StructType) -> Column:
    """Replace `text` in a document struct, and recompute `n_chars` if `schema` includes it."""
    updated = doc.withField("text", text)
    if "n_chars" not in schema.names:
        return updated
    return updated.withField("n_chars", length(text).cast(schema["n_chars"].dataType))


def deduplicate_by_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Drop rows with a null key and keep the row with the highest `order_cols` for each key.

    Keys are almost always unique, so check for duplicates first, which shuffles only the keys.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if (
        non_null_df.groupBy(key)
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return non_null_df
    max_row = max_by(struct("*"), struct(*order_cols)).alias("chosen")
    return materialize(non_null_df.groupBy(key).agg(max_row).select("chosen.*"))


def with_tiebreaker(df: DataFrame) -> DataFrame:
    """Add a unique `copy` ID. As the last sort key, it spreads ties across range partitions."""
    return materialize(df.withColumn("copy", monotonically_increasing_id()))


def with_storage_position(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and each row's `position` in the table's write order.

    Spark reads files in size order, so a sorted table loses its order unless it is recorded. Input
    that is not backed by Parquet files is first materialized in its current order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        file_path = metadata["file_path"].alias("file")
        df = docs.select(
            "doc_id", "text", file_path, metadata["row_index"].alias("place")
        )
    except AnalysisException:
        return with_storage_position(materialize(docs.select("doc_id", "text")))
    part_numbers = [
        regexp_extract("file", _PART_FILE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    ]
    # The unpartitioned window and the broadcast hold only one row per task that wrote a file.
    row_count = F.max("place") + 1
    offset = F.sum(row_count).over(Window.orderBy(*part_numbers, "file")) - row_count
    file_offsets = (
        df.groupBy("file")
        .agg(offset.alias("base"))
        .selectExpr("xxhash64(file) AS key", "base")
    )
    with_offsets = df.join(broadcast(file_offsets), expr("xxhash64(file) = key"))
    return with_offsets.selectExpr("doc_id", "text", "base + place AS position")


def sample_by_hash(df: DataFrame, key: str, sample_size: int, n_rows: int) -> DataFrame:
    """Deterministically sample at most `sample_size` of the `n_rows` rows. Keys must be unique.

    Prefilter by hash, since a limit alone would collect `sample_size` rows from every partition.
    """
    candidates = df.filter(pmod(xxhash64(key), lit(max(1, n_rows))) < 2 * sample_size)
    return candidates.orderBy(xxhash64(key)).limit(sample_size)
