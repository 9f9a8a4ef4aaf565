"""Synthetic corpus tables for tests. They contain no real text, addresses or keys."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_COLUMNS = {
    "documents": dict(
        doc_id=pa.int64(), text=pa.string(), source=pa.string(), n_chars=pa.int64()
    ),
    "labels": dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()),
    "pages": dict(
        page_id=pa.int64(), url=pa.string(), html=pa.string(), seen=pa.timestamp("us")
    ),
    "embeddings": dict(
        vec_id=pa.int64(), embedding=pa.list_(pa.float32()), label=pa.int32()
    ),
    "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    "conversations": dict(
        conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string()
    ),
}
# Added to every table to expose name collisions with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = """
    id node score size spans ids tree digest payload page original row new word weight turn
    content cell bucket position identity document target before copies _range
    rank terms length block place copy segment symbols cost audit fault rows key
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n\n",
    "one",
    "one",
    "  two  spaces   and\ttabs \r\n then a line \n",
    "it's 1,000.50 -- isn't it? 'll 'S",
    "é combining e\u0301, no\u00a0break \u00a0 \u2003 wide\u3000 \n\u0085 next",
    "漢字とかな。😀 emoji 👩\u200d👩\u200d👧 \U0010ffff",
    "null\0byte \x1c \x7f � \ufeff",
    "▁marks ▁▁ <s> </s> <unk> <0x41> a<|endoftext|>b <|endoftext|> c",
    " " * 70 + "x" + " " * 37,
    "a" * 30_000,
    "A very long text, of many lines.\n" * 20_000,
]


def table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted columns with nulls."""
    columns = _COLUMNS[name]
    extra_columns = [
        column for column in CONFLICTING_COLUMN_NAMES if column not in columns
    ]
    schema = pa.schema(columns | dict.fromkeys(extra_columns, pa.string()))
    records = [
        dict(zip(columns, row)) | dict.fromkeys(extra_columns, "mine") for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_corpus(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every corpus table as Parquet. Tables missing from `rows_by_table` are empty."""
    for name in _COLUMNS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba de ki lo mu na pe ri so tu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        f"{' '.join(words(rng, 9)).capitalize()}." for _ in range(num_sentences)
    )
