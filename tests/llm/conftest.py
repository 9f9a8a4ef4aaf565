from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import frame, write_corpus


@pytest.fixture(scope="session")
def documents(delivered) -> list[dict]:
    return pq.read_table(f"{delivered}/documents.parquet").to_pylist()


@pytest.fixture
def docs(spark):
    """Return a factory for documents DataFrames.

    It accepts texts, which are numbered from 0, or (doc_id, text, source) tuples.
    """

    def create_documents_df(rows):
        rows_with_ids = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
        ]
        return frame(spark, "documents", rows_with_ids)

    return create_documents_df


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes a corpus directory from lists of tuples, keyed by table name."""
    return lambda **rows_by_table: write_corpus(
        tmp_path_factory.mktemp("corpus"), rows_by_table
    )
