import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverhouse.llm import blobs, token_files
from coverhouse.llm.corpus import tokenizer_file
from coverhouse.llm.fragments import RaggedArray
from coverhouse.llm.jobs import BYTE_TOKENIZER, export_token_files
from coverhouse.llm.token_files import read_token_files, write_token_files
from tests.compare import records, values
from tests.llm.made_up import EDGE_CASE_TEXTS


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_library():
    return load_reference_encoder(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def by_fragments():
    return token_files.BatchEncoder(
        tokenizer_file(BYTE_TOKENIZER).read_text("utf-8"), False
    )


def test_exports_corpus_in_doc_id_order(
    spark, delivered, documents, by_library, like_a_cluster
):
    sorted_docs = sorted(documents, key=lambda row: row["doc_id"])
    encoded = [by_library(row["text"]) + [0] for row in sorted_docs]
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, start in zip(
            sorted_docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert (
        sorted(map(tuple, export_token_files(spark, delivered).collect())) == expected
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_via_spark_and_memmap(
    spark, docs, tmp_path, name, like_a_cluster
):
    rows = [(-7, "twice"), (-7, "twice"), *enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    write_token_files(docs(rows[::-1]), str(tmp_path), tokenizer_file(name), end_id=9)
    encode = load_reference_encoder(name)
    expected = [(doc_id, encode(text) + [9]) for doc_id, text in rows]
    # Files from a failed task attempt are not in the manifest and must not be read.
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"junk")

    stored_df = read_token_files(spark, str(tmp_path)).orderBy("start")
    assert [(row["doc_id"], row["ids"]) for row in records(stored_df)] == expected
    shards = records(spark.read.parquet(f"{tmp_path}/manifest").orderBy("shard"))
    memmaps = [
        np.memmap(tmp_path / f"{shard['name']}.tokens", "<u2", "r") for shard in shards
    ]
    assert len(shards) > 1
    assert np.concatenate(memmaps).tolist() == [
        token for _, ids in expected for token in ids
    ]


def test_limits_shard_size_within_single_partition(
    spark, docs, tmp_path, configure, by_library
):
    configure({"spark.sql.shuffle.partitions": "1"})
    rows = [(n, "1,2 " * (n % 40)) for n in range(300)] + [
        (300, "b " * 900),
        *[(301, "c")] * 700,
    ]
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    write_token_files(
        docs(rows), str(tmp_path), tokenizer_path, end_id=0, shard_bytes=1_000
    )
    shards = records(spark.read.parquet(f"{tmp_path}/manifest"))
    sizes = [(tmp_path / f"{shard['name']}.tokens").stat().st_size for shard in shards]
    assert [
        shard["n_documents"] for shard, size in zip(shards, sizes) if size > 1_000
    ] == [1]
    encoded = [by_library(text) + [0] for _, text in rows]
    expected = zip(
        accumulate(map(len, encoded), initial=0), (row[0] for row in rows), encoded
    )
    assert values(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids") == [
        *expected
    ]


def test_reads_large_shard_in_small_byte_ranges(tmp_path, monkeypatch):
    path = f"file:{tmp_path}/shard"
    count = 150_000
    read_sizes = []
    tokens = RaggedArray(np.arange(60 * count).astype("<u2"), 60 * np.arange(count + 1))
    token_files._write_shard(
        path, [(pa.array([*range(100), *[None] * (count - 100)]), tokens)]
    )

    class RangeReadSpy(pa.OSFile):
        read = read_buffer = None

        def read_at(self, length, offset):
            read_sizes.append(length)
            return super().read_at(length, offset)

    monkeypatch.setattr(
        blobs, "open_for_seeking", lambda uri: RangeReadSpy(uri[len("file:") :])
    )
    _, chunks = zip(*token_files._read_shard(path, "<u2", count))
    assert np.array_equal(
        np.concatenate([ids.values for _, ids in chunks]), tokens.values
    )
    assert sum(doc_ids.null_count for doc_ids, _ in chunks) == count - 100
    assert max(read_sizes) < tokens.values.nbytes / 4


def test_supports_special_tokens_as_text_and_large_end_id(spark, docs, tmp_path):
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    write_token_files(
        docs(["<|endoftext|>"]), str(tmp_path), tokenizer_path, 70_000, True
    )
    ((*ids, end_id),) = values(read_token_files(spark, str(tmp_path)), "ids")
    assert (50256 in ids, end_id) == (False, 70_000)


def test_empty_corpus_returns_empty_export(spark, corpus):
    assert export_token_files(spark, corpus()).isEmpty()


EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"as'.,1 \n\té\u00a0\u2003\u3000\x85漢", "<|endoftext|>"])
)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text() | EDGE_CASE_FRAGMENTS.map("".join), min_size=1, max_size=3))
def test_fragment_encoding_matches_reference_tokenizer(by_fragments, by_library, texts):
    assert by_fragments(pa.array(texts)).as_lists().to_pylist() == [
        *map(by_library, texts)
    ]
