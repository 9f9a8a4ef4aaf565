import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from coverhouse.llm import pieces
from coverhouse.llm.corpus import tokenizer_file
from coverhouse.llm.fragments import RaggedArray
from coverhouse.llm.jobs import PIECE_MODEL, encode_pieces
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model), add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec(model):
    return pieces.PieceCodec(model.read_bytes())


def test_merges_lowest_cost_pair_first_and_leftmost_on_tie():
    assert pieces.merge_by_agenda("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert pieces.merge_by_agenda("aaaaa", {"aa": 1, "aaaa": 2}) == ["aaaa", "a"]
    assert pieces.merge_by_agenda("", {}) == []


def test_corpus_digests_match_sentencepiece(spark, delivered, documents, library):
    expected = [
        (
            row["doc_id"],
            len(ids := library.encode(row["text"] or "")),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(library.decode(ids).encode()).hexdigest(),
        )
        for row in documents
    ]
    assert sorted(map(tuple, encode_pieces(spark, delivered).collect())) == sorted(
        expected
    )


def test_encodes_and_decodes_edge_cases(docs, model, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (5, "one"), (None, "no id")]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    encoded_df = pieces.encode(docs(rows), model)
    assert values(encoded_df, "doc_id", "ids") == expected
    decoded = values(pieces.decode(encoded_df, model), "doc_id", "text")
    assert decoded == [(doc_id, library.decode(ids)) for doc_id, ids in expected]


def test_handles_empty_input_and_null_token_ids(spark, docs, model):
    assert pieces.encode(docs([]), model).isEmpty()
    assert values(pieces.encode(docs([""]), model, begin=False, end=False), "ids") == [
        []
    ]
    null_ids_df = spark.sql(
        "VALUES (1L, NULL), (2L, array(264, NULL)) AS t(doc_id, ids)"
    )
    assert values(pieces.decode(null_ids_df, model), "text") == ["", "a"]


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("the ▁\n.é\0", max_size=60), min_size=1, max_size=4)
)
def test_encode_matches_sentencepiece_for_any_text(codec, library, texts):
    assert codec.encode(pa.array(texts)).as_lists().to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 172, 198, 229, 259, 264, 28705, 28708]),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_any_ids(codec, library, ids):
    assert codec.decode(RaggedArray.from_lists(pa.array([[1], ids]))) == [
        "",
        library.decode(ids),
    ]


def test_incorrect_merge_raises_mismatch_error(model, monkeypatch):
    monkeypatch.setattr(pieces, "merge_by_agenda", lambda fragment, costs: [*fragment])
    with pytest.raises(pieces.PieceMismatchError):
        pieces.PieceCodec(model.read_bytes()).encode(pa.array(["", "the second text"]))
