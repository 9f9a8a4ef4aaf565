import hashlib
import json
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverhouse.llm import byte_pairs
from coverhouse.llm.byte_pairs import BytePairCodec
from coverhouse.llm.corpus import tokenizer_file
from coverhouse.llm.fragments import RaggedArray
from coverhouse.llm.jobs import BYTE_TOKENIZER, encode_byte_pairs
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [*"astdm'.,1½ \n\té\u00a0\u2003\u3000\x85\x1c漢😀", "'re", "'ll"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|end"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def file():
    return tokenizer_file(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(str(file))


@pytest.fixture(scope="module")
def codec(file):
    return BytePairCodec(file.read_text("utf-8"))


@pytest.fixture(scope="module")
def without_pattern(file):
    """Return a codec and reference tokenizer with the pre-tokenizer regex disabled.

    The vocabulary is unchanged, but plain text is split only at forced boundaries.
    """
    config = json.loads(file.read_text("utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    return BytePairCodec(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


def assert_encodings_match(codec, tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).as_lists().to_pylist() == expected


def reference_digests(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        yield doc_id, len(ids), *[
            hashlib.sha256(payload).hexdigest() for payload in payloads
        ]


def test_corpus_encoding_matches_reference(spark, delivered, documents, library):
    expected = reference_digests(
        library, [(row["doc_id"], row["text"]) for row in documents]
    )
    actual_df = encode_byte_pairs(spark, delivered)
    assert values(actual_df, *actual_df.columns) == sorted(expected)


def test_edge_case_rows_match_reference(spark, corpus, library):
    rows = [(-1, "twice"), (-1, "twice"), *enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    actual_df = encode_byte_pairs(spark, corpus(documents=rows))
    assert values(actual_df, *actual_df.columns) == [*reference_digests(library, rows)]
    assert encode_byte_pairs(spark, corpus()).isEmpty()


def test_encode_decode_round_trip(docs, file):
    decoded_df = byte_pairs.decode(byte_pairs.encode(docs(EDGE_CASE_TEXTS), file), file)
    assert values(decoded_df, "doc_id", "text") == [
        *enumerate(text or "" for text in EDGE_CASE_TEXTS)
    ]


def test_decode_skips_null_and_unknown_ids(spark, file):
    rows = [(0, None), (1, []), (2, [64, None, -1, 50_257, 2**31 - 1, 65])]
    decoded_df = byte_pairs.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), file
    )
    assert values(decoded_df, "doc_id", "text") == [(0, ""), (1, ""), (2, "ab")]


def test_invalid_utf8_becomes_replacement_character(spark, file):
    df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert values(byte_pairs.encode_and_decode(df, file), "decoded") == ["a\ufffdb"]


def test_special_tokens_can_be_encoded_as_text(docs, file):
    tokenizer = Tokenizer.from_file(str(file))
    text = "a <|endoftext|>'s"
    tokenizer.encode_special_tokens = True
    encoded_df = byte_pairs.encode(docs([text]), file, special_tokens_as_text=True)
    assert values(encoded_df, "ids") == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_rejects_unsupported_tokenizer(docs):
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        byte_pairs.encode(docs([]), tokenizer_file("word_bpe_49k.json"))


def test_splits_word_at_byte_pair_absent_from_vocabulary(codec, library):
    assert not any("qZ" in token for token in library.get_vocab())
    assert codec.split(pa.array([" IraqZone"])).distinct.to_pylist() == [
        b" Iraq",
        b"Zone",
    ]


@settings(deadline=None, max_examples=600)
@given(TEXTS)
def test_arbitrary_texts_match_reference(codec, library, without_pattern, texts):
    assert_encodings_match(codec, library, texts)
    assert_encodings_match(*without_pattern, texts)


def test_tokens_do_not_cross_document_boundaries(codec, library):
    assert_encodings_match(
        codec, library, ["it'", "s  ", "a<|endof", "text|>", "", "'l", "l"]
    )


def test_sampled_unicode_characters_match_reference(codec, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 61),
    ]
    assert_encodings_match(
        codec, library, [f"a{chr(n)}'s  {chr(n)}1" for n in code_points]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300) | st.just(50_256)))
def test_decoding_arbitrary_ids_matches_reference(codec, library, ids):
    (text,) = codec.decode(
        RaggedArray.from_lists(pa.array([ids], pa.list_(pa.int32())))
    )
    assert text == library.decode(ids, skip_special_tokens=False)
