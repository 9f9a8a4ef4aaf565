import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from coverhouse.llm.fragments import RaggedArray
from coverhouse.llm.jobs import ranked_documents
from coverhouse.llm.lexical_search import LexicalSearch
from coverhouse.llm.score_tiles import TopKAccumulator, TermMatrix, exact_product
from coverhouse.plain_sql import load_statement
from tests.compare import assert_tables_equal, values
from tests.llm.made_up import EDGE_CASE_TEXTS, frame, words

COLUMNS = ("item_id", "rank", "doc_id", "score")


def run_reference_sql(corpus_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(load_statement("ranked_documents")))


def reference_ranking(items, documents, top, k1_tenths=20, b_percent=50):
    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    term_counts = [
        (doc_id, count_terms(text)) for doc_id, text in documents if count_terms(text)
    ]
    n_docs = len(term_counts)
    total_terms = sum(tf.total() for _, tf in term_counts)
    doc_freq = Counter(term for _, tf in term_counts for term in tf)

    def bm25_score(query_terms, tf):
        length_norm = 100 - b_percent + b_percent * tf.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))
            for term in query_terms & tf.keys()
        )

    for item_id, text in items:
        query_terms = count_terms(text).keys()
        scored = sorted(
            (-bm25_score(query_terms, tf), doc_id is None, doc_id)
            for doc_id, tf in term_counts
        )
        top_hits = [
            (doc_id, -neg_score) for neg_score, _, doc_id in scored[:top] if neg_score
        ]
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1))


def test_corpus_matches_reference_sql(spark, delivered):
    assert_tables_equal(
        ranked_documents(spark, delivered), run_reference_sql(delivered)
    )


def test_edge_cases_match_reference(spark, corpus):
    documents = [*enumerate(EDGE_CASE_TEXTS), (5, "one"), (None, "one")]
    documents += [(-(2**63), "ONE"), (90, "É é_É")]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (40, "É unheard"),
        (41, "unheard"),
        (None, "One, two"),
    ]
    corpus_dir = corpus(
        documents=documents, benchmark=[*items, (5, "one"), (5, "a lesser text")]
    )
    ranked_df = ranked_documents(spark, corpus_dir)
    assert values(ranked_df, *COLUMNS) == [*reference_ranking(items, documents, 50)]
    assert_tables_equal(ranked_df, run_reference_sql(corpus_dir))


@pytest.mark.parametrize(
    "items, texts",
    [([], ["a"]), (["a"], []), ([None, "?"], ["a"]), (["a"], [None, "?"])],
    ids=str,
)
def test_empty_queries_or_documents_match_reference_sql(spark, corpus, items, texts):
    corpus_dir = corpus(benchmark=[*enumerate(items)], documents=[*enumerate(texts)])
    assert_tables_equal(
        ranked_documents(spark, corpus_dir), run_reference_sql(corpus_dir)
    )


def test_small_blocks_and_tiles_preserve_ranking_with_many_ties(
    spark, docs, like_a_cluster
):
    rng = random.Random(12)
    texts = [" ".join(words(rng, rng.randint(1, 30))) for _ in range(400)] + [
        "ba de"
    ] * 200
    documents = [*zip(rng.sample(range(10_000), len(texts)), texts)]
    items = [*enumerate(["ba", *(" ".join(words(rng, 6)) for _ in range(20))])]
    scoring_params = dict(top=7, k1_tenths=12, b_percent=75)
    size_params = dict(
        block_bytes=1_500, items_per_tile=3, documents_per_tile=16, terms_per_tile=4
    )
    search = LexicalSearch(**scoring_params, **size_params)
    ranked_df = search.rank(frame(spark, "benchmark", items), docs(documents))
    assert values(ranked_df, *COLUMNS) == [
        *reference_ranking(items, documents, **scoring_params)
    ]


def test_term_in_every_document_of_large_corpus_returns_no_hits(spark, docs):
    ranked_df = LexicalSearch().rank(
        frame(spark, "benchmark", [(0, "the")]), docs(["the"] * 600)
    )
    assert ranked_df.isEmpty()


def test_product_is_exact_beyond_double_precision():
    rng = np.random.default_rng(13)
    terms = RaggedArray(np.arange(5_000), np.array([0, 5_000]))
    left, right = (rng.integers(2**22, 2**23, 5_000) for _ in range(2))
    expected = sum(map(math.prod, zip(left.tolist(), right.tolist())))
    assert int(float(expected)) != expected
    assert (
        exact_product(TermMatrix(terms, left), TermMatrix(terms, right), 5_000).item()
        == expected
    )


def test_top_k_breaks_ties_by_lowest_id_across_tiles():
    top_k = TopKAccumulator(n_items=1, top=2)
    for doc_ids in ([None, 8, 9], [7, 6, 1], [None, 2]):
        top_k.offer(np.full((1, len(doc_ids)), 5), pa.array(doc_ids, pa.int64()))
    assert top_k.table["doc_id"].to_pylist() == [1, 2]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="top of 1 or more"):
        LexicalSearch(b_percent=101)
