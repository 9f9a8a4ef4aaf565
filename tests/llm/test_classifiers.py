import math
import random
import re
import string
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import expr, length

from coverhouse.llm import quality, toxicity
from coverhouse.llm.jobs import quality_scores, toxicity_scores
from coverhouse.llm.training import collect_within_budget, labelled_sample
from tests.compare import assert_tables_equal, records, values
from tests.llm.made_up import EDGE_CASE_TEXTS, frame, generate_prose

JOBS = {"quality": (quality_scores, 0.7), "toxic": (toxicity_scores, 0.3)}
SCORE_COLUMNS = ("doc_id", "score")
# A synthetic insult used as toxic test data.
INSULT = "You grobnik, such a zorflax!"


def make_labelled_corpus(count: int) -> dict:
    """Generate documents and labels. Every third text is low quality and every fifth is toxic."""
    rng, documents, labels = random.Random(6), [], []
    for doc_id in range(count):
        is_good = doc_id % 3 > 0
        is_toxic = doc_id % 5 == 0
        prefix = generate_prose(rng, 4)
        suffix = generate_prose(rng, rng.randint(1, 30))
        text = " ".join([prefix, *[INSULT] * is_toxic, suffix])
        documents.append(
            (doc_id, text if is_good else text.upper().replace(" ", " $$$ "))
        )
        labels.append((doc_id, int(is_good), int(is_toxic)))
    return {"documents": documents, "labels": labels}


@pytest.fixture(scope="module")
def training_tables(spark):
    return [
        frame(spark, name, rows) for name, rows in make_labelled_corpus(300).items()
    ]


@pytest.mark.parametrize("label, rare", [("quality", 0), ("toxic", 1)])
def test_held_out_precision_and_recall_are_high(spark, data_root, label, rare):
    corpus_dir = str(data_root / "sf0.1")
    scored_df = JOBS[label][0](spark, corpus_dir).filter("held_out")
    joined_df = scored_df.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    outcomes = values(joined_df, f"{label} = {rare}", f"predicted = {rare}")
    true_positives = outcomes.count((True, True))
    assert true_positives / (true_positives + outcomes.count((True, False))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((False, True))) >= 0.9


@pytest.mark.parametrize("label", JOBS)
def test_scores_edge_cases_without_leaking_held_out_labels(spark, corpus, label):
    job, threshold = JOBS[label]
    documents, labels = make_labelled_corpus(90).values()
    documents += [*enumerate(EDGE_CASE_TEXTS, 100), documents[1], (None, "no id")]
    labels += [(n, n % 2, None) for n in range(100, 110)] + [
        (None, 1, 1),
        (999, 0, 1),
        labels[1],
    ]

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2

    scored = job(spark, corpus(documents=documents, labels=labels)).toArrow()
    assert len(scored) == len(documents)
    for row in records(scored):
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
        assert row["held_out"] == is_held_out(row["doc_id"])
        assert row["doc_id"] not in (100, 101) or not row["predicted"]
    corrupted_labels = [
        (row[0], 0, 1) if is_held_out(row[0]) else row for row in labels
    ]
    assert_tables_equal(
        job(spark, corpus(documents=documents, labels=corrupted_labels)), scored
    )


@pytest.mark.parametrize("label", JOBS)
@pytest.mark.parametrize(
    "labels", [[], [(0, 0, 0)], [(0, 1, 1)], [(0, 0, 0), (1, 1, 1)]], ids=len
)
def test_scores_are_valid_with_insufficient_labels(spark, corpus, label, labels):
    scored_df = JOBS[label][0](
        spark, corpus(documents=[(0, "a"), (1, "b c")], labels=labels)
    )
    assert [0 <= score <= 1 for score in values(scored_df, "score")] == [True, True]


@pytest.mark.parametrize("label", JOBS)
def test_empty_corpus_returns_no_scores(spark, corpus, label):
    assert JOBS[label][0](spark, corpus()).isEmpty()


def test_sample_is_capped_per_class_and_reweighted(training_tables):
    sample_df = labelled_sample(*training_tables, "toxic", per_class=30)
    assert values(sample_df, "label", "weight") == [(0, 8)] * 30 + [(1, 2)] * 30


def test_oversized_text_does_not_exhaust_sample_budget(spark):
    rows = [("x" * size, 1, 1.0, rank) for rank, size in enumerate([990, *[10] * 199])]
    sample_df = spark.createDataFrame(
        rows, "text string, label int, weight double, turn long"
    )
    collected = collect_within_budget(sample_df, length("text"), per_class=1_000)
    assert collected["turn"].to_pylist() == [*range(1, 101)]
    assert set(collected["weight"].to_pylist()) == {2}


def test_locates_toxic_span_even_at_end_of_long_text(docs, training_tables):
    model = toxicity.train_toxicity_model(*training_tables)
    rng = random.Random(7)
    short = generate_prose(rng, 3)
    long = generate_prose(rng, 9_000)
    texts = [f"😀 {short}\n{INSULT} {short}", f"{long} {INSULT}", long]
    scored = records(toxicity.score_toxicity(docs(texts), model).orderBy("doc_id"))
    flagged_sentences = [
        [text[span["start"] : span["end"]].strip() for span in row["offending"]]
        for text, row in zip(texts, scored)
    ]
    assert flagged_sentences == [[INSULT], [INSULT], []]


def test_document_score_is_noisy_or_of_sentence_scores(docs, training_tables):
    model = toxicity.train_toxicity_model(*training_tables)
    (row,) = records(
        toxicity.score_toxicity(docs(["Ba de. Such lo!\nKi"]), model, threshold=0)
    )
    non_toxic_prob = math.prod(1 - sentence["score"] for sentence in row["offending"])
    assert row["n_sentences"] == len(row["offending"]) == 3
    assert row["score"] == pytest.approx(1 - non_toxic_prob * (1 - model.leak))


def test_toxicity_scores_match_python_reference(spark, docs, delivered, documents):
    tables = (
        spark.read.parquet(f"{delivered}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(*tables)
    weights = dict(zip(model.slots, model.weights))

    @cache
    def word_weight(word):
        (feature_ids,) = toxicity._word_features(
            pa.array([word.strip(string.punctuation).lower()])
        )
        return sum(weights.get(feature_id, 0) for feature_id in feature_ids)

    def reference_score(text):
        sentences = re.split(r"""[.!?]["')\]]*\s+|\n""", text)
        scores = [
            math.tanh(sum(map(word_weight, sentence.split())) / 2)
            for sentence in sentences
        ]
        return 1 - (1 - model.leak) * math.prod(1 - score for score in scores)

    texts = [row["text"] for row in documents[:60]]
    expected = [*map(reference_score, texts)]
    assert min(expected) < 0.1 and max(expected) > 0.9
    actual = [
        row[1]
        for row in values(toxicity.score_toxicity(docs(texts), model), *SCORE_COLUMNS)
    ]
    assert actual == pytest.approx(expected, abs=1e-6)

    padded_df = docs([text + "\nAll is well here." * 5_000 for text in texts])
    for (_, after), before in zip(
        values(toxicity.score_toxicity(padded_df, model), *SCORE_COLUMNS), actual
    ):
        assert after >= before


def test_log_likelihood_gradient_matches_finite_differences(spark):
    bags = [(1, 2.0, [0, 0, 3], [0, 1, 1]), (0, 1.0, [2, 2], [1, 1]), (1, 1.0, [], [])]

    def log_likelihood(weights):
        total = 0
        for label, sample_weight, sentences, features in bags:
            non_toxic_prob = math.exp(-weights[-1])
            for sentence in set(sentences):
                weight_sum = sum(
                    weights[f] for n, f in zip(sentences, features) if n == sentence
                )
                non_toxic_prob *= 1 - math.tanh(weight_sum / 2)
            total += sample_weight * math.log(
                1 - non_toxic_prob if label else non_toxic_prob
            )
        return total

    schema = "label int, weight double, sentences array<int>, features array<int>"
    positive, negative = toxicity._compute_gradient_parts(
        spark.createDataFrame(bags, schema), params := np.array([0.7, 0.2, 0.05])
    )
    expected = [
        (log_likelihood(params + step) - log_likelihood(params)) / 1e-7
        for step in 1e-7 * np.eye(3)
    ]
    assert positive - negative == pytest.approx(expected, rel=1e-4)


def test_quality_scores_match_zstandard_reference(docs, training_tables):
    model = quality.train_quality_model(*training_tables)

    def compressed_size(chunk, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return len(
            zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False).compress(chunk)
        )

    def reference_margin_and_score(data):
        n_chunks = math.ceil(len(data) / 1_024)
        bytes_saved = 0
        for n in range(n_chunks):
            chunk = data[len(data) * n // n_chunks : len(data) * (n + 1) // n_chunks]
            bytes_saved += compressed_size(
                chunk, model.bad_dictionary
            ) - compressed_size(chunk, model.good_dictionary)
        margin = (bytes_saved + 100 * model.typical_margin) / (len(data) + 100)
        return margin, np.interp(margin, model.margins, model.scores) if data else 0

    good_text = generate_prose(random.Random(16), 70)
    texts = [*EDGE_CASE_TEXTS[:-1], good_text, good_text.upper().replace(" ", " $$$ ")]
    actual = values(
        quality.score_quality(docs(texts), model), "doc_id", "margin", "score"
    )
    assert actual == [
        (n, *reference_margin_and_score((text or "").encode()))
        for n, text in enumerate(texts)
    ]
    assert actual[-2][2] > 0.9 and actual[-1][2] < 0.1


@pytest.mark.parametrize("bound", [12 << 20, 1 << 20], ids=["all fit", "none fits"])
def test_trains_on_very_long_low_quality_texts(spark, docs, bound):
    rng = random.Random(17)
    junk_texts = [
        generate_prose(rng, 16_000).upper().replace(" ", " $$$ ") for _ in range(4)
    ]
    docs_df = docs([*junk_texts, *(generate_prose(rng, 20) for _ in range(40))])
    labels_df = frame(spark, "labels", [(n, int(n >= 4)) for n in range(44)])
    model = quality.train_quality_model(docs_df, labels_df, bytes_per_class=bound)
    assert min(map(len, junk_texts)) > 1_280_000
    assert values(quality.filter_by_quality(docs_df, model, 0.7), "doc_id") == [
        *range(4, 44)
    ]


def test_filter_rejects_junk_after_good_prefix_and_preserves_columns(
    docs, training_tables
):
    model = quality.train_quality_model(*training_tables)
    text = generate_prose(random.Random(8), 900)
    docs_df = docs([text, text[:5_000] + text.upper().replace(" ", " $$$ "), None])
    docs_df = docs_df.withColumn(
        "seen.at", expr("array(TIMESTAMP '2025-07-09 12:00:00', NULL)")
    )
    assert_tables_equal(
        quality.filter_by_quality(docs_df, model, 0.7), docs_df.filter("doc_id = 0")
    )
