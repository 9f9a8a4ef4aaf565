import re

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from coverhouse.llm import jobs, merkle, mixing
from coverhouse.llm.corpus import with_storage_position, read_table, tokenizer_file
from coverhouse.storage import files
from coverhouse.storage.scratch import materialize
from tests.compare import records, values
from tests.llm.made_up import EDGE_CASE_TEXTS, table
from tests.llm.test_jaccard import reference_links


def test_each_stage_produces_expected_output(spark, delivered, documents):
    docs = read_table(spark, delivered, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, delivered))
        outputs[name] = records(docs)
    filtered, deduped, redacted = (
        {row["doc_id"]: row["text"] for row in outputs[name]}
        for name in ("quality", "near_duplicates", "secrets")
    )

    accepted_df = jobs.quality_scores(spark, delivered).where("predicted = 1")
    assert sorted(filtered) == values(accepted_df, "doc_id") and len(filtered) < len(
        documents
    )
    linked_ids = {doc_id for pair in reference_links(filtered) for doc_id in pair}
    assert (
        linked_ids
        and filtered.keys() - linked_ids <= deduped.keys()
        and not reference_links(deduped)
    )
    find_secret = re.compile("[0-9a-f]{40}").search
    assert all(
        (text != redacted[doc_id]) == bool(find_secret(text))
        for doc_id, text in deduped.items()
    )
    assert not any(map(find_secret, redacted.values()))

    mixed_ids = sorted(row["doc_id"] for row in outputs["mixing"])
    assert len(mixed_ids) > len(set(mixed_ids)) and set(mixed_ids) < redacted.keys()
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_file(jobs.PIECE_MODEL)))
    decoded = sorted(
        (row["doc_id"], tokenizer.decode(row["ids"])) for row in outputs["encoding"]
    )
    assert decoded == sorted((row["doc_id"], row["text"]) for row in outputs["mixing"])
    truncated = [
        row for row in outputs["mixing"] if row["text"] != redacted[row["doc_id"]]
    ]
    assert len(truncated) == len({row["source"] for row in truncated})
    assert all(redacted[row["doc_id"]].startswith(row["text"]) for row in truncated)


@pytest.fixture
def odd_rows(spark, docs, delivered, documents):
    """Return a function that runs a stage on edge-case rows.

    The input has the edge-case texts (ids from 0), a password, and a high-quality text that
    appears twice with the same id and once with a null id.
    """
    labels_df = read_table(spark, delivered, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    good_id = values(labels_df, "doc_id")[0]
    good_text = next(row["text"] for row in documents if row["doc_id"] == good_id)
    # The password is a dummy value for this test.
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "password=hunter22"),
        *[(100, good_text)] * 2,
        (None, good_text),
    ]

    def run_stage(stage, *columns):
        result_df = stage(spark, docs(rows), delivered)
        assert (
            stage is corpus_pipeline.encode_documents
            or result_df.dtypes == docs([]).dtypes
        )
        return rows, values(result_df, *columns)

    return run_stage


def test_quality_stage_drops_empty_and_junk_rows_and_keeps_good_rows(odd_rows):
    _, retained_ids = odd_rows(corpus_pipeline.drop_low_quality, "doc_id")
    assert retained_ids[-3:] == [100, 100, None]
    assert not {0, 1, EDGE_CASE_TEXTS.index("a" * 30_000)} & set(retained_ids)


def test_dedup_stage_collapses_blank_and_duplicate_rows_and_keeps_null_ids(odd_rows):
    _, retained_ids = odd_rows(corpus_pipeline.drop_near_duplicates, "doc_id")
    assert retained_ids == [0, 5, *range(7, len(EDGE_CASE_TEXTS)), 50, 100, None]


def test_secrets_stage_keeps_all_rows_and_redacts_only_secrets(odd_rows):
    rows, actual = odd_rows(corpus_pipeline.redact_secrets, "doc_id", "text")
    redacted = {
        EDGE_CASE_TEXTS.index("a" * 30_000): "[REDACTED]",
        50: "password=[REDACTED]",
    }
    assert actual == [(doc_id, redacted.get(doc_id, text)) for doc_id, text in rows]


def test_mixing_stage_keeps_all_non_blank_rows_of_single_source(odd_rows):
    rows, actual = odd_rows(corpus_pipeline.mix_sources, "doc_id", "text")
    assert actual == [row for row in rows if (row[1] or "").split()]


def test_encoding_stage_numbers_and_encodes_every_row(odd_rows):
    rows, encoded = odd_rows(
        corpus_pipeline.encode_documents, "position", "doc_id", "ids"
    )
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_file(jobs.PIECE_MODEL)))
    assert encoded == [
        (position, doc_id, tokenizer.encode(text or "", add_bos=True, add_eos=True))
        for position, (doc_id, text) in enumerate(rows)
    ]


def test_part_files_are_ordered_numerically_not_lexicographically(spark, tmp_path):
    names = ["00007-a-c999", "00007-a-c1000", "20000-a-c000", "100000-a-c000"]
    for index, name in enumerate(names):
        rows = table("documents", [(2 * index,), (2 * index + 1,)])
        pq.write_table(rows, tmp_path / f"part-{name}.snappy.parquet")
    numbered_df = with_storage_position(spark.read.parquet(str(tmp_path)))
    assert values(numbered_df, "position", "doc_id") == [*enumerate(range(8))]


def test_intermediate_files_are_deleted_after_next_stage_writes(
    spark, corpus, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def stage(spark, docs, corpus_dir):
        input_paths.append(docs.inputFiles()[0])
        exists_by_stage.append([files.exists(spark, path) for path in input_paths])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", stage)] * 3)
    assert values(corpus_pipeline.run(spark, corpus(documents=[(1, "a")])), "text") == [
        "a"
    ]
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [files.exists(spark, path) for path in input_paths] == [True, False, False]


def test_encoding_preserves_curriculum_order(spark, delivered, like_a_cluster):
    docs = read_table(spark, delivered, "documents")
    samples = values(
        mixing.plan_mix(docs, jobs.CURRICULUM), "explode(positions)", "doc_id"
    )
    mixed_df = materialize(corpus_pipeline.mix_sources(spark, docs, delivered))
    assert len(mixed_df.inputFiles()) > 1
    encoded_df = corpus_pipeline.encode_documents(spark, mixed_df, delivered)
    assert values(encoded_df, "position", "doc_id") == [
        *enumerate(row[1] for row in sorted(samples))
    ]


def test_empty_corpus_passes_through_all_stages(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).isEmpty()


def test_native_sql_operators_use_no_python_udfs(spark, delivered, capsys):
    docs = read_table(spark, delivered, "documents")
    merkle.compute_fingerprints(docs).explain()
    corpus_pipeline.redact_secrets(spark, docs, delivered).explain()
    assert "Exchange" not in (narrow_plans := capsys.readouterr().out)
    corpus_pipeline.mix_sources(spark, docs, delivered).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian", narrow_plans + capsys.readouterr().out
    )
