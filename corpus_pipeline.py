"""Preprocessing pipeline that turns raw documents into token IDs in training order.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the document schema. See the operators in `coverhouse.llm`
for how nulls, duplicate rows and empty input are handled.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from coverhouse.llm import jobs, mixing, pieces, quality, secret_scan
from coverhouse.llm.corpus import with_storage_position, read_table, tokenizer_file
from coverhouse.llm.jaccard import JaccardJoin
from coverhouse.storage.scratch import materialize, staged


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's labelled documents."""
    training_df = read_table(spark, sf_dir, "documents")
    model = quality.train_quality_model(
        training_df, jobs.training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, model, jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each group."""
    return JaccardJoin().deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder, leaving other rows unchanged."""
    model = secret_scan.train_model(secret_scan.labelled_samples(docs))
    return secret_scan.redact(docs, model)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target and sort documents into training order.

    A source's last sample is truncated only if whole documents would miss its target by over 0.5%.
    """
    ordered_df = mixing.training_order(docs, mixing.plan_mix(docs, jobs.CURRICULUM))
    return ordered_df.select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training `position` and SentencePiece `ids` of each document occurrence."""
    model = tokenizer_file(jobs.PIECE_MODEL)
    encoded_df = pieces.encode(
        with_storage_position(docs), model, keep=("position", "doc_id")
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, staging intermediate results as Parquet.

    A stage's files are deleted as soon as the next stage has written its output.
    """
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    for stage in intermediate_stages:
        with cleanup_stack.pop_all():
            docs = cleanup_stack.enter_context(staged(stage(spark, docs, sf_dir)))
    with cleanup_stack:
        return materialize(final_stage(spark, docs, sf_dir))
