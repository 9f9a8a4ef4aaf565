"""Jobs that run the operators on a corpus folder with production settings.

The folder contains the Parquet tables `documents`, `labels`, `pages`, `embeddings`, `benchmark` and
`conversations`. Each job processes its entire table and returns digests instead of large outputs.
Archives and token files are written to a new `target` folder, or to shared scratch space by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from coverhouse.llm import (
    byte_pairs,
    capture_index,
    mixing,
    pieces,
    quality,
    secret_scan,
    toxicity,
    warc,
)
from coverhouse.llm.conversation_repair import repair_segments, repaired_turns
from coverhouse.llm.corpus import read_table, tokenizer_file
from coverhouse.llm.jaccard import JaccardJoin
from coverhouse.llm.lexical_search import LexicalSearch
from coverhouse.llm.merkle import compute_fingerprints
from coverhouse.llm.token_files import read_token_files, write_token_files
from coverhouse.llm.training import is_held_out
from coverhouse.llm.vector_dedup import VectorDedup
from coverhouse.storage.scratch import materialize, new_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
# Weights at the start and end of training: decreasing, constant and increasing (means 1, 2 and 3).
CURRICULUM = mixing.round_robin_schedules([(1.5, 0.5), (2, 2), (1, 5)])


def archive_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Archive and index all pages, then summarize the records read back through the index."""
    target = target or new_scratch_dir(spark, "archives")
    captures = warc.write_archives(read_table(spark, folder, "pages"), target)
    index = capture_index.build_index(captures, f"{target}/index")
    records = warc.fetch_records(capture_index.index_entries(index), target)
    payload_metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": warc.payload_digest(col("payload")),
    }
    record_summaries = materialize(records.withColumns(payload_metrics).drop("payload"))
    history_columns = [
        "url_key",
        "timestamp",
        "position",
        "capture_number",
        "n_captures",
    ]
    histories = capture_index.capture_histories(index).select(
        "archive", "offset", *history_columns
    )
    return (
        warc.resolve_revisits(record_summaries, [*payload_metrics])
        .join(histories, ["archive", "offset"])
        .select(
            "page_id", *payload_metrics, "record_type", "refers_to", *history_columns
        )
    )


def encode_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode all documents with SentencePiece, and hash both results."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizers)
    return _summarize_round_trips(
        pieces.encode_and_decode(read_table(spark, folder, "documents"), model_path)
    )


def encode_byte_pairs(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode all documents with byte-level BPE, and hash both results."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizers)
    return _summarize_round_trips(
        byte_pairs.encode_and_decode(
            read_table(spark, folder, "documents"), tokenizer_path
        )
    )


def _summarize_round_trips(round_trips: DataFrame) -> DataFrame:
    return round_trips.select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's Merkle tree, used to locate edits in later versions."""
    return compute_fingerprints(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, using five-word shingles."""
    return JaccardJoin().classes(read_table(spark, folder, "documents"))


def export_token_files(
    spark: SparkSession,
    folder: str,
    tokenizers: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write all documents to flat token files and return each document's location and checksum."""
    target = target or new_scratch_dir(spark, "tokens")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizers)
    write_token_files(
        read_table(spark, folder, "documents"), target, tokenizer_path, END_ID
    )
    stored_tokens = read_token_files(spark, target, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the labels, score all documents and list their toxic sentences."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(docs, training_labels(spark, folder))
    scored = toxicity.score_toxicity(docs, model, TOXICITY_THRESHOLD)
    formatted = scored.withColumn(
        "offending", _format_spans(col("offending"), "start", "end")
    )
    return _with_prediction(formatted, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model on the labels and score all documents."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_quality_model(docs, training_labels(spark, folder))
    return _with_prediction(quality.score_quality(docs, model), QUALITY_THRESHOLD)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Order the documents by the curriculum and count the words sampled from each."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = materialize(mixing.plan_mix(docs, CURRICULUM))
    return mixing.count_sampled_words(plan, mixing.training_order(docs, plan))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets; return counts and a digest of rule matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.train_model(secret_scan.labelled_samples(docs))
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return secret_scan.scan(docs, model).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        sha2(
            _format_spans(filter_spans(*rule_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and connected component among those with the same label."""
    return VectorDedup().components(read_table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, to detect benchmark contamination."""
    items, docs = (
        read_table(spark, folder, name) for name in ("benchmark", "documents")
    )
    return LexicalSearch().rank(items, docs)


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make roles alternate."""
    return repaired_turns(repair_segments(read_table(spark, folder, "conversations")))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *[span[name] for name in fields])
    )
    return array_join(formatted, ",")
