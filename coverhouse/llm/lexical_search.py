"""Ranked lexical search: score every document for every query with exact integer BM25.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Let N be
the number of documents with terms, L their total term count, df a term's document frequency, and
tf its frequency in a document of n terms:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    norm   = 100 - b_percent + (b_percent * n * N) div L
    impact = (1000000000 * tf) div (1000 * tf + k1_tenths * norm)

The score is the sum of weight times impact over a query's distinct terms. Queries (items) are
processed in blocks of bounded size. For each block, one scan counts its terms in every document,
and Spark aggregates the corpus statistics. Tasks then multiply dense tiles of query weights by
dense tiles of impacts, and only their top-k documents are shuffled. Terms that occur in every
document and large groups of duplicates incur no extra cost.

Every document row counts, even with a duplicate or null `doc_id`. Ties are broken by `doc_id`,
nulls last. Queries are deduplicated by `item_id`, treating nulls as one key and keeping the maximum
text. A null or empty text has no terms, so it never matches as either a query or a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from coverhouse.llm.corpus import text_or_empty, select_texts
from coverhouse.llm.fragments import (
    RaggedArray,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from coverhouse.llm.score_tiles import TopKAccumulator, TermMatrix, exact_product
from coverhouse.llm.tasks import map_partitions, map_slices
from coverhouse.operators.ordered import RunningAggregate, add_preceding_aggregates
from coverhouse.session import create_literal_df
from coverhouse.storage.scratch import new_scratch_dir, staged

_HITS_SCHEMA = "item_id long, doc_id long, score long"
_BYTES_PER_HIT = 24
# Each query's hits from all tasks are pre-merged in this many buckets before the final merge.
_MERGE_PARTS = 256
# Lowercases term bytes and maps all other bytes to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms and the index of the text each term came from."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    token_lists = pc.ascii_split_whitespace(
        to_binary_array(normalized, offsets).view(pa.large_string())
    )
    tokens = token_lists.flatten().view(pa.large_binary())
    is_term = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_term),
        pc.list_parent_indices(token_lists).to_numpy()[is_term],
    )


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, TermMatrix]:
    """Return each text's total term count and its term frequencies over the vocabulary."""
    terms, text_indices = _tokenize(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
    lengths = np.bincount(text_indices, minlength=len(texts))
    return lengths, TermMatrix(RaggedArray(pairs & 0xFFFFFFFF, offsets), counts)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries and the corpus statistics needed to score them."""

    item_ids: pa.Array
    terms: RaggedArray
    weights: np.ndarray
    n_documents: int
    n_terms: int


@dataclass(frozen=True)
class LexicalSearch:
    """Finds the `top` documents for each query. `k1_tenths` and `b_percent` are BM25's k1 and b.

    A query block's texts and hits take at most `block_bytes`, plus one query. This bounds all
    collected and broadcast data. The other sizes bound the tiles; none affects the result.
    """

    top: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    block_bytes: int = 16 << 20
    items_per_tile: int = 256
    documents_per_tile: int = 512
    terms_per_tile: int = 2_048

    def __post_init__(self):
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "A search needs a top of 1 or more, k1 from 0 and b from 0 to 100%."
            )

    def rank(self, queries: DataFrame, docs: DataFrame) -> DataFrame:
        """Return `item_id`, 1-based `rank`, `doc_id` and `score` for top hits scoring above 0."""
        spark = docs.sparkSession
        texts = select_texts(docs)
        hit_dirs = [self._search(block, texts) for block in self._blocks(queries)]
        reader = spark.read.schema(_HITS_SCHEMA)
        hits = (
            reader.parquet(*hit_dirs)
            if hit_dirs
            else create_literal_df(spark, [], _HITS_SCHEMA)
        )
        return self._best(hits).select("item_id", "rank", "doc_id", "score")

    def _blocks(self, queries: DataFrame) -> Iterator[pa.Table]:
        unique_queries = queries.groupBy(
            col("item_id").cast("long").alias("item_id")
        ).agg(F.max(text_or_empty()).alias("text"), lit(0).alias("whole"))
        running_bytes = RunningAggregate.sum(
            octet_length("text").cast("long") + self.top * _BYTES_PER_HIT
        )
        with_offsets = add_preceding_aggregates(
            unique_queries, "whole", ["item_id"], {"place": running_bytes}
        )
        with staged(
            with_offsets.withColumn("block", expr(f"place div {self.block_bytes}"))
        ) as staged_queries:
            for (block_id,) in staged_queries.select("block").distinct().collect():
                yield staged_queries.filter(col("block") == block_id).select(
                    "item_id", "text"
                ).toArrow()

    def _search(self, queries: pa.Table, texts: DataFrame) -> str:
        """Write a bounded superset of each query's top hits and return the output directory."""
        spark = texts.sparkSession
        item_ids, query_texts = (column.combine_chunks() for column in queries.columns)
        distinct_terms = _tokenize(query_texts)[0].unique()
        _, query_terms = _count_terms(query_texts, distinct_terms)
        vocabulary = spark.sparkContext.broadcast(distinct_terms)

        def count_batch_terms(batch: pa.RecordBatch):
            lengths, term_freqs = _count_terms(batch["text"], vocabulary.value)
            counts = RaggedArray(term_freqs.values, term_freqs.terms.offsets)
            return (
                batch["doc_id"],
                lengths,
                term_freqs.terms.as_lists(),
                counts.as_lists(),
            )

        schema = "doc_id long, length long, terms array<int>, counts array<int>"
        output_dir = new_scratch_dir(spark, "hits")
        with staged(
            map_slices(texts, count_batch_terms, schema).filter("length > 0")
        ) as term_counts:
            statistics = _compute_corpus_stats(term_counts, len(distinct_terms))
            block = spark.sparkContext.broadcast(
                _QueryBlock(item_ids, query_terms.terms, *statistics)
            )
            hits = map_partitions(
                term_counts, partial(self._best_of_task, block), _HITS_SCHEMA
            )
            salt = pmod(xxhash64("doc_id"), lit(_MERGE_PARTS))
            self._best(hits, salt).drop("rank").write.parquet(output_dir)
        vocabulary.destroy()
        block.destroy()
        return output_dir

    def _best_of_task(
        self, broadcast_block: Broadcast, batches: Iterator[pa.RecordBatch]
    ):
        block: _QueryBlock = broadcast_block.value
        query_indices = np.arange(len(block.item_ids))
        tiles = []
        for chunk in np.split(
            query_indices, query_indices[self.items_per_tile :: self.items_per_tile]
        ):
            terms = block.terms.take(chunk)
            weights = TermMatrix(terms, block.weights[terms.values])
            tiles.append(
                (
                    block.item_ids.take(chunk),
                    weights,
                    TopKAccumulator(len(chunk), self.top),
                )
            )
        for batch in batches:
            for documents in pa.table(batch).to_batches(self.documents_per_tile):
                impacts = self._impacts(documents, block)
                for _, weights, top_k in tiles:
                    scores = exact_product(weights, impacts, self.terms_per_tile)
                    top_k.offer(scores, documents["doc_id"])
        for item_ids, _, top_k in tiles:
            query_rows, doc_ids, scores = top_k.table.columns
            yield item_ids.take(query_rows), doc_ids, scores

    def _impacts(self, documents: pa.RecordBatch, block: _QueryBlock) -> TermMatrix:
        terms, counts = (
            RaggedArray.from_lists(documents[name]) for name in ("terms", "counts")
        )
        # Use Python integers, because this product can overflow 64 bits on a very large corpus.
        scaled = (
            documents["length"].to_numpy().astype(object)
            * self.b_percent
            * block.n_documents
        )
        norms = (100 - self.b_percent + scaled // block.n_terms).astype(np.int64)
        tf = counts.values.astype(np.int64)
        damping = self.k1_tenths * norms[terms.row_of_values()]
        return TermMatrix(terms, 1_000_000_000 * tf // (1_000 * tf + damping))

    def _best(self, hits: DataFrame, *partition_columns: Column) -> DataFrame:
        order = desc("score"), asc_nulls_last("doc_id")
        rank = row_number().over(
            Window.partitionBy("item_id", *partition_columns).orderBy(*order)
        )
        return hits.withColumn("rank", rank).filter(col("rank") <= self.top)


def _compute_corpus_stats(
    term_counts: DataFrame, vocabulary_size: int
) -> tuple[np.ndarray, int, int]:
    """Return the IDF weight of each term, the document count and the total term count."""
    n_documents, n_terms = term_counts.agg(count("*"), F.sum("length")).first()
    idf_ratio = lit(2.0 * n_documents + 2) / (2 * count("*") + 1)
    by_term = term_counts.select(explode("terms").alias("term")).groupBy("term")
    idf_table = by_term.agg(floor(1_000 * ln(idf_ratio)).alias("weight")).toArrow()
    weights = np.zeros(vocabulary_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights, n_documents, n_terms
