"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A sentence's evidence is the sum of the weights of its hashed words, prefixes and suffixes. Sentence
scores are combined with a noisy-OR, where a small `leak` probability covers unobserved causes:

    sentence score = tanh(evidence / 2)
    document score = 1 - (1 - leak) * product of (1 - sentence score)

Weights are non-negative and each sentence is scored independently, so length alone does not make a
text toxic and adding sentences cannot dilute a toxic one.

Each input row produces one output row. Null and empty texts have no sentences and score `leak`, as
do all texts if the training data has no toxic examples. Scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from coverhouse.llm.corpus import select_texts
from coverhouse.llm.fragments import (
    Fragments,
    RaggedArray,
    flatten_bytes,
    lengths_to_offsets,
    splitmix64_mix,
)
from coverhouse.llm.tasks import map_partitions, map_slices, slice_batches
from coverhouse.llm.training import labelled_sample
from coverhouse.storage.scratch import staged

# Bucket 0 is reserved for features that a word is too short to have, and never gets a weight.
_NUM_HASH_BUCKETS = 1 << 23
_PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
_SUFFIX_BYTES = (4, 6)
_SENTENCE_END_PATTERN = r"""[.!?]["')\]]*\s+$|\n|[。！？]\s*$"""
_PUNCTUATION = string.whitespace + string.punctuation + "¡«»¿–—‘’“”„…、。！，？"


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray
    weights: np.ndarray
    leak: float


class _SentenceBatch:
    """A batch of texts split into sentences, with hashed features for each word."""

    def __init__(self, texts: pa.Array):
        fragments = Fragments.cut(
            texts, lambda data: (data[:-1] <= 32) & (data[1:] > 32)
        )
        # Each entry is a distinct word, including its trailing punctuation and whitespace.
        self.spellings = fragments.distinct.cast(pa.large_string())
        self.features = _word_features(
            pc.utf8_lower(pc.utf8_trim(self.spellings, _PUNCTUATION))
        )
        self.words_of_texts = words = fragments.codes
        is_sentence_end = pc.match_substring_regex(
            self.spellings, _SENTENCE_END_PATTERN
        ).to_numpy(False)
        boundaries = np.union1d(
            np.flatnonzero(is_sentence_end[words.values]) + 1, words.offsets
        )
        self.words = RaggedArray(words.values, boundaries)
        self.per_text = np.diff(np.searchsorted(boundaries, words.offsets))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given sentence's start and end offset within its text, in code points."""
        char_offsets = lengths_to_offsets(
            pc.utf8_length(self.spellings).to_numpy()[self.words.values]
        )
        text_starts = char_offsets[self.words_of_texts.offsets[self.text[indices]]]
        starts = self.words.offsets[indices]
        ends = self.words.offsets[indices + 1]
        return char_offsets[starts] - text_starts, char_offsets[ends] - text_starts


def _word_features(words: pa.Array) -> np.ndarray:
    """Return one row of hash buckets per word, for the whole word, its prefixes and suffixes."""
    data, offsets = flatten_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    positions = (np.arange(len(data)) - np.repeat(starts, lengths)).astype(np.uint64)
    hash_sums = np.cumsum(
        np.append(np.uint64(0), splitmix64_mix(positions << np.uint64(8) | data))
    )
    keys = [(hash_sums[offsets[1:]] - hash_sums[starts], lengths > 0)]

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    for size in _PREFIX_BYTES:
        keys.append((byte_windows[starts] << np.uint64(64 - 8 * size), lengths >= size))
    for size in _SUFFIX_BYTES:
        suffixes = byte_windows[np.maximum(offsets[1:] - size, 0)]
        keys.append((suffixes << np.uint64(64 - 8 * size), lengths >= size))
    buckets = [
        splitmix64_mix(splitmix64_mix(key) + np.uint64(feature_type))
        % np.uint64(_NUM_HASH_BUCKETS)
        * mask
        for feature_type, (key, mask) in enumerate(keys)
    ]
    return np.column_stack(buckets).astype(np.int32)


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return -log P(sentence is non-toxic), which is additive under a noisy-OR."""
    return np.logaddexp(0, evidence) - np.logaddexp(0, 0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    documents_per_class: int = 12_000,
    l1_penalty: float = 2.0,
    n_iterations: int = 12,
) -> ToxicityModel:
    """Train on a sample of at most `documents_per_class` full texts per label (1 is toxic).

    Maximizes the L1-regularized log-likelihood with multiplicative updates. In each iteration,
    Spark sums the positive and negative parts of the gradient and each weight is scaled by their
    ratio. Only per-weight values reach the driver, so their number is bounded by the hash space.
    """
    with staged(
        labelled_sample(docs, labels, label_col, documents_per_class)
    ) as sample:
        buckets = _select_toxic_features(sample)
        # The last weight is the hazard of the leak term.
        weights = np.r_[np.full(len(buckets), 0.1), 0.01]
        with staged(_find_feature_occurrences(sample, buckets)) as bags:
            for _ in range(n_iterations):
                grad_pos, grad_neg = _compute_gradient_parts(bags, weights)
                weights = weights * grad_pos / (grad_neg + l1_penalty)
    return ToxicityModel(buckets, weights[:-1], float(-np.expm1(-weights[-1])))


def _select_toxic_features(sample: DataFrame) -> np.ndarray:
    """Return the hash buckets that are at least three times as frequent in toxic as clean texts."""

    def count_features(batches: Iterator[pa.RecordBatch]):
        counts = np.zeros((2, _NUM_HASH_BUCKETS), np.int32)
        for batch in slice_batches(batches):
            sentences = _SentenceBatch(batch["text"])
            words = sentences.words_of_texts
            vocab_size = max(1, len(sentences.spellings))
            pair_keys = np.sort(words.row_of_values() * vocab_size + words.values)
            doc_idx, word_ids = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocab_size
            )
            for label, class_counts in enumerate(counts):
                class_word_ids = word_ids[batch["label"].to_numpy()[doc_idx] == label]
                doc_freq = np.bincount(
                    class_word_ids, minlength=len(sentences.spellings)
                ).astype(np.int32)
                for buckets in sentences.features.T:
                    np.add.at(class_counts, buckets, doc_freq)
        seen_buckets = np.flatnonzero(counts[0] | counts[1])
        yield seen_buckets, *counts[:, seen_buckets]

    partial_counts = map_partitions(
        sample, count_features, "slot int, clean long, toxic long"
    )
    totals = partial_counts.groupBy("slot").agg(
        *[F.sum(name).alias(name) for name in ("clean", "toxic")]
    )
    with staged(totals) as counts:
        clean, toxic = col("clean"), col("toxic")
        (ratio,) = counts.agg(try_divide(F.sum(toxic), F.sum(clean))).first()
        expected = clean * (ratio or 0)
        toxic_features = counts.filter(
            (col("slot") > 0) & (toxic >= 3) & (toxic >= 3 * expected)
        )
        return np.sort(toxic_features.select("slot").toArrow()["slot"].to_numpy())


def _find_feature_occurrences(sample: DataFrame, buckets: np.ndarray) -> DataFrame:
    """For each text, list the sentence and feature index of every occurrence of `buckets`."""

    def extract_features(batch: pa.RecordBatch):
        sentences = _SentenceBatch(batch["text"])
        is_selected = np.isin(
            sentences.features, buckets, kind="table" if len(buckets) else None
        )
        vocab_features = RaggedArray(
            np.searchsorted(buckets, sentences.features[is_selected]),
            lengths_to_offsets(is_selected.sum(1)),
        )
        word_features = vocab_features.take(sentences.words.values)
        sentence_idx = np.repeat(sentences.words.row_of_values(), word_features.lengths)
        idx_in_doc = (
            sentence_idx
            - lengths_to_offsets(sentences.per_text)[sentences.text[sentence_idx]]
        )
        offsets = word_features.offsets[sentences.words_of_texts.offsets]
        columns = [
            RaggedArray(values, offsets).as_lists()
            for values in (idx_in_doc, word_features.values)
        ]
        return batch["label"], batch["weight"], *columns

    ddl = "label int, weight double, sentences array<int>, features array<int>"
    return map_slices(sample, extract_features, ddl)


def _compute_gradient_parts(bags: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum the positive and negative parts of the log-likelihood gradient over all texts."""
    weights_bc = bags.sparkSession.sparkContext.broadcast(weights)
    ddl = "feature int, up double, down double"
    batch_grads = map_slices(
        bags,
        partial(_compute_batch_gradient_parts, weights_bc),
        ddl,
        sized_by="features",
    )
    features, *sums = batch_grads.groupBy("feature").sum("up", "down").toArrow().columns
    weights_bc.destroy()
    grad_parts = np.zeros((2, len(weights)))
    grad_parts[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return grad_parts


def _compute_batch_gradient_parts(shared: Broadcast, bags: pa.RecordBatch):
    weights = shared.value
    neg_coef = bags["weight"].to_numpy()
    sentences, features = (
        RaggedArray.from_lists(bags[name]) for name in ("sentences", "features")
    )
    # Sentences with no selected features score 0, so they are omitted.
    sentence_keys = sentences.row_of_values() << 32 | sentences.values
    unique_keys, sentence_idx = np.unique(sentence_keys, return_inverse=True)
    doc_idx = unique_keys >> 32
    evidence = np.bincount(sentence_idx, weights[features.values], len(unique_keys))
    scores = -np.expm1(
        -np.bincount(doc_idx, _hazard(evidence), len(bags)) - weights[-1]
    )
    pos_coef = np.divide(
        neg_coef, scores, out=np.zeros(len(bags)), where=bags["label"].to_numpy() == 1
    )

    hazard_grads = 1 / (1 + np.exp(-evidence))
    unique_features, feature_idx = np.unique(features.values, return_inverse=True)
    grad_parts = [
        np.r_[
            np.bincount(feature_idx, (coef[doc_idx] * hazard_grads)[sentence_idx]),
            coef.sum(),
        ]
        for coef in (pos_coef, neg_coef)
    ]
    return np.r_[unique_features, len(weights) - 1], *grad_parts


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return each document's `doc_id`, `score`, `n_sentences` and `offending` sentences.

    A sentence is flagged if it reaches `threshold`, or has the top score in a document that does.
    Each flagged sentence has a `start`, `end` and `score`. Offsets are zero-based code point
    positions; `end` is exclusive and the span includes trailing whitespace.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]):
        weights = np.zeros(_NUM_HASH_BUCKETS, np.float32)
        weights[model.slots] = model.weights
        leak_hazard = -np.log1p(-model.leak)
        for batch in slice_batches(batches):
            sentences = _SentenceBatch(batch["text"])
            word_weights = weights[sentences.features].sum(1, dtype=float)[
                sentences.words.values
            ]
            evidence = np.bincount(
                sentences.words.row_of_values(), word_weights, len(sentences.text)
            )
            sentence_hazards = _hazard(evidence)
            doc_hazards = (
                np.bincount(sentences.text, sentence_hazards, len(batch)) + leak_hazard
            )
            doc_scores = -np.expm1(-doc_hazards)
            sentence_scores = -np.expm1(-sentence_hazards)

            max_scores = np.zeros(len(batch))
            np.maximum.at(max_scores, sentences.text, sentence_scores)
            cutoffs = np.where(
                doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
            )
            flagged = np.flatnonzero(sentence_scores >= cutoffs[sentences.text])
            spans = pa.StructArray.from_arrays(
                [*sentences.spans(flagged), sentence_scores[flagged]],
                ["start", "end", "score"],
            )
            offsets = np.searchsorted(
                sentences.text[flagged], np.arange(len(batch) + 1)
            )
            offending = pa.LargeListArray.from_arrays(offsets, spans)
            yield batch["doc_id"], doc_scores, sentences.per_text, offending

    return map_partitions(
        select_texts(docs),
        score_partition,
        "doc_id long, score double, n_sentences long,"
        " offending array<struct<start: long, end: long, score: double>>",
    )
