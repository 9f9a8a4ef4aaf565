"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. A text's `margin` is the number of
bytes the good dictionary saves over the bad one, per byte of text. Texts are compressed in short
windows, because a dictionary has little effect once back-references into the text are available.
Isotonic regression, fitted on held-out texts, calibrates the margins into probabilities.

Each input row produces one output row. A null or empty text scores 0. All other texts score 1 if
the training data had no bad examples, or the same low score if it had only bad examples. Scoring
requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from coverhouse.llm.corpus import select_texts
from coverhouse.llm.tasks import map_slices
from coverhouse.llm.training import collect_within_budget, labelled_sample

_WINDOW_BYTES = 1_024
_COMPRESSION_LEVEL = 3
_FOLDS = 4
# Short texts give noisy margins, so smooth each with this many pseudo-bytes at the mean margin.
_PRIOR_BYTES = 100


@dataclass(frozen=True)
class QualityModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    typical_margin: float
    # Calibration curve: scores at increasing margins, linearly interpolated.
    margins: np.ndarray
    scores: np.ndarray

    def judge(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and margin of each text."""
        sizes = np.array([*map(len, texts)])
        savings = _bytes_saved(texts, self.good_dictionary, self.bad_dictionary)
        margins = _margins(savings, sizes, self.typical_margin)
        return np.interp(margins, self.margins, self.scores) * (sizes > 0), margins


def _split_into_windows(text: bytes) -> list[bytes]:
    n_windows = math.ceil(len(text) / _WINDOW_BYTES)
    return [
        text[len(text) * i // n_windows : len(text) * (i + 1) // n_windows]
        for i in range(n_windows)
    ]


def _train_dictionary(
    texts: Sequence[bytes], mask: np.ndarray, dict_size: int
) -> bytes:
    windows = [
        window for text in compress(texts, mask) for window in _split_into_windows(text)
    ]
    if sum(map(len, windows)) <= max(dict_size, 8 * _WINDOW_BYTES):
        return b"".join(
            windows
        )  # Small enough to use directly as a raw-content dictionary.
    # Long segments keep passages shared by both classes intact, so they favour neither class.
    return zstandard.train_dictionary(
        dict_size, windows, k=min(dict_size, 1_000), d=8
    ).as_bytes()


def _bytes_saved(
    texts: Sequence[bytes], good_dictionary: bytes, bad_dictionary: bytes
) -> np.ndarray:
    compress_good, compress_bad = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in (good_dictionary, bad_dictionary)
    )
    savings = [
        [
            len(compress_bad(window)) - len(compress_good(window))
            for window in _split_into_windows(text)
        ]
        for text in texts
    ]
    return np.array([*map(sum, savings)], float)


def _margins(savings: np.ndarray, sizes: np.ndarray, prior_margin: float) -> np.ndarray:
    return (savings + _PRIOR_BYTES * prior_margin) / (sizes + _PRIOR_BYTES)


def _calibrate(
    margins: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run pool-adjacent-violators (PAVA) and return each pool's mean margin and positive rate."""
    if is_good.all() or not is_good.any():
        return np.array([[0.0], [(is_good.sum() + 1) / (len(is_good) + 1)]])
    pools: list[np.ndarray] = []
    for pool in np.column_stack([weights, weights * margins, weights * is_good])[
        np.argsort(margins)
    ]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    endpoints = [min(margins) - 1, 0.0], [max(margins) + 1, 1.0]
    # Keep pool scores inside (0, 1) so the curve still increases in the tails and ranks all texts.
    points = [
        [margin_sum / weight, 0.005 + 0.99 * positives / weight]
        for weight, margin_sum, positives in pools
    ]
    return np.array([endpoints[0], *points, endpoints[1]]).T


def train_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    documents_per_class: int = 4_000,
    bytes_per_class: int = 12 << 20,
    dictionary_bytes: int = 256 << 10,
) -> QualityModel:
    """Train on a sample of full texts, capped per class by count and bytes. Label 1 means good.

    If every text in a class exceeds `bytes_per_class`, the shortest one is used.
    """
    sample_df = labelled_sample(docs, labels_df, label_col, documents_per_class)
    table = collect_within_budget(sample_df, octet_length("text"), bytes_per_class)
    texts = table["text"].cast(pa.large_binary()).to_pylist()
    is_good = table["label"].to_numpy() == 1
    weights = table["weight"].to_numpy()
    return _fit(texts, is_good, weights, dictionary_bytes)


def _fit(
    texts: list[bytes], is_good: np.ndarray, weights: np.ndarray, dict_size: int
) -> QualityModel:
    def train_dictionaries(mask: np.ndarray) -> tuple[bytes, bytes]:
        return _train_dictionary(texts, mask & is_good, dict_size), _train_dictionary(
            texts, mask & ~is_good, dict_size
        )

    folds = np.arange(len(texts)) % _FOLDS
    savings = np.zeros(len(texts))
    for held_out in (folds == fold for fold in range(_FOLDS)):
        savings[held_out] = _bytes_saved(
            [*compress(texts, held_out)], *train_dictionaries(~held_out)
        )
    sizes = np.array([*map(len, texts)])
    prior_margin = float(np.average(savings / sizes, weights=weights)) if texts else 0.0
    calibration = _calibrate(_margins(savings, sizes, prior_margin), is_good, weights)
    return QualityModel(*train_dictionaries(folds >= 0), prior_margin, *calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` (the probability that the text is good) and the underlying `margin`."""

    def score_batch(batch: pa.RecordBatch):
        return batch["doc_id"], *model.judge(
            batch["text"].cast(pa.large_binary()).to_pylist()
        )

    return map_slices(
        select_texts(docs), score_batch, "doc_id long, score double, margin double"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns and avoiding a shuffle."""

    def filter_batch(batch: pa.RecordBatch):
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        scores, _ = model.judge(texts)
        return batch.filter(scores >= threshold).columns

    # Arrow UDFs don't support all column names, so alias every column except `text` by position.
    aliased_df = docs.toDF(
        *[name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)]
    )
    return map_slices(aliased_df, filter_batch, aliased_df.schema.toDDL()).toDF(
        *docs.columns
    )
