"""Exact sparse integer matrix multiplication using dense BLAS tiles, and per-row top-k selection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coverhouse.llm.fragments import RaggedArray

# Every integer up to this value is exactly representable as a double.
_MAX_SAFE_INTEGER = (1 << 53) - 1


@dataclass(frozen=True)
class TermMatrix:
    """A sparse matrix whose rows hold distinct term ids, each with a non-negative integer value."""

    terms: RaggedArray
    values: np.ndarray

    def tile(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return a dense float64 matrix with one column per term in the sorted `vocabulary`."""
        columns = np.searchsorted(vocabulary[:-1], self.terms.values)
        in_vocabulary = vocabulary[columns] == self.terms.values
        dense = np.zeros((len(self.terms), len(vocabulary)))
        dense[self.terms.row_of_values()[in_vocabulary], columns[in_vocabulary]] = (
            self.values[in_vocabulary]
        )
        return dense


def exact_product(
    left: TermMatrix, right: TermMatrix, terms_per_tile: int
) -> np.ndarray:
    """Compute the dot product of every row of `left` with every row of `right`, as int64.

    Only terms present in both matrices get a column. Tile width is capped so that the worst-case
    sum is below 2^53, making BLAS exact in any summation order. Tiles are accumulated as integers.
    """
    vocabulary = np.intersect1d(left.terms.values, right.terms.values)
    max_product = int(left.values.max(initial=1)) * int(right.values.max(initial=1))
    tile_width = min(terms_per_tile, _MAX_SAFE_INTEGER // max_product)
    products = np.zeros((len(left.terms), len(right.terms)), np.int64)
    for start in range(0, len(vocabulary), tile_width):
        tile_terms = vocabulary[start : start + tile_width]
        products += (left.tile(tile_terms) @ right.tile(tile_terms).T).astype(np.int64)
    return products


class TopKAccumulator:
    """Tracks the `top` highest-scoring documents per item, considering only positive scores.

    Ties are broken by ascending `doc_id`, nulls last. A document is skipped before ranking only if
    `top` others score strictly higher, so tie-breaking does not depend on tile order.
    """

    _SCHEMA = pa.schema(dict.fromkeys(["item", "doc_id", "score"], pa.int64()))
    _ORDER = [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]

    def __init__(self, n_items: int, top: int):
        self.table = self._SCHEMA.empty_table()
        self._top = top
        self._bars = np.ones(n_items, np.int64)

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Update the top-k from a score tile with one row per item and one column per document."""
        if len(doc_ids) >= self._top:
            self._bars = np.maximum(
                self._bars, np.partition(scores, -self._top)[:, -self._top]
            )
        items, columns = np.nonzero(scores >= self._bars[:, None])
        candidates = pa.table(
            [items, doc_ids.take(columns), scores[items, columns]], schema=self._SCHEMA
        )
        ranked = (
            pa.concat_tables([self.table, candidates])
            .combine_chunks()
            .sort_by(self._ORDER)
        )
        items = ranked["item"].to_numpy()
        ranks = np.arange(1, len(items) + 1) - np.searchsorted(items, items)
        self._bars[items[ranks == self._top]] = ranked["score"].to_numpy()[
            ranks == self._top
        ]
        self.table = ranked.filter(ranks <= self._top)
