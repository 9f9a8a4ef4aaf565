"""Split a batch of texts into dictionary-encoded fragments, so each distinct one is processed once.

Most words in a batch are duplicates. All per-occurrence work is vectorized, and Python code
handles only the distinct fragments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `values` in a zero-copy Arrow binary array delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating null lists as empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def framed(self, prefix: list[int], suffix: list[int]) -> RaggedArray:
        """Return a copy with `prefix` prepended and `suffix` appended to every row."""
        indices = np.array(
            [self.offsets[:-1]] * len(prefix) + [self.offsets[1:]] * len(suffix), int
        )
        values = np.insert(
            self.values, indices.T.ravel(), np.tile(prefix + suffix, len(self))
        )
        return RaggedArray(
            values, self.offsets + len(indices) * np.arange(len(self.offsets))
        )

    def as_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def packed(self) -> pa.Array:
        """Serialize each row as a binary value of little-endian unsigned 32-bit integers."""
        return to_binary_array(self.values.astype("<u4", copy=False), self.offsets)


@dataclass(frozen=True)
class Fragments:
    """Dictionary-encoded texts, stored as rows of `codes` that index into `distinct`.

    Concatenating a row's fragments reproduces the original text.
    """

    distinct: pa.Array
    codes: RaggedArray

    @classmethod
    def cut(
        cls, texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
    ) -> Fragments:
        """Split texts into fragments.

        `boundary_fn` takes UTF-8 bytes and returns whether to split between each adjacent pair.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = boundary_fn(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )
        return cls(encoded.dictionary, codes)


class FragmentEncoder:
    """Encode fragments as token IDs, caching the IDs of up to `capacity` short fragments.

    `encode` receives the uncached fragments, as strings unless `binary` is set, and returns their
    IDs serialized as `dtype`. When the cache is full, the newest half is evicted, since frequent
    fragments tend to appear early.
    """

    _LONGEST_REMEMBERED = 48

    def __init__(
        self,
        encode: Callable[[list], Iterable[bytes]],
        dtype: str,
        capacity: int = 550_000,
        binary: bool = False,
    ):
        self._encode = (
            encode
            if binary
            else lambda uncached: encode([*map(bytes.decode, uncached)])
        )
        self._dtype = np.dtype(dtype)
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, fragments: Fragments) -> RaggedArray:
        encoded = pa.array(self._look_up(fragments.distinct), pa.large_binary())
        data, offsets = flatten_bytes(encoded.take(fragments.codes.values))
        text_offsets = offsets[fragments.codes.offsets] // self._dtype.itemsize
        return RaggedArray(data.view(self._dtype), text_offsets)

    def _look_up(self, distinct: pa.Array) -> list[bytes]:
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        fragments = distinct.to_numpy(zero_copy_only=False).tolist()
        token_ids = [*map(self._known.get, fragments)]
        miss_indices = [i for i, ids in enumerate(token_ids) if ids is None]
        encoded = (
            self._encode([fragments[i] for i in miss_indices]) if miss_indices else []
        )
        for i, ids in zip(miss_indices, encoded, strict=True):
            token_ids[i] = ids
            if len(fragments[i]) <= self._LONGEST_REMEMBERED:
                self._known[fragments[i]] = ids
        return token_ids
