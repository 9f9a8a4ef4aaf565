"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

A text starts as individual characters. A priority queue holds every adjacent pair that forms a
piece, highest score first and leftmost on ties, and pairs are merged until the queue is empty. A
merge cannot cross a boundary that no piece spans, so texts are split at those boundaries and each
distinct fragment is encoded only once.

Every Arrow batch is validated against the sentencepiece library: all of its new fragments, plus one
full text for both encoding and decoding. Any mismatch fails the job. No shuffle is required.

Each input row produces one output row, even with a null or duplicate `doc_id`. A null or empty text
encodes to just the BOS and EOS ids, and null ids decode to an empty string.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, struct
from sentencepiece import SentencePieceProcessor

from coverhouse.llm.corpus import text_or_empty, select_texts
from coverhouse.llm.fragments import (
    FragmentEncoder,
    Fragments,
    RaggedArray,
    to_binary_array,
    flatten_bytes,
)
from coverhouse.llm.tasks import map_slices

_SPACE_MARK = "▁"


class PieceMismatchError(ValueError):
    """Output differs from sentencepiece, e.g. for a unigram model or user-defined symbols."""


def merge_by_agenda(fragment: str, costs: Mapping[str, float]) -> list[str]:
    """Apply all BPE merges and return the symbols. `costs` maps each piece to its negated score."""
    get_cost = costs.get
    end = len(fragment)
    # Each symbol is stored at the index of its first character; its other indices hold "".
    symbols = [*fragment, ""]
    pair_costs = enumerate(map(get_cost, map(add, fragment, fragment[1:])))
    heap = [(cost, left, left + 2) for left, cost in pair_costs if cost is not None]
    heapify(heap)
    while heap:
        _, left, pair_end = heappop(heap)
        right = left + len(symbols[left])
        if not left < right < pair_end or right + len(symbols[right]) != pair_end:
            continue  # Stale entry: one of the two symbols has already been merged.
        symbols[left] = merged = fragment[left:pair_end]
        symbols[right] = ""
        if (
            pair_end < end
            and (cost := get_cost(merged + symbols[pair_end])) is not None
        ):
            heappush(heap, (cost, left, pair_end + len(symbols[pair_end])))
        if left:
            prev_start = left - 1
            while not symbols[prev_start]:
                prev_start -= 1
            if (cost := get_cost(fragment[prev_start:pair_end])) is not None:
                heappush(heap, (cost, prev_start, pair_end))
    return [*filter(None, symbols)]


class PieceCodec:
    """Encodes and decodes Arrow batches with one model. Space markers are stored as plain spaces."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = piece_id
        if len(self._byte_ids) != 256:
            raise ValueError(
                "Only vocabularies with byte fallback can encode every text."
            )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # A byte pair is safe to split if it spans a character boundary and occurs in no piece.
        self._is_free_gap = np.arange(1 << 16) & 0xC0 != 0x80
        for piece in self._ids:
            self._is_free_gap[_byte_pairs(np.frombuffer(piece.encode(), np.uint8))] = (
                False
            )
        self._is_control = np.array([*map(processor.is_control, range(len(processor)))])
        self._encode_fragments = FragmentEncoder(self._merge_and_check, "=u4")

    def encode(
        self, texts: pa.Array, begin: bool = True, end: bool = True
    ) -> RaggedArray:
        processor = self._library
        raw_texts = texts.to_pylist()
        normalized = [
            processor.normalize(text).replace(_SPACE_MARK, " ") for text in raw_texts
        ]
        fragments = Fragments.cut(
            pa.array(normalized, pa.large_string()),
            lambda data: self._is_free_gap[_byte_pairs(data)],
        )
        ids = self._encode_fragments(fragments)
        if ids[0].tolist() != processor.encode(raw_texts[0]):
            raise PieceMismatchError("The library encodes a text differently.")
        return ids.framed([processor.bos_id()] * begin, [processor.eos_id()] * end)

    def decode(self, ids: RaggedArray) -> list[str]:
        data, offsets = flatten_bytes(self._surfaces.take(ids.values))
        row_surfaces = to_binary_array(data, offsets[ids.offsets]).to_pylist()
        texts = [
            self._as_text(surface, ids[row]) for row, surface in enumerate(row_surfaces)
        ]
        if texts[0] != self._decode_by_library(ids[0]):
            raise PieceMismatchError("The library decodes a text differently.")
        return texts

    def _as_text(self, surface: bytes, ids: np.ndarray) -> str:
        """Strip the dummy prefix space. Fall back to sentencepiece for ids that no text encodes to."""
        content_indices = np.flatnonzero(~self._is_control[ids])
        if not len(content_indices) or content_indices[-1] - content_indices[0] >= len(
            content_indices
        ):
            return self._decode_by_library(ids)
        try:
            text = surface.decode()
        except UnicodeDecodeError:
            return self._decode_by_library(ids)
        first_id = int(ids[content_indices[0]])
        has_dummy_prefix = (
            b" " + self._library.decode([first_id]).encode()
            == self._surfaces[first_id].as_py()
        )
        return text[has_dummy_prefix:]

    def _decode_by_library(self, ids: np.ndarray) -> str:
        return self._library.decode(ids.tolist()) if len(ids) else ""

    def _merge_and_check(self, fragments: list[str]) -> list[bytes]:
        encoded = [
            self._ids_of(merge_by_agenda(fragment, self._costs))
            for fragment in fragments
        ]
        # NUL never merges, so using it as a separator lets one library call validate many fragments.
        separator = self._ids_of(["\0"])
        prefix = array("I", self._library.encode("\0")[:-1]).tobytes()
        for start in range(0, len(fragments), 64):
            chunk = slice(start, start + 64)
            expected = self._library.encode("\0".join(["", *fragments[chunk], ""]))
            if array("I", expected).tobytes() != separator.join(
                [prefix, *encoded[chunk], b""]
            ):
                raise PieceMismatchError("The library merges a fragment differently.")
        return encoded

    def _ids_of(self, symbols: list[str]) -> bytes:
        ids = array("I")
        for symbol in symbols:
            if (piece_id := self._ids.get(symbol)) is not None:
                ids.append(piece_id)
            else:
                ids.extend(map(self._byte_ids.get, symbol.encode()))
        return ids.tobytes()


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _broadcast_codec(df: DataFrame, model_file: str | Path) -> Callable[[], PieceCodec]:
    model = df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    return lambda: _get_codec(model.value)


def encode(
    docs: DataFrame,
    model_file: str | Path,
    begin: bool = True,
    end: bool = True,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text, returning the `keep` columns and the token `ids`."""
    load_codec = _broadcast_codec(docs, model_file)

    def encode_batch(batch: pa.RecordBatch):
        return batch["kept"], load_codec().encode(batch["text"], begin, end).as_lists()

    input_df = docs.select(struct(*keep).alias("kept"), text_or_empty().alias("text"))
    output_schema = (
        f"{input_df.select('kept').schema.toNullable().toDDL()}, ids array<int>"
    )
    return map_slices(input_df, encode_batch, output_schema).select("kept.*", "ids")


def decode(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. Null token ids are skipped."""
    load_codec = _broadcast_codec(encoded_df, model_file)
    return map_slices(
        encoded_df.select("doc_id", array_compact("ids").alias("ids")),
        lambda batch: (
            batch["doc_id"],
            load_codec().decode(RaggedArray.from_lists(batch["ids"])),
        ),
        "doc_id long, text string",
        sized_by="ids",
    )


def encode_and_decode(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Round-trip each text in one pass, returning `packed_ids` (32-bit little-endian) and `decoded`."""
    load_codec = _broadcast_codec(docs, model_file)

    def round_trip_batch(batch: pa.RecordBatch):
        ids = load_codec().encode(batch["text"])
        return batch["doc_id"], ids.packed(), load_codec().decode(ids)

    return map_slices(
        select_texts(docs),
        round_trip_batch,
        "doc_id long, packed_ids binary, decoded string",
    )
