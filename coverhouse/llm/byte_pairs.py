"""Byte-level BPE encoding and decoding using forced-boundary splitting.

A merge combines two tokens into a third. If a pair of adjacent bytes appears in no token, no merge
can span it, so there is a guaranteed token boundary between them. Each distinct fragment between
these boundaries is encoded once, independently, and the token ids are concatenated. The
vocabulary's split pattern and special tokens add further boundaries.

Results match the tokenizers library without added special tokens, truncation or padding. That
library is used only to classify characters as letters, digits or whitespace.

Each input row produces one output row, even with a null or duplicate `doc_id`. Null or empty text
encodes to no ids, and a null id array decodes to empty text. Decoding skips null and unknown ids
and replaces invalid UTF-8 with U+FFFD. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, make_valid_utf8

from coverhouse.llm.corpus import select_texts
from coverhouse.llm.fragments import (
    FragmentEncoder,
    Fragments,
    RaggedArray,
    to_binary_array,
    flatten_bytes,
)
from coverhouse.llm.split_pattern import find_match_boundaries
from coverhouse.llm.tasks import map_slices

# The vocabulary represents printable bytes as themselves and maps the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted({*range(256)} - {*_PRINTABLE}), 0x100))

_REMOVED = -1


class BytePairCodec:
    """Encodes and decodes Arrow batches with the vocabulary of a tokenizer's JSON definition."""

    def __init__(self, definition: str, special_tokens_as_text: bool = False):
        config = _parse_and_validate_definition(definition)
        vocab = config["model"]["vocab"]
        tokens = {
            vocab[token]: token.translate(_UNPRINTABLE).encode("latin-1")
            for token in vocab
        }
        added_tokens = {
            token["content"].encode(): token for token in config["added_tokens"]
        }

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]
        self._byte_ids = {
            token[0]: token_id for token_id, token in tokens.items() if len(token) == 1
        }
        self._is_forced = np.ones((256, 256), bool)
        for pair in {pair for token in tokens.values() for pair in pairwise(token)}:
            self._is_forced[pair] = False

        self._uses_pattern = config["pre_tokenizer"].get("use_regex", True)
        self._whole = {
            content: token["id"]
            for content, token in added_tokens.items()
            if not (token["special"] and special_tokens_as_text)
        }
        tokens |= {token["id"]: content for content, token in added_tokens.items()}
        token_bytes = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        self._surfaces = pa.array(token_bytes, pa.large_binary())
        self._encode_fragments = FragmentEncoder(
            partial(map, self._ids_of), "=u4", binary=True
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._encode_fragments(self.split(texts))

    def split(self, texts: pa.Array) -> Fragments:
        """Split texts into independently encodable fragments. A boundary may fall mid-character."""
        data, offsets = flatten_bytes(texts)
        spans = [*self._added_tokens_in(data, offsets)]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(spans, int)] = True
        if self._uses_pattern:
            is_boundary = find_match_boundaries(data, is_boundary)
        is_boundary[1:-1] |= self._is_forced[data[:-1], data[1:]]
        for start, end in spans:
            is_boundary[start + 1 : end] = False
        return Fragments.cut(texts, lambda _: is_boundary[1:-1])

    def decode(self, ids: RaggedArray) -> list[str]:
        empty_id = len(self._surfaces) - 1
        safe_ids = np.where(
            (ids.values >= 0) & (ids.values < empty_id), ids.values, empty_id
        )
        data, offsets = flatten_bytes(self._surfaces.take(safe_ids))
        byte_strings = to_binary_array(data, offsets[ids.offsets]).to_pylist()
        return [text.decode(errors="replace") for text in byte_strings]

    def _added_tokens_in(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of added tokens in each text, using leftmost-longest matching."""
        if self._whole:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self._whole, key=len)[::-1]))
            )
            for start, end in pairwise(offsets.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(data.data, start, end)
                )

    def _ids_of(self, fragment: bytes) -> bytes:
        if fragment in self._whole:
            return array("I", [self._whole[fragment]]).tobytes()
        return array("I", self._merge([*map(self._byte_ids.get, fragment)])).tobytes()

    def _merge(self, ids: list[int]) -> list[int]:
        """Merge adjacent tokens until no merge applies, lowest rank first and leftmost on ties.

        A fragment may be an entire text, so each heap entry packs rank and position into one int.
        """
        get_rank, size = self._ranks.get, len(ids)
        pair_ranks = enumerate(map(get_rank, pairwise(ids)))
        merge_heap = [rank * size + pos for pos, rank in pair_ranks if rank is not None]
        heapify(merge_heap)
        # The tokens form a doubly linked list. The last slot is the sentinel for both ends.
        ids.append(_REMOVED)
        next_pos = array("i", range(1, size + 2))
        prev_pos = array("i", range(-1, size))
        while merge_heap:
            rank, pos = divmod(heappop(merge_heap), size)
            second_pos = next_pos[pos]
            if get_rank((ids[pos], ids[second_pos])) != rank:
                continue
            left = prev_pos[pos]
            right = next_pos[second_pos]
            merged_id = self._merged[rank]
            ids[pos], ids[second_pos] = merged_id, _REMOVED
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((ids[left], merged_id))) is not None:
                heappush(merge_heap, rank * size + left)
            if (rank := get_rank((merged_id, ids[right]))) is not None:
                heappush(merge_heap, rank * size + pos)
        return [token_id for token_id in ids if token_id != _REMOVED]


def _parse_and_validate_definition(definition: str) -> dict:
    """Parse a tokenizer definition, raising ValueError if this codec would encode it wrongly."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and all(
            chr(code_point) in model["vocab"]
            for code_point in (*_PRINTABLE, *_UNPRINTABLE)
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and len({token["normalized"] for token in added_tokens}) <= 1
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE with a token for every byte is supported."
        )
    return config


@lru_cache(maxsize=1)
def _get_codec(definition: str, special_tokens_as_text: bool) -> BytePairCodec:
    return BytePairCodec(definition, special_tokens_as_text)


def _broadcast_codec(
    df: DataFrame, tokenizer_file: str | Path, special_tokens_as_text: bool = False
) -> Callable[[], BytePairCodec]:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    definition = df.sparkSession.sparkContext.broadcast(
        json.dumps(_parse_and_validate_definition(tokenizer_json))
    )
    return lambda: _get_codec(definition.value, special_tokens_as_text)


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def encode(
    docs: DataFrame, tokenizer_file: str | Path, special_tokens_as_text: bool = False
) -> DataFrame:
    """Tokenize each document, returning `doc_id` and its token `ids`.

    A special token that appears in the text maps to its id, unless `special_tokens_as_text` is set.
    """
    get_codec = _broadcast_codec(docs, tokenizer_file, special_tokens_as_text)
    return map_slices(
        _sanitize_texts(docs),
        lambda batch: (batch["doc_id"], get_codec().encode(batch["text"]).as_lists()),
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode each document's `ids`, including special tokens, returning `doc_id` and `text`."""
    get_codec = _broadcast_codec(encoded_df, tokenizer_file)
    return map_slices(
        encoded_df.select("doc_id", array_compact("ids").alias("ids")),
        lambda batch: (
            batch["doc_id"],
            get_codec().decode(RaggedArray.from_lists(batch["ids"])),
        ),
        "doc_id long, text string",
        sized_by="ids",
    )


def encode_and_decode(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Encode and decode in one pass; return `packed_ids` (32-bit little-endian) and `decoded`."""
    get_codec = _broadcast_codec(docs, tokenizer_file)

    def round_trip(batch: pa.RecordBatch):
        ids = get_codec().encode(batch["text"])
        return batch["doc_id"], ids.packed(), get_codec().decode(ids)

    ddl = "doc_id long, packed_ids binary, decoded string"
    return map_slices(_sanitize_texts(docs), round_trip, ddl)
