"""Read and write a corpus as flat token id files that a training loop can memory-map.

Documents are range-partitioned and sorted by `doc_id`. Each partition writes size-limited shards
made up of three files:

    <name>.tokens    concatenated token ids; little-endian uint16 if they fit, otherwise uint32
    <name>.offsets   each document's start offset in the shard, plus the final end offset; uint64
    <name>.doc_ids   each document's `doc_id`; int64

The `manifest` Parquet table is written last and lists the committed shards. Its `token_base` and
`document_base` columns are prefix sums over preceding shards and convert local offsets to global.

Each input row is one document. Null and empty texts contain only the end token. Rows with the same
`doc_id` are ordered by text hash; rows with a null one sort last and are omitted from `.doc_ids`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, lit, octet_length, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from coverhouse.llm import blobs
from coverhouse.llm.corpus import select_texts
from coverhouse.llm.fragments import (
    FragmentEncoder,
    Fragments,
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
)
from coverhouse.llm.tasks import (
    SLICE_SIZE,
    map_partitions,
    shuffle_partitions,
    slice_batches,
)
from coverhouse.storage.files import qualify_path

_SHARD_SCHEMA = "shard long, name string, dtype string, n_documents long, n_tokens long"
_DOCUMENTS_PER_READ = 1 << 16

# A batch of `doc_id`s and their token ids.
_DocumentBatch = tuple[pa.Array, RaggedArray]


def _find_pre_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries where the byte-level pre-tokenizer always splits.

    These fall before a space or newline not preceded by whitespace, and between a letter and a full
    stop or comma. In UTF-8, non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    """
    before, after = data[:-1], data[1:]
    is_non_whitespace = before > ord(" ")
    is_non_whitespace[1:] &= data[:-2] != 0xC2
    is_non_whitespace[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    lowercased = before | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_word_end = is_non_whitespace & ((after == ord(" ")) | (after == ord("\n")))
    return is_word_end | (is_letter & ((after == ord(".")) | (after == ord(","))))


class BatchEncoder:
    """Batch tokenizer that encodes only distinct fragments when that gives identical output."""

    def __init__(self, definition: str, special_tokens_as_text: bool):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_tokens_as_text
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]
        self.dtype = "<u2" if len(self._token_bytes) <= 1 << 16 else "<u4"
        self._encode_fragments = FragmentEncoder(self._encode_each, self.dtype)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if self._splits_by_pattern():
            return self._encode_fragments(
                Fragments.cut(texts, _find_pre_token_boundaries)
            )
        return self._encode(texts.to_pylist(), in_fragments=False)

    def _splits_by_pattern(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.isascii()
                and not (token.lstrip or token.rstrip or token.single_word)
                and not _find_pre_token_boundaries(
                    np.frombuffer(token.content.encode(), np.uint8)
                ).any()
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _encode(self, inputs: list, in_fragments: bool) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=in_fragments, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        return RaggedArray(ids, lengths_to_offsets([*map(len, encodings)]))

    def _encode_each(self, fragments: list[str]) -> Iterator[bytes]:
        """Encode many fragments per tokenizer call, then split the token ids by byte offset."""
        for start in range(0, len(fragments), 256):
            batch = fragments[start : start + 256]
            ids = self._encode([batch], in_fragments=True).values
            fragment_offsets = lengths_to_offsets(
                [len(fragment.encode()) for fragment in batch]
            )
            token_offsets = lengths_to_offsets(self._token_bytes[ids])
            if token_offsets[-1] == fragment_offsets[-1]:
                encoded = RaggedArray(
                    ids, np.searchsorted(token_offsets, fragment_offsets)
                )
            else:  # Lengths differ if the vocabulary is missing a byte or uses subword markers.
                encoded = self._encode(batch, in_fragments=False)
            yield from to_binary_array(encoded.values, encoded.offsets).to_numpy(
                zero_copy_only=False
            )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, special_tokens_as_text: bool) -> BatchEncoder:
    return BatchEncoder(definition, special_tokens_as_text)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | Path,
    end_id: int,
    special_tokens_as_text: bool = False,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize all documents, append `end_id` to each and write them to a new directory.

    Special tokens that appear in a text are mapped to their ids unless `special_tokens_as_text` is
    set. A shard's token ids take at most `shard_bytes`, unless it holds a single document. Input is
    split to about `shard_bytes` of text per task, even if the session has few shuffle partitions.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    output_dir = qualify_path(spark, output_dir)
    definition_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shards(batches: Iterator[pa.RecordBatch]):
        encoder = _get_encoder(definition_bc.value, special_tokens_as_text)
        dtype = encoder.dtype if end_id < 1 << 16 else "<u4"

        def encode_batch(batch: pa.RecordBatch) -> _DocumentBatch:
            ids = encoder(batch["text"])
            cast_ids = RaggedArray(ids.values.astype(dtype, copy=False), ids.offsets)
            return batch["doc_id"], cast_ids.framed([], [end_id])

        max_tokens = shard_bytes // np.dtype(dtype).itemsize
        numbered_batches = _with_shard_numbers(
            map(encode_batch, slice_batches(batches)), max_tokens
        )
        for shard_number, group in groupby(numbered_batches, itemgetter(0)):
            name = blobs.task_attempt_file_name("shard")
            n_documents, n_tokens = _write_shard(
                f"{output_dir}/{name}", map(itemgetter(1), group)
            )
            shard_id = TaskContext.get().partitionId() << 32 | shard_number
            yield [shard_id], [name], [dtype], [n_documents], [n_tokens]

    (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    n_partitions = max(
        shuffle_partitions(spark), math.ceil((total_bytes or 0) / shard_bytes)
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # An unpartitioned window is safe here because there is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offsets = {
        "document_base": coalesce(F.sum("n_documents").over(preceding_shards), lit(0)),
        "token_base": coalesce(F.sum("n_tokens").over(preceding_shards), lit(0)),
    }
    shards = map_partitions(sorted_texts, write_shards, _SHARD_SCHEMA)
    shards.withColumns(base_offsets).write.parquet(f"{output_dir}/manifest")


def _with_shard_numbers(
    batches: Iterable[_DocumentBatch], max_tokens: int
) -> Iterator[tuple[int, _DocumentBatch]]:
    """Assign documents to shards, rolling over before a shard would exceed `max_tokens`."""
    shard_number = n_tokens = 0
    for doc_ids, ids in batches:
        doc_start = 0
        while doc_start < len(ids):
            start = ids.offsets[doc_start]
            if n_tokens and n_tokens + len(ids[doc_start]) > max_tokens:
                shard_number, n_tokens = shard_number + 1, 0
            doc_limit = (
                np.searchsorted(ids.offsets, start + max_tokens - n_tokens, "right") - 1
            )
            doc_end = max(doc_limit, doc_start + 1)
            end = ids.offsets[doc_end]
            offsets = ids.offsets[doc_start : doc_end + 1]
            yield shard_number, (
                doc_ids[doc_start:doc_end],
                RaggedArray(ids.values[start:end], offsets - start),
            )
            doc_start = doc_end
            n_tokens = n_tokens + end - start


def _write_shard(path: str, batches: Iterable[_DocumentBatch]) -> tuple[int, int]:
    n_documents = n_tokens = 0
    with (
        blobs.create(f"{path}.tokens") as tokens_file,
        blobs.create(f"{path}.offsets") as offsets_file,
        blobs.create(f"{path}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for doc_ids, ids in batches:
            tokens_file.write(ids.values)
            offsets_file.write((ids.offsets[1:] + n_tokens).astype("<u8"))
            doc_ids_file.write(doc_ids.drop_null().to_numpy().astype("<i8"))
            n_documents += len(ids)
            n_tokens += len(ids.values)
    return n_documents, n_tokens


def _read_shard(
    path: str, dtype: str, n_documents: int
) -> Iterator[tuple[int, _DocumentBatch]]:
    """Yield a shard's document batches with their starting token offsets, using range reads."""

    def read_range(
        file: pa.NativeFile, item_dtype: str, start: int, stop: int
    ) -> np.ndarray:
        begin, end = (
            min(index * np.dtype(item_dtype).itemsize, file.size())
            for index in (start, stop)
        )
        return np.frombuffer(file.read_at(end - begin, begin), item_dtype)

    with (
        blobs.open_for_seeking(f"{path}.tokens") as tokens_file,
        blobs.open_for_seeking(f"{path}.offsets") as offsets_file,
        blobs.open_for_seeking(f"{path}.doc_ids") as doc_ids_file,
    ):
        for n_read in range(0, n_documents, _DOCUMENTS_PER_READ):
            offsets = read_range(
                offsets_file, "<i8", n_read, n_read + _DOCUMENTS_PER_READ + 1
            )
            non_null = pa.array(
                read_range(doc_ids_file, "<i8", n_read, n_read + _DOCUMENTS_PER_READ)
            )
            doc_ids = pa.concat_arrays(
                [non_null, pa.nulls(len(offsets) - 1 - len(non_null), non_null.type)]
            )
            _, slice_starts = np.unique(offsets[:-1] // SLICE_SIZE, return_index=True)
            for doc_start, doc_end in pairwise([*slice_starts, len(doc_ids)]):
                start = offsets[doc_start]
                ids = read_range(tokens_file, dtype, start, offsets[doc_end])
                yield start, (
                    doc_ids[doc_start:doc_end],
                    RaggedArray(ids, offsets[doc_start : doc_end + 1] - start),
                )


def open_shard(path: str, dtype: str) -> tuple[np.ndarray, RaggedArray]:
    """Return the `doc_id`s and token ids of the shard at `<directory>/<name>` for a training loop.

    Files on a mounted filesystem are memory-mapped. For other stores, the whole shard is loaded.
    """

    def load_array(suffix: str, item_dtype: str) -> np.ndarray:
        with blobs.open_for_seeking(f"{path}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), item_dtype)

    return load_array("doc_ids", "<i8"), RaggedArray(
        load_array("tokens", dtype), load_array("offsets", "<i8")
    )


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Return each document's `doc_id`, global `start` offset, `n_tokens` and `ids`.

    If `packed` is set, `ids` is a binary value of little-endian 32-bit integers, not an array.
    """
    input_dir = qualify_path(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]):
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = f"{input_dir}/{shard['name']}"
            for start, (doc_ids, ids) in _read_shard(
                path, shard["dtype"], shard["n_documents"]
            ):
                global_starts = shard["token_base"] + start + ids.offsets[:-1]
                yield doc_ids, global_starts, ids.lengths, (
                    ids.packed() if packed else ids.as_lists()
                )

    manifest = spark.read.parquet(f"{input_dir}/manifest")
    return map_partitions(
        manifest.repartition(max(1, manifest.count())),
        read_shards,
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )
