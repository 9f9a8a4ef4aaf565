"""Verify similar pairs in a large cluster (`home`) using centroid deltas instead of full texts.

A member's deltas (`departures`) are the centroid n-grams it is missing and the n-grams it adds.
The intersection size of members A and B is

    centroid size - missing from A - missing from B + shared deltas

so the deltas give the exact Jaccard similarity of the full sets. Near-duplicates have few deltas,
so a tile can hold thousands of members rather than hundreds of texts.

Pages generated from one template inflate a cluster without being duplicates, so a prefix filter
prunes those pairs. At threshold t, linked texts differ in at most (1 - t) / (1 + t) of their
combined n-grams. A member is distant if more than that fraction of its n-grams are rare in its
cluster. Two distant members can be linked only if they share a rare n-gram, so they are compared
within the small group of members containing it (`circle`) rather than in the cluster's tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from coverhouse.llm.fragments import RaggedArray, lengths_to_offsets
from coverhouse.llm.links import LINK_SUMMARY_SCHEMA, LinkAccumulator, clique_summaries
from coverhouse.llm.tasks import map_groups, shuffle_partitions
from coverhouse.operators.lookups import lookup
from coverhouse.storage.scratch import materialize

MEMBER_SCHEMA = (
    "node long, copies long, home long, is_core boolean,"
    " centre_size long, lacking long, departures array<long>"
)

_TILE_KEYS = ("home", "first_block", "second_block")
_RARE_GRAM_GROUP_KEYS = ("home", "circle")
# Each member uses one slot in a block, plus one more per this many deltas.
_DELTAS_PER_SLOT = 64
_ROWS_PER_STRIP = 32
# To preserve parallelism, blocks exceed their minimum size only once a cluster has this many.
_TARGET_BLOCKS = 8
# A member in more rare n-gram groups than this is cheaper to verify in its cluster's tiles.
_MAX_RARE_GRAM_GROUPS = 16


def compute_centroid_deltas(
    centroids: pa.Array, grams: RaggedArray
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Return each text's centroid size, number of missing centroid n-grams, and deltas.

    The deltas list missing n-grams first, followed by added n-grams.
    """
    sizes = np.empty((2, len(grams)), np.int64)
    deltas = []
    set_diff = partial(np.setdiff1d, assume_unique=True)
    for row, packed in enumerate(centroids):
        text_grams = np.unique(grams[row])
        centroid = np.frombuffer(packed.as_py(), np.uint64)
        missing = set_diff(centroid, text_grams)
        deltas.append(
            np.concatenate([missing, set_diff(text_grams, centroid)]).view(np.int64)
        )
        sizes[:, row] = len(centroid), len(missing)
    return *sizes, RaggedArray(
        np.concatenate(deltas), lengths_to_offsets([*map(len, deltas)])
    )


def with_rare_gram_groups(
    members: DataFrame, threshold: float, max_doc_freq: int
) -> DataFrame:
    """Add `is_distant` and `circles`, the group IDs of the rare n-grams each member shares.

    An added n-gram is rare if at most `max_doc_freq` members of the cluster contain it. N-grams
    that occur in the same set of members form one group.
    """
    gram = explode(expr("slice(departures, int(lacking) + 1, size(departures))"))
    added_grams = members.select("node", "home", gram.alias("gram"))
    added_grams = added_grams.select("node", xxhash64("home", "gram").alias("gram"))
    gram_stats = added_grams.groupBy("gram").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node")).alias("circle")
    )
    prefixes = (
        lookup(
            added_grams,
            gram_stats.filter(col("holders") <= max_doc_freq),
            "gram",
            "inner",
        )
        .groupBy("node")
        .agg(
            count("*").alias("rare"),
            collect_set(when(col("holders") > 1, col("circle"))).alias("circles"),
        )
    )
    gram_count = expr("centre_size + size(departures) - 2 * lacking")
    is_distant = (
        ~col("is_core")
        & (col("rare") > gram_count * (1 - threshold) / (1 + threshold) + 1e-6)
        & (size("circles") <= _MAX_RARE_GRAM_GROUPS)
    )
    joined = lookup(members, prefixes, "node")
    return joined.withColumn("is_distant", coalesce(is_distant, lit(False))).drop(
        "rare"
    )


def summarize_member_links(
    members: DataFrame, threshold: float, min_slots: int, max_slots: int
) -> DataFrame:
    """Summarize all links within each cluster. Core members are assumed to form a clique."""

    def verify_groups(
        df: DataFrame, keys: Sequence[str], verify: Callable
    ) -> DataFrame:
        return map_groups(
            df, keys, partial(verify, threshold=threshold), LINK_SUMMARY_SCHEMA
        )

    return (
        verify_groups(
            assign_member_tiles(members, min_slots, max_slots), _TILE_KEYS, _verify_tile
        )
        .union(
            verify_groups(
                explode_rare_gram_groups(members),
                _RARE_GRAM_GROUP_KEYS,
                _verify_rare_gram_group,
            )
        )
        .union(clique_summaries(members.filter("is_core"), "home"))
    )


def assign_member_tiles(
    members: DataFrame, min_slots: int, max_slots: int
) -> DataFrame:
    """Replicate each member to its tiles: pairs of blocks sized from `min_slots` to `max_slots`.

    Regular members (neither core nor distant) fill the first blocks, which are paired with every
    block. Core blocks come next, then distant blocks. Core-core and distant-distant pairs are
    skipped.
    """
    slots = least(expr(f"1 + size(departures) div {_DELTAS_PER_SLOT}"), lit(max_slots))
    is_core = col("is_core")
    is_distant = col("is_distant")
    is_regular = ~is_core & ~is_distant

    def count_blocks(condition: Column) -> Column:
        total = F.sum(when(condition, slots).otherwise(0))
        return ceil(
            greatest(total / max_slots, least(total / min_slots, lit(_TARGET_BLOCKS)))
        )

    def block_range(start: Column, stop: Column) -> Column:
        return when(start < stop, sequence(start, stop - 1)).otherwise(array())

    cumulative_counts = accumulate(map(count_blocks, (is_regular, is_core, is_distant)))
    layouts = members.groupBy("home").agg(
        array(lit(0), *cumulative_counts).alias("borders")
    )
    bounds = col("borders")
    category = when(is_regular, 0).when(is_core, 1).otherwise(2)
    start = get(bounds, category)
    stop = get(bounds, category + 1)
    block = start + pmod(F.hash("node"), stop - start)
    later_blocks = block_range(when(is_regular, start).otherwise(stop), bounds[3])
    return (
        lookup(members.drop("circles"), materialize(layouts), "home", "inner")
        .withColumn("block", block)
        .withColumn(
            "partner", explode(concat(block_range(bounds[0], start), later_blocks))
        )
        .withColumn("first_block", least("block", "partner"))
        .withColumn("second_block", greatest("block", "partner"))
        .drop("borders", "partner")
        .repartitionByRange(shuffle_partitions(members.sparkSession), *_TILE_KEYS)
    )


def explode_rare_gram_groups(members: DataFrame) -> DataFrame:
    """Return one row per distant member and `circle`, keeping only lower group IDs in `circles`."""
    exploded = members.filter("is_distant").withColumn("circle", explode("circles"))
    lower_groups = F.filter("circles", lambda group_id: group_id < col("circle"))
    n_partitions = shuffle_partitions(members.sparkSession)
    return exploded.withColumn("circles", lower_groups).repartition(
        n_partitions, *_RARE_GRAM_GROUP_KEYS
    )


def _verify_tile(tile: pa.Table, threshold: float):
    first, second = (tile[name][0].as_py() for name in _TILE_KEYS[1:])
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (first, second)
    )
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    for src, dst in _iter_similar_pairs(tile, left, right, threshold):
        is_canonical = (first != second) | (src < dst)
        accumulator.add(src[is_canonical], dst[is_canonical])
    return accumulator.summary()


def _verify_rare_gram_group(circle: pa.Table, threshold: float):
    """Summarize a group's links. A pair sharing several groups is counted only in the lowest."""
    lower_groups = RaggedArray.from_lists(circle["circles"].combine_chunks())
    rows = np.arange(len(circle))
    shares_lower_group = np.vstack(
        [overlap > 0 for _, overlap in _iter_overlap_counts(lower_groups, lower_groups)]
    )
    accumulator = LinkAccumulator(
        circle["node"].to_numpy(), circle["copies"].to_numpy()
    )
    for src, dst in _iter_similar_pairs(circle, rows, rows, threshold):
        is_canonical = ~shares_lower_group[src, dst] & (src < dst)
        accumulator.add(src[is_canonical], dst[is_canonical])
    return accumulator.summary()


def _iter_similar_pairs(
    members: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (`left`, `right`) row pairs whose Jaccard similarity meets the threshold."""
    centroid_size = members["centre_size"][0].as_py()
    n_missing = members["lacking"].to_numpy()
    deltas = RaggedArray.from_lists(members["departures"].combine_chunks())
    sizes = centroid_size + deltas.lengths - 2 * n_missing
    # Size-based bound: a pair can match only if its shared deltas reach the sum of both minimums.
    min_overlap = np.floor(
        threshold / (1 + threshold) * sizes + n_missing - centroid_size / 2 - 1e-6
    )
    for batch_rows, overlap in _iter_overlap_counts(
        deltas.take(left), deltas.take(right)
    ):
        rows, columns = np.nonzero(
            overlap >= min_overlap[left[batch_rows], None] + min_overlap[right]
        )
        src, dst = left[batch_rows[rows]], right[columns]
        intersection = (
            centroid_size - n_missing[src] - n_missing[dst] + overlap[rows, columns]
        )
        is_similar = (
            intersection / (sizes[src] + sizes[dst] - intersection) >= threshold
        )
        yield src[is_similar], dst[is_similar]


def _iter_overlap_counts(
    left: RaggedArray, right: RaggedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of `left` row indices and their overlap counts with each row of `right`.

    Frequent values are counted by matrix multiplication, and rare values with an inverted index.
    """
    values, counts = np.unique(right.values, return_counts=True)
    postings = RaggedArray(
        right.row_of_values()[np.argsort(right.values)], lengths_to_offsets(counts)
    )
    is_frequent = counts > max(16, len(right) // 32)
    frequent = postings.take(np.flatnonzero(is_frequent))
    column_index = np.cumsum(is_frequent) - 1
    right_incidence = np.zeros((len(frequent), len(right)), np.float32)
    right_incidence[frequent.row_of_values(), frequent.values] = 1

    is_shared = np.isin(left.values, values)
    codes = np.searchsorted(values, left.values[is_shared])
    encoded_left = RaggedArray(codes, lengths_to_offsets(is_shared)[left.offsets])
    for batch_rows in np.split(
        np.arange(len(left)), range(_ROWS_PER_STRIP, len(left), _ROWS_PER_STRIP)
    ):
        batch = encoded_left.take(batch_rows)
        rows = batch.row_of_values()
        is_rare = ~is_frequent[batch.values]
        left_incidence = np.zeros((len(batch_rows), len(frequent)), np.float32)
        left_incidence[rows[~is_rare], column_index[batch.values[~is_rare]]] = 1
        overlap = (left_incidence @ right_incidence).astype(np.int64)
        matches = postings.take(batch.values[is_rare])
        flat_indices = (
            np.repeat(rows[is_rare] * len(right), matches.lengths) + matches.values
        )
        np.add.at(overlap.ravel(), flat_indices, 1)
        yield batch_rows, overlap
