"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute band hashes for each text, and collapse texts with the same words into one node.
2. Shuffle the band hashes. Nodes that share a band hash (a bucket) are candidates.
3. Verify candidates against their full n-gram sets (64-bit hashes), in tiles of bounded size.

Near duplicates share most of their buckets, so shuffling their texts to every bucket would
replicate the corpus many times. Each node is therefore assigned a `home`, the largest bucket in its
neighbourhood. Pairs with the same home are verified there, and the rest in their first shared
bucket, so each pair is verified exactly once. Buckets are never truncated: a large bucket is split
into blocks, with one tile per pair of blocks.

The tile count is quadratic in the size of a home bucket, so each node in an oversized one (a
`crowd`) is first compared only with its centroid. Nodes that are close enough form the `core`,
whose links are guaranteed without pairwise comparison. A cluster of close duplicates thus costs one
comparison per node, regardless of its size. The remaining nodes are compared in much larger tiles
that hold only their deltas from the centroid (`departures`), not their texts. For nodes with many
rare n-grams, an exact prefix filter keeps only the pairs that share one.

Words are split on ASCII whitespace or control characters and lowercased. A text with fewer than n
words is a single n-gram, so null and empty texts are duplicates of each other. Rows are
deduplicated by `doc_id`, keeping the maximum text. Rows with a null `doc_id` are never linked and
are always kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from coverhouse.llm.corpus import deduplicate_by_key, select_texts
from coverhouse.llm.departures import (
    MEMBER_SCHEMA,
    compute_centroid_deltas,
    summarize_member_links,
    with_rare_gram_groups,
)
from coverhouse.llm.fragments import (
    Fragments,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_mix,
)
from coverhouse.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    deduplicate_by_content,
    assign_link_components,
)
from coverhouse.llm.tasks import map_groups, map_slices, shuffle_partitions
from coverhouse.operators.lookups import lookup
from coverhouse.storage.scratch import materialize, staged

_BLANKS = "".join(map(chr, range(33)))
_TILE_KEYS = ("bucket", "at_home", "first_block", "second_block")
# A text takes one slot in a block, plus one per this many n-grams, capped at half the block.
_GRAMS_PER_SLOT = 2_000


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose `n`-gram sets have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. The most selective banding that achieves this within `max_hashes` is used.
    A block holds about `block_size` short texts, or the centroid deltas of `crowd_block_size` near
    duplicates.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256
    block_size: int = 256
    crowd_block_size: int = 8_192

    @property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and the number of rows per band."""
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = min(max(self.threshold**rows, 1e-12), 1 - 1e-12)
            bands = math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with its `class_id`, link count (`n_links`) and `kept` flag.

        The class id is the smallest id in the connected component, and that document is kept.
        """
        texts = select_texts(docs)
        classes = self._classes(
            deduplicate_by_key(texts, "doc_id", ["text"]), count_links=True
        )
        with_id = classes.selectExpr(
            "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
        )
        without_id = texts.filter("doc_id IS NULL").selectExpr(
            "doc_id", "doc_id", "0L", "true"
        )
        return with_id.union(without_id)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one row per near-duplicate class, preserving all columns."""
        unique_docs = deduplicate_by_key(docs, "doc_id", ["text"])
        classes = self._classes(select_texts(unique_docs), count_links=False)
        duplicate_ids = classes.filter("id != class_id").selectExpr("id AS doc_id")
        deduplicated = lookup(unique_docs, materialize(duplicate_ids), "doc_id", "anti")
        return docs.filter("doc_id IS NULL").unionByName(deduplicated)

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` for each pair of linked texts.

        Exact duplicates are represented by their smallest id.
        """
        texts = deduplicate_by_key(select_texts(docs), "doc_id", ["text"])

        def find_tile_pairs(tile: pa.Table):
            left, right, similarity = self._verify(tile)
            return *np.sort(tile["node"].to_numpy()[[left, right]], axis=0), similarity

        candidates = _find_candidates(texts, self._sketches(texts))
        tiles = self._tiles(candidates, crowds=candidates.filter(lit(False)))
        return map_groups(
            tiles,
            _TILE_KEYS,
            find_tile_pairs,
            "left_id long, right_id long, similarity double",
        )

    def _classes(self, texts: DataFrame, count_links: bool) -> DataFrame:
        def summarize_tile_links(tile: pa.Table):
            accumulator = LinkAccumulator(
                tile["node"].to_numpy(), tile["copies"].to_numpy()
            )
            left, right, _ = self._verify(tile)
            accumulator.add(left, right)
            return accumulator.summary()

        sketches = self._sketches(texts)
        candidates = _find_candidates(texts, sketches)
        crowds = self._crowds(candidates, all_linked=count_links)
        tile_summaries = map_groups(
            self._tiles(candidates, crowds),
            _TILE_KEYS,
            summarize_tile_links,
            LINK_SUMMARY_SCHEMA,
        )
        member_summaries = summarize_member_links(
            crowds, self.threshold, self.block_size, self.crowd_block_size
        )
        summaries = materialize(tile_summaries.union(member_summaries))
        classes = assign_link_components(sketches, summaries)
        return classes if count_links else classes.drop("n_links")

    def _sketches(self, texts: DataFrame) -> DataFrame:
        bands, rows = self.banding

        def compute_sketches(batch: pa.RecordBatch):
            grams = hash_word_ngrams(batch["text"], self.n)
            content_hashes = [xxh3_128_digest(grams[row]) for row in range(len(grams))]
            hashes = _band_hashes(grams, bands, rows).ravel().view(np.int64)
            buckets = RaggedArray(hashes, np.arange(len(grams) + 1) * bands)
            slots = 1 + np.minimum(
                grams.lengths // _GRAMS_PER_SLOT, (self.block_size - 1) // 2
            )
            return batch["doc_id"], content_hashes, slots, buckets.as_lists()

        schema = "id long, content binary, places long, buckets array<long>"
        return materialize(map_slices(texts, compute_sketches, schema))

    def _crowds(self, candidates: DataFrame, all_linked: bool) -> DataFrame:
        """Return the members of each multi-block home bucket with their centroid deltas.

        With `all_linked`, the core is a clique: any two members would meet the threshold even if
        their deltas were disjoint. Otherwise the centroid is an actual node, and the core is every
        node linked to it. The centroid is estimated from a one-block sample; a poor estimate only
        leaves more pairs to verify in tiles.
        """

        def estimate_centroid(block: pa.Table):
            grams = hash_word_ngrams(
                block.sort_by("node")["text"].combine_chunks(), self.n
            )
            centroid = _compute_centroid(
                [np.unique(grams[row]) for row in range(len(grams))], all_linked
            )
            return block["home"][:1], [centroid.tobytes()]

        def compare_to_centroid(batch: pa.RecordBatch):
            grams = hash_word_ngrams(batch["text"], self.n)
            size, n_missing, deltas = compute_centroid_deltas(batch["centre"], grams)
            n_added = deltas.lengths - n_missing
            n_sides = 2 if all_linked else 1
            is_core = (size - n_sides * n_missing) / (
                size + n_sides * n_added
            ) >= self.threshold
            member_columns = batch.select(["node", "copies", "home"]).columns
            return *member_columns, is_core, size, n_missing, deltas.as_lists()

        n_blocks = ceil(F.sum("places") / self.block_size).alias("blocks")
        oversized_homes = materialize(
            candidates.groupBy("home").agg(n_blocks).filter("blocks > 1")
        )
        members = candidates.select("node", "copies", "home", "text")
        sample = lookup(members, oversized_homes, "home", "inner").filter(
            "pmod(hash(node), blocks) = 0"
        )
        centroids = materialize(
            map_groups(sample, ["home"], estimate_centroid, "home long, centre binary")
        )
        member_deltas = map_slices(
            lookup(members, centroids, "home", "inner"),
            compare_to_centroid,
            MEMBER_SCHEMA,
        )
        with staged(member_deltas) as staged_deltas:
            return materialize(
                with_rare_gram_groups(staged_deltas, self.threshold, self.block_size)
            )

    def _tiles(self, candidates: DataFrame, crowds: DataFrame) -> DataFrame:
        """Replicate each candidate's text to every tile where it may have a pair to verify."""
        tagged_candidates = lookup(
            candidates, crowds.selectExpr("node", "home AS crowd"), "node"
        )
        assignments = materialize(_assign_blocks(tagged_candidates, self.block_size))
        # Tiles vary in size, and range partitioning balances them better than hash partitioning.
        # Set the partition count so Spark does not coalesce these small, CPU-heavy partitions.
        return (
            lookup(candidates, assignments, "node", "inner")
            .selectExpr("node", "copies", "home", "shared", "text", "inline(seats)")
            .withColumn("partner", expr("explode(sequence(0, partners - 1))"))
            .withColumn("first_block", least("block", "partner"))
            .withColumn("second_block", greatest("block", "partner"))
            .drop("partner", "partners")
            .repartitionByRange(
                shuffle_partitions(candidates.sparkSession), *_TILE_KEYS
            )
        )

    def _verify(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left and right row indices and similarity of each link this tile owns."""
        left, right = _owned_candidates(tile)
        unique_rows, inverse = np.unique(np.r_[left, right], return_inverse=True)
        grams = hash_word_ngrams(
            tile["text"].take(unique_rows).combine_chunks(), self.n
        )
        similarity = _jaccard_similarities(grams, *inverse.reshape(2, -1))
        is_linked = similarity >= self.threshold
        return left[is_linked], right[is_linked], similarity[is_linked]


def hash_word_ngrams(texts: pa.Array, n: int) -> RaggedArray:
    """Return each text's 64-bit n-gram hashes (at least one), in order and including duplicates."""
    fragments = Fragments.cut(texts, lambda data: (data[:-1] <= 32) & (data[1:] > 32))
    words = pc.utf8_lower(
        pc.ascii_trim(fragments.distinct.cast(pa.large_string()), _BLANKS)
    )
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    codes = fragments.codes
    is_word = pc.binary_length(words).to_numpy()[codes.values] > 0
    sequences = RaggedArray(
        hashes[codes.values[is_word]], lengths_to_offsets(is_word)[codes.offsets]
    )

    padded = sequences.framed([], [0] * n)
    rolling_hashes = padded.values.copy()
    for step in range(1, n):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes[:-step] += padded.values[step:]
    counts = np.maximum(sequences.lengths - n + 1, 1)
    return RaggedArray(
        splitmix64_mix(rolling_hashes[concat_ranges(padded.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def _band_hashes(grams: RaggedArray, bands: int, rows: int) -> np.ndarray:
    """Return one row of MinHash band hashes per text.

    Hashes and multipliers are made odd, as multiplying by an odd number permutes the odd uint32s.
    """
    odd_hashes = (grams.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    seeds = splitmix64_mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(
        bands, rows
    )
    permuted = np.empty_like(odd_hashes)
    hashes = np.empty((len(grams), bands), np.uint64)
    for band, multipliers in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
        combined = np.full(len(grams), seeds[band, 0])
        for multiplier in multipliers:
            np.multiply(odd_hashes, multiplier, out=permuted)
            combined = splitmix64_mix(
                combined ^ np.minimum.reduceat(permuted, grams.offsets[:-1])
            )
        hashes[:, band] = combined
    return hashes


def _find_candidates(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with their `text`, `copies`, `places` and `home`."""
    members = deduplicate_by_content(sketches, "places", "buckets").select(
        "node", "places", posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    copy_counts = deduplicate_by_content(sketches).select("node", "copies")
    with staged(
        lookup(members, shared_buckets, "bucket", "inner")
    ) as colliding_members:
        candidate_nodes = materialize(
            lookup(_with_home_buckets(colliding_members), copy_counts, "node")
        )
    return materialize(
        lookup(
            texts.withColumnRenamed("doc_id", "node"), candidate_nodes, "node", "inner"
        )
    )


def _compute_centroid(gram_sets: list[np.ndarray], allow_synthetic: bool) -> np.ndarray:
    """Return the majority n-grams if `allow_synthetic`, otherwise the input set closest to them."""
    grams, doc_freqs = np.unique(np.concatenate(gram_sets), return_counts=True)
    consensus = grams[2 * doc_freqs > len(gram_sets)]
    if allow_synthetic:
        return consensus
    return min(
        gram_sets,
        key=lambda gram_set: len(np.setxor1d(gram_set, consensus, assume_unique=True)),
    )


def _with_home_buckets(members: DataFrame) -> DataFrame:
    """Return each node's `shared` buckets and its `home`, the largest bucket of any neighbour."""
    largest_by_node = members.groupBy("node").agg(
        F.max(struct("size", "bucket")).alias("largest")
    )
    largest_by_bucket = (
        lookup(members, largest_by_node, "node")
        .groupBy("bucket")
        .agg(F.max("largest").alias("largest"))
    )
    return (
        lookup(members, largest_by_bucket, "bucket")
        .groupBy("node", "places")
        .agg(
            F.max("largest")["bucket"].alias("home"),
            collect_list(struct("band", "bucket")).alias("shared"),
        )
    )


def _assign_blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Assign each node a `block` per home or bucket, to compare with the first `partners` blocks.

    The `hosts` are the largest group (`party`) whose internal pairs are verified elsewhere: the
    `crowd` in a home, or the largest same-home group in a shared bucket. They occupy the last
    blocks and are compared only with non-hosts, so a bucket with only hosts produces no tiles.
    """
    memberships = expr(
        "array_append(transform(shared, each -> named_struct('bucket', each.bucket, 'at_home',"
        " false, 'party', home)), named_struct('bucket', home, 'at_home', true, 'party', crowd))"
    )
    entries = candidates.select("node", "places", inline(memberships))
    layouts = (
        entries.groupBy("bucket", "at_home", "party")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket", "at_home")
        .agg(
            expr(
                "max(struct(places, party)) FILTER (WHERE party IS NOT NULL) AS hosts"
            ),
            F.sum("places").alias("everyone"),
        )
        .selectExpr(
            "bucket",
            "at_home",
            "hosts.party AS host_party",
            f"int(ceil(coalesce(hosts.places, 0) / {block_size})) AS host_blocks",
            f"int(ceil((everyone - coalesce(hosts.places, 0)) / {block_size})) AS stranger_blocks",
        )
        .filter("stranger_blocks > 0")
    )
    is_host = expr("party = host_party")
    node_hash = F.hash("node")
    assignment = struct(
        "bucket",
        "at_home",
        when(is_host, col("stranger_blocks") + pmod(node_hash, "host_blocks"))
        .otherwise(pmod(node_hash, "stranger_blocks"))
        .alias("block"),
        (col("stranger_blocks") + when(is_host, 0).otherwise(col("host_blocks"))).alias(
            "partners"
        ),
    )
    entries_with_layout = lookup(entries, layouts, ["bucket", "at_home"], "inner")
    return entries_with_layout.groupBy("node").agg(
        collect_list(assignment).alias("seats")
    )


def _owned_candidates(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    bucket, at_home, first_block, second_block = (
        tile[name][0].as_py() for name in _TILE_KEYS
    )
    blocks = tile["block"].to_numpy()
    homes = tile["home"].to_numpy()
    left = np.flatnonzero(blocks == first_block)
    right = np.flatnonzero(blocks == second_block)
    shared_buckets = tile["shared"].combine_chunks()
    bands, buckets = (field.to_numpy() for field in shared_buckets.flatten().flatten())
    # Bands with no shared bucket default to the row index, a sentinel that matches no other row.
    bucket_matrix = np.repeat(np.arange(len(tile))[:, None], bands.max() + 1, axis=1)
    bucket_matrix[pc.list_parent_indices(shared_buckets).to_numpy(), bands] = buckets

    band_matches = bucket_matrix[left, None] == bucket_matrix[right]
    if at_home:
        is_owned = band_matches.any(2)
    else:
        is_first_shared_bucket = (
            bucket_matrix[left[:, None], band_matches.argmax(2)] == bucket
        )
        is_owned = is_first_shared_bucket & (homes[left, None] != homes[right])
    rows, columns = np.nonzero(
        np.triu(is_owned, 1) if first_block == second_block else is_owned
    )
    return left[rows], right[columns]


def _jaccard_similarities(
    grams: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of row pairs from dot products of their incidence vectors."""
    order = np.argsort(grams.values, kind="stable")
    values = grams.values[order]
    rows = grams.row_of_values()[order]
    is_new_gram = np.r_[True, values[1:] != values[:-1]][: len(values)]
    is_distinct = is_new_gram | (np.diff(rows, prepend=-1) != 0)
    rows = rows[is_distinct]
    columns = np.cumsum(is_new_gram[is_distinct]) - 1
    sizes = np.bincount(rows, minlength=len(grams))

    # Only n-grams that occur in multiple texts can contribute to an intersection.
    is_shared = np.bincount(columns) > 1
    entry_mask = is_shared[columns]
    rows = rows[entry_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[entry_mask]]
    intersections = np.zeros((len(grams), len(grams)))
    chunk_size = 4_096
    for start in range(0, is_shared.sum(), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(grams), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections[left, right] / (
        sizes[left] + sizes[right] - intersections[left, right]
    )
