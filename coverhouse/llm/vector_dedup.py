"""Find near-duplicate embeddings by range search over a robust-pruned proximity graph.

1. Deduplicate identical vectors into nodes and partition each label's nodes into overlapping shards.
2. Build a graph per shard and merge each node's adjacency lists across shards.
3. Query each node against its nearby shards. A greedy search runs from the shard's nearest medoids
   until it is in range, then expands through all nodes in range.
4. Verify the candidates in double precision. To count each link once, only the node with the higher
   id reports it, in the other node's home shard.
5. Audit recall against brute force. If it is too low, retry with a wider search.

Nodes in the core of a dense cluster are close enough to its centre that they must all be linked.
These links are counted with prefix sums instead of searched for, so such clusters take linear time.

A vector has no links if it is null, empty or zero, has a null or non-finite component, or has a
null label or `vec_id`. Vectors of different dimensions are never compared. Rows are deduplicated by
`vec_id`, keeping the one with the greatest label and then the greatest embedding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    expr,
    flatten,
    forall,
    inline,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from coverhouse.llm import proximity_graph as graphs
from coverhouse.llm.corpus import deduplicate_by_key
from coverhouse.llm.fragments import RaggedArray, lengths_to_offsets
from coverhouse.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    deduplicate_by_content,
    assign_link_components,
)
from coverhouse.llm.tasks import (
    map_groups,
    map_cogroups,
    map_partitions,
    shuffle_partitions,
)
from coverhouse.llm.vector_shards import CORE, GUEST, HOME, assign_cells, unit_vectors
from coverhouse.operators.lookups import lookup
from coverhouse.operators.ordered import RunningAggregate, add_preceding_aggregates
from coverhouse.operators.summaries import union_by_name
from coverhouse.storage.scratch import materialize


class LowRecallError(RuntimeError):
    """Raised when audited recall is still below `min_recall` after the final attempt."""


@dataclass(frozen=True)
class VectorDedup:
    """Links vectors that share a label and have a cosine similarity of at least `threshold`.

    Each shard has about `shard_size` home nodes and stores up to about four times that many nodes.
    A query probes the shards within `spread` standard deviations of where a vector at the
    threshold would fall.

    The recall audit samples about `audit_queries` nodes per round by hash and compares them with
    all nodes. It stops once `audit_linked` sampled nodes have links, or the sampled fraction of
    nodes reaches `audit_share`.
    """

    threshold: float = 0.93
    shard_size: int = 1_024
    fan_out: int = 512
    degree: int = 20
    beam: int = 20
    spread: float = 2.0
    audit_queries: int = 4_096
    audit_linked: int = 200
    audit_share: float = 0.05
    min_recall: float = 0.95
    attempts: int = 4

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return `n_links`, `component_id` and a `kept` flag for each `vec_id`.

        `component_id` is the smallest id in the connected component. Every row also carries
        `audited_recall` and the number of `audited_links` it is based on. Recall is null if the
        audit found no links.
        """
        df = vectors.select(
            col("vec_id").cast("long").alias("id"), "label", "embedding"
        )
        hashed = _with_content_hash(
            deduplicate_by_key(df, "id", ["label", "embedding"])
        )
        nodes = materialize(deduplicate_by_content(hashed, "cell", "embedding"))
        summaries, audit_columns = self._audited_links(nodes)
        components = assign_link_components(hashed, summaries).selectExpr(
            "id AS vec_id",
            "n_links",
            "class_id AS component_id",
            "id = class_id AS kept",
        )
        null_id_rows = df.filter("id IS NULL").selectExpr("id", "0L", "id", "true")
        return components.union(null_id_rows).withColumns(audit_columns)

    def _audited_links(self, nodes: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        expected, searcher = self._audit(nodes), self
        for _ in range(self.attempts):
            summaries = materialize(searcher._links(nodes))
            found = summaries.groupBy("node").agg(F.sum("links").alias("found"))
            recall_expr = expr("avg(least(coalesce(found, 0) / expected, 1))")
            recall, n_links = (
                lookup(expected, found, "node")
                .agg(recall_expr, F.sum("expected"))
                .first()
            )
            if recall is None or recall >= self.min_recall:
                return summaries, {
                    "audited_recall": lit(recall).cast("double"),
                    "audited_links": lit(n_links or 0).cast("long"),
                }
            searcher = replace(
                searcher, beam=2 * searcher.beam, spread=searcher.spread + 1
            )
        raise LowRecallError(
            f"Recall is {recall:.3f} after {self.attempts} ever wider searches."
        )

    def _links(self, nodes: DataFrame) -> DataFrame:
        # Moving a vector by the threshold distance changes its margin between two centroids by this
        # amount divided by the square root of the dimension.
        deviation = math.sqrt(2) * math.sqrt(2 - 2 * self.threshold)
        probe_margin = self.spread * deviation
        max_nodes = 4 * self.shard_size
        assignments = assign_cells(
            nodes, self.shard_size, self.fan_out, probe_margin, self.threshold
        )

        # Hash-partition cells that k-means could not split into `parts`; queries probe every part.
        # Large query sets are likewise split into batches (`lots`), with one search per part and
        # batch. Guest nodes only improve graph connectivity, so a cell with too many stores none.
        role = col("role")
        is_query = col("zone") != CORE
        n_guests = count_if(role == GUEST)
        n_stored = count_if(role == HOME) + when(
            n_guests <= max_nodes, n_guests
        ).otherwise(0)
        cell_stats = materialize(
            assignments.groupBy("cell").agg(
                (n_guests <= max_nodes).alias("stores_guests"),
                ceil(n_stored / max_nodes).alias("parts"),
                ceil(count_if(is_query) / max_nodes).alias("lots"),
                F.sum(when(~is_query, col("copies"))).alias("core_copies"),
                F.min(when(role == HOME, col("node"))).alias("first_home"),
            )
        )
        salted = lookup(
            assignments, cell_stats.filter("parts > 0 AND lots > 0"), "cell", "inner"
        ).withColumns(
            {
                "is_stored": (role == HOME) | ((role == GUEST) & col("stores_guests")),
                **{
                    name: pmod(xxhash64("node"), f"{name}s") for name in ("part", "lot")
                },
            }
        )
        summaries = self._searched_links(salted)
        if (dense_cells := cell_stats.filter("core_copies > 0")).isEmpty():
            return summaries
        core_nodes = lookup(assignments.filter(~is_query), dense_cells, "cell", "inner")
        return summaries.union(materialize(_summarize_core_links(core_nodes)))

    def _searched_links(self, df: DataFrame) -> DataFrame:
        n_partitions = shuffle_partitions(df.sparkSession)
        stored_nodes = df.filter("is_stored").select(
            "cell", "part", "lots", "node", "embedding"
        )
        shard_adjacency = map_groups(
            stored_nodes.repartition(n_partitions, "cell", "part"),
            ["cell", "part"],
            self._build,
            "cell long, part long, lots long, node long, neighbours array<long>",
        )
        merged_adjacency = (
            shard_adjacency.groupBy("node")
            .agg(
                array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
                collect_list(struct("cell", "part", "lots")).alias("shards"),
            )
            .selectExpr("node", "neighbours", "inline(shards)")
            .withColumn("lot", expr("explode(sequence(0L, lots - 1))"))
        )
        search_rows = df.select(
            "node", "copies", "embedding", "cell", "role", inline(_search_assignments())
        )
        keys = ["cell", "part", "lot"]
        return map_cogroups(
            search_rows.repartition(n_partitions, *keys),
            merged_adjacency,
            keys,
            self._search,
            LINK_SUMMARY_SCHEMA,
        )

    @property
    def _nearly_in_range(self) -> float:
        """Relaxed threshold for expansion, as nodes just out of range may connect those in range."""
        return 1 - 1.5 * (1 - self.threshold) - 1e-4

    def _build(self, shard: pa.Table):
        shard = shard.sort_by("node")
        points = unit_vectors(shard["embedding"]).astype(np.float32)
        graph = graphs.build_graph(
            points, self.degree, self.beam, self._nearly_in_range
        )
        node_ids = shard["node"].to_numpy()
        is_edge = graph >= 0
        neighbours = RaggedArray(
            node_ids[graph[is_edge]], lengths_to_offsets(is_edge.sum(1))
        )
        return (
            shard["cell"],
            shard["part"],
            shard["lots"],
            node_ids,
            neighbours.as_lists(),
        )

    def _search(self, group: pa.Table, adjacency: pa.Table):
        group = group.sort_by("node")
        shard = group.filter(group["hosts"])
        query_rows = group.filter(group["asks"])
        if not len(shard) or not len(query_rows):
            return [], [], []
        node_ids = shard["node"].to_numpy()
        query_ids = query_rows["node"].to_numpy()
        points_f64 = unit_vectors(shard["embedding"])
        queries_f64 = unit_vectors(query_rows["embedding"])
        points = points_f64.astype(np.float32)
        is_home = shard["role"].to_numpy() == HOME

        def to_local_indices(ids: np.ndarray) -> np.ndarray:
            return pc.index_in(ids, pa.array(node_ids)).fill_null(-1).to_numpy()

        # Use edges built in any shard, provided both endpoints are stored in this one.
        neighbours = RaggedArray.from_lists(
            adjacency.sort_by("node")["neighbours"].combine_chunks()
        )
        graph = -np.sort(
            -graphs.to_padded_matrix(
                RaggedArray(to_local_indices(neighbours.values), neighbours.offsets)
            )
        )
        graph = graph[:, : max(1, (graph >= 0).sum(1).max())]
        edges = graphs.to_undirected(graph)
        min_similarity = self._nearly_in_range
        medoids = graphs.find_region_medoids(points)
        n_seeds = 2 + self.beam // 16

        copies = np.r_[shard["copies"].to_numpy(), query_rows["copies"].to_numpy()]
        accumulator = LinkAccumulator(np.r_[node_ids, query_ids], copies)
        for start in range(0, len(query_ids), graphs.QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + graphs.QUERY_BATCH_SIZE)
            queries = queries_f64[batch_slice].astype(np.float32)
            entry_points = medoids[
                np.argsort(-queries @ points[medoids].T)[:, :n_seeds]
            ]
            nearest = graphs.greedy_search(
                points, graph, queries, entry_points, self.beam, min_similarity
            )
            # Seed with the top result, plus the query's own node if stored here, else the next best.
            own_idx = to_local_indices(query_ids[batch_slice])[:, None]
            seeds = np.hstack(
                [nearest[:, :1], np.where(own_idx >= 0, own_idx, nearest[:, 1:n_seeds])]
            )
            is_candidate = graphs.expand_range(
                points, edges, queries, seeds, min_similarity
            )
            home_idx = np.flatnonzero(is_home & is_candidate.any(0))
            is_linked = is_candidate[:, home_idx] & (
                query_ids[batch_slice, None] > node_ids[home_idx]
            )
            is_linked &= (
                queries_f64[batch_slice] @ points_f64[home_idx].T >= self.threshold
            )
            query_idx, match_idx = np.nonzero(is_linked)
            accumulator.add(len(node_ids) + start + query_idx, home_idx[match_idx])
        return accumulator.summary()

    def _audit(self, nodes: DataFrame) -> DataFrame:
        """Return the brute-force `expected` link count for each sampled `node` that has links."""
        n_buckets = max(1, math.ceil(nodes.count() / self.audit_queries))
        counts = []
        n_linked = 0
        for bucket in range(max(1, math.ceil(self.audit_share * n_buckets))):
            sampled = nodes.filter(pmod(xxhash64("node"), lit(n_buckets)) == bucket)
            queries = sampled.orderBy("node").limit(2 * self.audit_queries).toArrow()
            counts.append(materialize(self._brute_force_counts(nodes, queries)))
            if (n_linked := n_linked + counts[-1].count()) >= self.audit_linked:
                break
        return union_by_name(counts)

    def _brute_force_counts(self, nodes: DataFrame, query_table: pa.Table) -> DataFrame:
        queries_bc = nodes.sparkSession.sparkContext.broadcast(query_table)

        def count_links(batches: Iterator[pa.RecordBatch]):
            queries = queries_bc.value
            query_cells = queries["cell"].to_numpy()
            query_ids = queries["node"].to_numpy()
            counts = np.zeros(len(queries), np.int64)
            for block in chain.from_iterable(
                pa.table(batch).to_batches(1_024) for batch in batches
            ):
                for cell in np.intersect1d(block["cell"].to_numpy(), query_cells):
                    candidates = block.filter(pc.equal(block["cell"], cell))
                    query_idx = np.flatnonzero(query_cells == cell)
                    query_vectors = unit_vectors(queries["embedding"].take(query_idx))
                    similarities = (
                        query_vectors @ unit_vectors(candidates["embedding"]).T
                    )
                    # Exclude pairs within rounding error of the threshold from the expected count.
                    is_linked = similarities >= self.threshold + 1e-12
                    is_linked &= (
                        query_ids[query_idx, None] != candidates["node"].to_numpy()
                    )
                    counts[query_idx] += is_linked @ candidates["copies"].to_numpy()
            yield query_ids[counts > 0], counts[counts > 0]

        partial_counts = map_partitions(
            nodes.drop("content"), count_links, "node long, links long"
        )
        return partial_counts.groupBy("node").agg(F.sum("links").alias("expected"))


def _summarize_core_links(core_nodes: DataFrame) -> DataFrame:
    """Count core links with prefix sums. As in any cell, a node links to lower-id home nodes."""
    is_home = col("role") == HOME
    copies = col("copies")
    sums = {
        "homes": RunningAggregate.sum(when(is_home, copies)),
        "anyone": RunningAggregate.sum(copies),
    }
    prefix_sums = add_preceding_aggregates(
        core_nodes.drop("embedding"), "cell", ["node"], sums
    )
    higher_id_copies = when(
        is_home, col("core_copies") - col("anyone") - copies
    ).otherwise(0)
    n_links = (col("homes") + higher_id_copies).alias("links")
    return prefix_sums.select(
        "node", n_links, col("first_home").alias("joined_to")
    ).filter("links > 0")


def _search_assignments() -> Column:
    """Return the (`part`, `lot`) searches that use a row as a graph node, a query or both."""

    def make_assignment(part: Column, query_batch: Column) -> Column:
        is_graph_node = (col("is_stored") & (part == col("part"))).alias("hosts")
        is_query = ((col("zone") != CORE) & (query_batch == col("lot"))).alias("asks")
        return struct(
            part.alias("part"), query_batch.alias("lot"), is_graph_node, is_query
        )

    parts = expr(f"IF(zone != {CORE}, sequence(0L, parts - 1), array())")
    query_batches = expr("IF(is_stored, sequence(0L, lots - 1), array())")
    query_assignments = transform(parts, lambda part: make_assignment(part, col("lot")))
    graph_assignments = transform(
        query_batches, lambda batch: make_assignment(col("part"), batch)
    )
    return concat(query_assignments, F.filter(graph_assignments, lambda x: ~x["asks"]))


def _with_content_hash(df: DataFrame) -> DataFrame:
    """Add the initial `cell`, and a 128-bit `content` hash for vectors eligible for linking."""
    is_valid = (
        col("label").isNotNull()
        & forall(
            "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
        )
        & exists("embedding", lambda value: value != 0)
    )
    hash_halves = [
        xxhash64(lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    ]
    return df.withColumns(
        {
            "content": when(is_valid, struct(*hash_halves)),
            "cell": xxhash64("label", size("embedding")),
        }
    )
