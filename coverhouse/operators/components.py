"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
is logarithmic in the longest path length, the edge count never grows, and a node's neighbours are
only ever aggregated, so one huge component scales as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, pmod, when, xxhash64

from coverhouse.operators.lookups import lookup
from coverhouse.storage.scratch import materialize, staged

_NUM_SALT_BUCKETS = 16_384


def build_match_edges(
    df: DataFrame, node_column: str, match_keys: Sequence[str]
) -> DataFrame:
    """Build edges connecting all nodes with equal `match_keys`, with at most one edge per row.

    Each group is salted into buckets. Nodes link to their bucket's minimum, which links to the
    group's minimum, so no window partition holds more than one bucket or one node per bucket.
    """
    salt = pmod(xxhash64(node_column), lit(_NUM_SALT_BUCKETS))
    bucket_leader = F.min(node_column).over(Window.partitionBy(*match_keys, salt))
    non_leader_salt = when(col(node_column) != col("_leader"), salt)
    target = F.min("_leader").over(Window.partitionBy(*match_keys, non_leader_salt))
    return df.withColumn("_leader", bucket_leader).select(
        node_column, target.alias("linked_to")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Roots and isolated nodes are omitted.
    """
    left, right = edges.columns
    oriented_edges = (
        edges.select(
            greatest(left, right).alias("node"), least(left, right).alias("root")
        )
        .filter("node != root")
        .distinct()
    )
    with ExitStack() as stack:
        current_edges = stack.enter_context(staged(oriented_edges))
        while not _is_star_forest(current_edges):
            current_edges = stack.enter_context(
                staged(_small_star(_large_star(current_edges)))
            )
        return materialize(current_edges)


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that root's own minimum root, if it has one."""
    next_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return lookup(edges, next_roots, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root and connect its other roots to that minimum."""
    return (
        lookup(edges, _get_min_roots(edges), "node")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
