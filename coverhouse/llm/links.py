"""Group linked items into near-duplicate classes without materializing the full edge list.

Exact duplicates are first collapsed into one `node`, identified by their smallest id. Tasks that
find links emit only each node's link count and one edge that preserves its connectivity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count

from coverhouse.operators.components import connected_components
from coverhouse.operators.lookups import lookup

LINK_SUMMARY_SCHEMA = "node long, links long, joined_to long"


class LinkAccumulator:
    """Counts links per node and tracks connected components with union-find, in linear memory."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, first_indices, self._place = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        self._copies = copies[first_indices]
        self._links = np.zeros(len(self._nodes), np.int64)
        self._root = np.arange(len(self._nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links, given as indices into `nodes`. Each link may be added only once."""
        left = self._place[left]
        right = self._place[right]
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self._root, grandparents := self._root[self._root]
            ):
                self._root = grandparents

    def summary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        has_links = self._links > 0
        return (
            self._nodes[has_links],
            self._links[has_links],
            self._nodes[self._root[has_links]],
        )


def deduplicate_by_content(items: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null `content`, with its `node`, number of `copies` and `columns`."""
    by_content = items.filter("content IS NOT NULL").groupBy("content")
    return by_content.agg(
        F.min("id").alias("node"),
        count("*").alias("copies"),
        *[any_value(name).alias(name) for name in columns],
    )


def clique_summaries(nodes: DataFrame, clique_key: str) -> DataFrame:
    """Build link summaries from `node` and `copies`, treating each clique as fully connected."""
    clique_totals = nodes.groupBy(clique_key).agg(
        F.sum("copies").alias("everyone"), F.min("node").alias("joined_to")
    )
    members = lookup(nodes, clique_totals, clique_key)
    return members.selectExpr("node", "everyone - copies AS links", "joined_to")


def assign_link_components(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the link count (`n_links`) and `class_id` of each item, given its `id` and `content`.

    The class id is the smallest id in the connected component. Items with null content are never
    linked.
    """
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(summaries.select("node", "joined_to"))
    linked_nodes = lookup(link_counts, roots, "node")
    nodes = lookup(deduplicate_by_content(items), linked_nodes, "node")
    return lookup(items.select("id", "content"), nodes, "content").selectExpr(
        "id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(root, node, id) AS class_id",
    )
