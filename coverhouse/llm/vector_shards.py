"""Partition vectors into overlapping cells of similar vectors using hierarchical k-means.

Each vector is assigned to the cell of its nearest centroid (HOME) and replicated to the second
nearest (GUEST). It also probes cells whose centroids are almost as close, as a query only (VISITOR).

K-means would split a dense cluster into many cells that all probe each other, so each dense cluster
found in the sample gets a dedicated cell. Its CORE lies within half the threshold angle of its
centre, which guarantees that any two core vectors match. Its FRINGE holds the vectors close enough
to potentially match a core vector.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    size,
    sqrt,
)

from coverhouse.llm.fragments import splitmix64_mix
from coverhouse.llm.tasks import map_groups, map_cogroups, shuffle_partitions
from coverhouse.operators.lookups import lookup
from coverhouse.operators.summaries import union_by_name
from coverhouse.storage.scratch import materialize

HOME, GUEST, VISITOR = range(3)
# Values of `zone`: a regular k-means cell, or the fringe or core of a dense cluster.
ORDINARY, FRINGE, CORE = range(3)

_SAMPLES_PER_CENTROID = 64
_SAMPLES_PER_DENSE_CLUSTER = 32
_ROWS_PER_TASK = 4_096
# Tolerance well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize equal-length, finite, non-zero vectors into the rows of a float64 matrix."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_cells(
    nodes: DataFrame,
    cell_size: int,
    fan_out: int,
    probe_margin: float,
    threshold: float,
) -> DataFrame:
    """Subdivide each `cell` of (`node`, `copies`, `embedding`) rows, adding `role` and `zone`.

    Each final cell has about `cell_size` HOME nodes. Each level splits a cell into at most
    `fan_out` children, fitting centroids on a sample of about 64 nodes per centroid. A node probes
    a centroid if its cosine similarity gap to the nearest one, summed over levels, is at most
    `probe_margin / sqrt(dimension)`.
    """
    (max_cell_size,) = nodes.groupBy("cell").count().agg(F.max("count")).first()
    num_levels = max(
        1, math.ceil(math.log(max(max_cell_size or 1, cell_size) / cell_size, fan_out))
    )
    assignments = nodes.select(
        "node",
        "copies",
        "embedding",
        "cell",
        lit(HOME).alias("role"),
        lit(ORDINARY).alias("zone"),
        (probe_margin / sqrt(size("embedding"))).alias("slack"),
    )
    dense_assignments = []
    angle = math.acos(threshold)
    for _ in range(num_levels - 1):
        assignments = materialize(_split_cells(assignments, cell_size, fan_out, angle))
        dense_assignments.append(assignments.filter(col("zone") != ORDINARY))
        assignments = assignments.filter(col("zone") == ORDINARY)
    leaf_assignments = materialize(_split_cells(assignments, cell_size, fan_out, angle))
    return union_by_name([leaf_assignments, *dense_assignments]).drop("slack")


def _split_cells(
    assignments: DataFrame, cell_size: int, fan_out: int, angle: float
) -> DataFrame:
    cell_stats = assignments.groupBy("cell").agg(
        count_if(col("role") == HOME).alias("homes"),
        ceil(count("*") / _ROWS_PER_TASK).alias("lots"),
    )
    num_centroids = least(ceil(col("homes") / cell_size), lit(fan_out))
    rows = lookup(
        assignments, materialize(cell_stats.withColumn("ways", num_centroids)), "cell"
    ).filter("homes > 0")
    sample_bucket = expr("pmod(xxhash64(node, cell), greatest(homes, 1))")
    sample = rows.filter(
        (col("role") == HOME) & (sample_bucket < col("ways") * _SAMPLES_PER_CENTROID)
    )
    model_schema = "cell long, lots long, centroids binary, crowds binary"
    models = map_groups(sample, ["cell"], partial(_fit_cell, angle=angle), model_schema)
    salted = rows.withColumn("lot", expr("pmod(xxhash64(node), lots)"))
    return map_cogroups(
        salted.repartition(shuffle_partitions(assignments.sparkSession), "cell", "lot"),
        models.withColumn("lot", expr("explode(sequence(0L, lots - 1))")),
        ["cell", "lot"],
        partial(_route_to_cells, angle=angle),
        assignments.schema.toNullable().toDDL(),
    )


def _fit_cell(sample: pa.Table, angle: float):
    """Find a cell's dense cluster centres and fit k-means centroids on its remaining nodes."""
    points = unit_vectors(sample.sort_by("node")["embedding"]).astype(np.float32)
    num_centroids = sample["ways"][0].as_py()
    centroids = _k_means(points, num_centroids)
    dense_centres, remaining_points = _find_dense_clusters(points, centroids, angle)
    if len(dense_centres):
        num_centroids = math.ceil(num_centroids * len(remaining_points) / len(points))
        centroids = (
            _k_means(remaining_points, num_centroids)
            if num_centroids
            else centroids[:1]
        )
    return (
        sample["cell"][:1],
        sample["lots"][:1],
        [centroids.tobytes()],
        [dense_centres.tobytes()],
    )


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit spherical k-means centroids, dropping empty clusters."""
    centroids = np.random.default_rng(0).permutation(points)[:num_centroids]
    for _ in range(8):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(points, math.ceil(len(points) / _ROWS_PER_TASK)):
            np.add.at(sums, np.argmax(batch @ centroids.T, axis=1), batch)
        norms = np.linalg.norm(sums, axis=1)
        if norms.any():
            centroids = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _find_dense_clusters(
    points: np.ndarray, seeds: np.ndarray, angle: float
) -> tuple[np.ndarray, np.ndarray]:
    """Mean-shift each seed and return dense cluster centres and the points outside their cores."""
    centres = []
    for centre in seeds:
        for radius in (angle, angle / 2):
            vector_sum = centre + points[points @ centre >= math.cos(radius)].sum(0)
            centre = vector_sum / np.linalg.norm(vector_sum)
        if (
            is_core := points @ centre >= math.cos(angle / 2)
        ).sum() >= _SAMPLES_PER_DENSE_CLUSTER:
            centres.append(centre)
            points = points[~is_core]
    return np.array(centres, np.float32), points


def _route_to_cells(rows: pa.Table, model: pa.Table, angle: float):
    if not len(rows):
        return [[]] * 7
    points = unit_vectors(rows["embedding"])
    roles = rows["role"].to_numpy()

    def compute_similarities(column: str) -> np.ndarray:
        flat_centres = np.frombuffer(model[column][0].as_py(), np.float32).astype(
            np.float64
        )
        centres = flat_centres.reshape(-1, points.shape[1])
        return points @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T

    # The first core containing a node becomes its HOME cell; it is query-only everywhere else.
    dense_similarities = compute_similarities("crowds")
    is_core = dense_similarities >= math.cos(angle / 2) + _MARGIN
    dense_roles = np.where(
        dense_similarities >= math.cos(min(1.5 * angle, math.pi)) - _MARGIN, VISITOR, -1
    )
    dense_roles[is_core & (is_core.cumsum(1) == 1) & (roles == HOME)[:, None]] = HOME
    roles = np.where(is_core.any(1), VISITOR, roles)

    similarities = compute_similarities("centroids")
    slack = rows["slack"].to_numpy()[:, None] - (
        similarities.max(1, keepdims=True) - similarities
    )
    new_roles = np.where(slack >= 0, VISITOR, -1)
    row_indices = np.arange(len(rows))
    nearest = similarities.argmax(1)
    similarities[row_indices, nearest] = -np.inf
    new_roles[roles == HOME, similarities.argmax(1)[roles == HOME]] = GUEST
    new_roles[row_indices, nearest] = roles

    new_roles = np.hstack([new_roles, dense_roles])
    zones = np.hstack([np.full(slack.shape, ORDINARY), np.where(is_core, CORE, FRINGE)])
    slack = np.hstack([np.maximum(slack, 0), np.zeros(is_core.shape)])
    source_indices, child_indices = selected = np.nonzero(new_roles >= 0)
    parent_cells = rows["cell"].to_numpy().view(np.uint64)[source_indices]
    child_cells = splitmix64_mix(parent_cells + child_indices.astype(np.uint64)).view(
        np.int64
    )
    node_columns = (
        rows.select(["node", "copies", "embedding"]).take(source_indices).columns
    )
    return (
        *node_columns,
        child_cells,
        new_roles[selected],
        zones[selected],
        slack[selected],
    )
