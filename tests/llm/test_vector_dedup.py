import math

import numpy as np
import pytest

from coverhouse.llm import proximity_graph as graphs
from coverhouse.llm.jobs import near_duplicate_embeddings
from coverhouse.llm.vector_dedup import LowRecallError, VectorDedup
from tests.compare import values
from tests.llm.brute_force import find_connected_components
from tests.llm.made_up import frame

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic embeddings and their expected connected components.

    Includes pairs on both sides of the similarity threshold, exact duplicates, and a dense
    cluster containing a third of the rows.
    """
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1_400, 32))
    perturbed = base[:500] + rng.normal(size=(500, 32)) * rng.uniform(
        0.1, 0.5, (500, 1)
    )
    dense_cluster = base[-1] + rng.normal(size=(1_000, 32)) * 0.1
    points = np.vstack([base, perturbed, base[:100], dense_cluster]).astype(np.float32)
    labels = np.r_[np.arange(2_000) % 2, np.ones(1_000, int)]
    ids = rng.permutation(len(points))

    normalized = l2_normalize(points.astype(float))
    adjacency = np.triu(
        (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels), 1
    )
    expected = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return frame(spark, "embeddings", [*zip(ids, points.tolist(), labels)]), np.array(
        expected
    )


@pytest.mark.parametrize("fan_out", [64, 5])
def test_finds_links_with_high_recall_and_no_false_positives(
    planted, fan_out, like_a_cluster
):
    vectors_df, expected = planted
    result_df = VectorDedup(shard_size=100, fan_out=fan_out).components(vectors_df)
    actual = np.array(values(result_df, *COLUMNS, "audited_recall"))
    assert (actual[:, 0] == expected[:, 0]).all() and (
        actual[:, 1] <= expected[:, 1]
    ).all()
    assert (expected[actual[:, 2].astype(int), 2] == expected[:, 2]).all()
    for mask in (expected[:, 1] < 9, expected[:, 1] >= 9):
        assert actual[mask, 1].sum() >= 0.97 * expected[mask, 1].sum()
    has_links = expected[:, 1] > 0
    recall = (actual[has_links, 1] / expected[has_links, 1]).mean()
    assert actual[0, 4] == pytest.approx(recall, abs=0.01)


def test_audit_widens_search_or_raises_on_low_recall(planted):
    weak_config = dict(shard_size=40, spread=0, beam=4, min_recall=0.995)
    # Exclude the dense cluster because its links are found regardless of search quality.
    vectors_df = planted[0].limit(2_000)
    with pytest.raises(LowRecallError):
        VectorDedup(**weak_config, attempts=1).components(vectors_df)
    assert (
        VectorDedup(**weak_config).components(vectors_df).first().audited_recall
        >= 0.995
    )


def test_chunks_inseparable_cluster_without_losing_links(spark):
    collinear_rows = [(exponent, [2.0**exponent, 0], 0) for exponent in range(-60, 60)]
    result_df = VectorDedup(shard_size=8).components(
        frame(spark, "embeddings", collinear_rows)
    )
    assert values(result_df, "n_links", "component_id") == [(119, -60)] * 120


@pytest.mark.parametrize("fan_out", [64, 3])
def test_counts_links_once_for_overlapping_clusters_and_border_points(spark, fan_out):
    rng = np.random.default_rng(18)
    centroids = l2_normalize(
        rng.normal(size=24) + rng.normal(size=(3, 24)) * [[0], [0.15], [0.4]]
    )
    noise = rng.normal(size=(1_500, 24)) * rng.choice(
        [0.01] * 4 + [0.04, 0.07], (1_500, 1)
    )
    points = np.vstack(
        [np.repeat(centroids, 500, 0) + noise, rng.normal(size=(400, 24))]
    )
    points = rng.permutation(np.vstack([points, points[::30]])).astype(np.float32)
    normalized = l2_normalize(points.astype(float))
    links = np.argwhere(np.triu(normalized @ normalized.T >= 0.93, 1)).tolist()
    expected = np.array(find_connected_components(range(len(points)), links))

    vectors_df = frame(
        spark, "embeddings", [(n, row, 0) for n, row in enumerate(points.tolist())]
    )
    result_df = VectorDedup(shard_size=64, fan_out=fan_out).components(vectors_df)
    actual = np.array(values(result_df, *COLUMNS))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        actual[:, 2] == expected[:, 2]
    ).mean() > 0.99
    assert actual[:, 1].sum() >= 0.99 * expected[:, 1].sum()


def test_dense_cluster_has_exact_link_counts_and_skips_graph_build(spark):
    class CheckedVectorDedup(VectorDedup):
        def _build(self, shard):
            assert (
                shard["node"].to_numpy().max() < 0
            ), "A member of the crowd is in a graph."
            return super()._build(shard)

    value_sql = (
        "float(IF(id < 0, 1, 0.1) * xxhash64(id, n) / pow(2, 63) + IF(id < 0, 0, 1))"
    )
    vectors_df = spark.range(-2_000, 100_000).selectExpr(
        "id AS vec_id",
        "0 AS label",
        f"transform(sequence(1, 32), n -> {value_sql}) AS embedding",
    )
    grouped = (
        CheckedVectorDedup()
        .components(vectors_df)
        .filter("vec_id >= 0")
        .groupBy("n_links", "component_id")
    )
    assert values(grouped.count(), "n_links", "component_id", "count") == [
        (99_999, 0, 100_000)
    ]


def test_audit_samples_until_links_are_found_or_reports_null_recall(spark):
    points = np.random.default_rng(19).normal(size=(600, 32))
    unlinked_rows = [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    rows_with_duplicate = [*unlinked_rows, (600, (2 * points[0]).tolist(), 0)]
    dedup = VectorDedup(audit_queries=150, audit_linked=2, audit_share=1)
    for rows, expected_audit in (
        (unlinked_rows, (None, 0)),
        (rows_with_duplicate, (1, 2)),
    ):
        result_df = dedup.components(frame(spark, "embeddings", rows))
        assert set(values(result_df, "audited_recall", "audited_links")) == {
            expected_audit
        }


def test_handles_edge_case_rows(spark, corpus):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2, 10)]
    rows += [
        (30, [1, 0], None),
        (31, [1, 0], None),
        (32, [1, 0], 1),
        (33, [1, 0, 0], 0),
    ]
    isolated_ids = [row[0] for row in rows] + [34]
    rows += [
        (34, [-1, 0], 0),
        (None, [1, 0], 0),
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (2, [1, -0.0], 0),
    ]
    rows += [(3, [3e38, 1e38], 0), (4, [1e-30, 7e-31], 0)]
    expected = find_connected_components(
        [1, 2, 3, 4, *isolated_ids], [(1, 2), (1, 3), (2, 3), (3, 4)]
    )
    actual = values(near_duplicate_embeddings(spark, corpus(embeddings=rows)), *COLUMNS)
    assert actual == [*expected, (None, 0, None, True)]


def test_empty_corpus_returns_empty_result(spark, corpus):
    assert near_duplicate_embeddings(spark, corpus()).isEmpty()


def test_robust_prune_drops_occluded_candidate():
    angles = np.array([0, 0.3, 0.4, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = graphs.robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, -1]]), 4, close=1
    )
    assert edges.tolist() == [[1, 3, -1, -1]]


def test_greedy_search_from_medoid_finds_nearest_neighbor():
    rng = np.random.default_rng(5)
    points = l2_normalize(rng.normal(size=(2_000, 32))).astype(np.float32)
    queries = l2_normalize(points[:250] + rng.normal(size=(250, 32)) * 0.05).astype(
        np.float32
    )
    graph = graphs.build_graph(points, degree=20, beam=20, close=0.9)
    entry_points = np.full((250, 1), graphs.find_medoid(points))
    neighbors = graphs.greedy_search(points, graph, queries, entry_points, beam=20)
    assert (neighbors[:, 0] == np.arange(250)).mean() >= 0.97


def make_topic_clusters(rng, count, dimension=256):
    """Generate points around 30 topic centroids.

    The centroids are roughly equidistant, so no topic guides a greedy search toward another.
    """
    centroids = rng.normal(size=(30, dimension))
    return centroids[np.arange(count) % 30] + 0.6 * rng.normal(size=(count, dimension))


def test_every_cluster_in_shard_has_medoid():
    points = l2_normalize(make_topic_clusters(np.random.default_rng(6), 2_000))
    assert set(graphs.find_region_medoids(points) % 30) == set(range(30))


def test_first_attempt_finds_near_duplicates_in_well_separated_clusters(spark):
    rng = np.random.default_rng(7)
    base = make_topic_clusters(rng, 3_000)
    points = np.vstack([base, base[:600] + 0.3 * rng.normal(size=(600, 256))])
    normalized = l2_normalize(points.astype(np.float32).astype(float))
    expected = (normalized @ normalized.T >= 0.93).sum(1) - 1
    vectors_df = frame(
        spark, "embeddings", [(n, row, 0) for n, row in enumerate(points.tolist())]
    )
    actual = np.array(
        values(VectorDedup(attempts=1).components(vectors_df), "vec_id", "n_links")
    )
    assert (actual[:, 1] <= expected).all() and actual[
        :, 1
    ].sum() >= 0.99 * expected.sum() > 1_000


def test_greedy_search_stops_early_at_similarity_threshold():
    angles = np.arange(10) / 10
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    chain = np.array([[*range(1, 10), -1]]).T
    start = np.array([[0]])
    assert graphs.greedy_search(points, chain, points[9:], start, 2).tolist() == [
        [9, 8]
    ]
    neighbors = graphs.greedy_search(
        points, chain, points[9:], start, 2, enough=math.cos(0.35)
    )
    assert neighbors.tolist() == [[6, 5]]
