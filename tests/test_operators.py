"""Compare the generic operators with window functions and brute-force results on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lead,
    lit,
    product,
    row_number,
    spark_partition_id,
)

from coverhouse.operators.components import connected_components, build_match_edges
from coverhouse.operators.lookups import lookup
from coverhouse.operators.ordered import (
    RunningAggregate,
    add_preceding_aggregates,
    add_next_value,
    add_row_numbers,
)
from coverhouse.operators.records import get_latest_per_key
from coverhouse.session import create_literal_df
from coverhouse.storage.scratch import materialize
from tests.compare import assert_tables_equal, values


@pytest.fixture
def lopsided(spark):
    return spark.range(900, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE id % 40 END AS team",
        "id * 37 % 11 AS day",
        "IF(id = 450, 0, 1 + (id % 7 - 3) / 100) * IF(id % 50 = 0, -1, 1) AS factor",
    )


def test_latest_per_key_preserves_null_values(spark):
    rows = [("a", "old", 1), ("a", None, 2), ("a", None, 2), ("b", "only", 1)]
    df = create_literal_df(spark, rows, "id string, state string, day int")
    latest_df = get_latest_per_key(df, "id", ["state"], order_by="day")
    assert values(latest_df, "id", "state") == [("a", None), ("b", "only")]


def test_row_numbers_are_consecutive_across_range_partitions(lopsided, like_a_cluster):
    order_by = [desc("day"), "id"]
    expected_col = (row_number().over(Window.orderBy(*order_by)) + 99).cast("bigint")
    assert_tables_equal(
        add_row_numbers(lopsided, "n", order_by, start=100),
        lopsided.withColumn("n", expected_col),
    )


def test_running_aggregates_span_range_partitions(lopsided, like_a_cluster):
    preceding_window = (
        Window.partitionBy("team").orderBy("day", "id").rowsBetween(-1000, -1)
    )
    expected_cols = {
        "n": count("*").over(preceding_window),
        "growth": coalesce(product("factor").over(preceding_window), lit(1.0)),
    }
    aggregates = {
        "n": RunningAggregate.count(),
        "growth": RunningAggregate.product(col("factor")),
    }
    result_df = add_preceding_aggregates(lopsided, "team", ["day", "id"], aggregates)
    assert_tables_equal(result_df, lopsided.withColumns(expected_cols))
    hot_key_df = result_df.withColumn("task", spark_partition_id()).filter(
        "team = 7 AND n >= 0"
    )
    assert len(set(values(hot_key_df, "task"))) > 1


def test_next_value_matches_lead_across_range_partitions(lopsided, like_a_cluster):
    expected_col = lead("day").over(Window.partitionBy("team").orderBy("day", "id"))
    result_df = add_next_value(lopsided, "team", ["day", "id"], "following")
    assert_tables_equal(result_df, lopsided.withColumn("following", expected_col))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1150), 150)
    edges = list(zip(chain, chain[1:])) + [(2500, node) for node in range(2000, 2400)]
    edges += [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(120)]
    edges += [(3000, 3000), (3001, None)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges[:-1]:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]

    result_df = connected_components(
        create_literal_df(spark, edges, "one bigint, other bigint")
    )
    assert values(result_df, "node", "root") == sorted(expected)


def test_group_larger_than_salt_count_stays_connected(spark):
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS trait")
    components_df = connected_components(build_match_edges(df, "id", ["trait"]))
    assert values(components_df.groupBy("root").count(), "root", "count") == [
        (0, 19_999)
    ]


def test_lookup_against_aggregated_table_uses_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=8)
    df = materialize(ids_df.selectExpr("id", "IF(id % 3 = 0, 0, id) AS key"))
    joined_df = lookup(df, df.groupBy("key").count(), "key").agg(
        F.sum("count"), F.sum("id")
    )
    assert joined_df.collect()[0][0] == 30_000**2 + 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
