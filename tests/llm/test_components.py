"""Test connected components on chains, random graphs and a large star graph."""

import random

import pytest

from bidwright.llm import components, runtime
from bidwright.sources.scratch import materialize
from tests.support import make_df


def brute_force_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    groups = {node: {node} for edge in edges for node in edge}
    for node, parent in edges:
        merged = groups[node] | groups[parent]
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )


def make_graph_edges() -> list[tuple[int, int]]:
    rng = random.Random(3)
    pairs = [rng.sample(range(-40, 40), 2) for _ in range(45)]
    chain = [(node + 1, node) for node in range(100, 112)]
    return [*((max(pair), min(pair)) for pair in pairs), *chain, *chain]


@pytest.mark.parametrize("links", [[], make_graph_edges()], ids=["empty", "tangled"])
def test_nodes_map_to_minimum_id_in_component(spark, links):
    with runtime.workspace(spark):
        edges_df = materialize(make_df(spark, "node bigint, parent bigint", links))
        assert sorted(
            components.connected_components(edges_df).collect()
        ) == brute_force_components(links)


def test_high_degree_node_does_not_skew_partitions(spark, monkeypatch):
    session = spark.newSession()
    n_edges = 80_000
    max_rows_per_file = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts = materialized_df.groupBy("_metadata.file_name").count().collect()
        max_rows_per_file.append(max(n_rows for _, n_rows in row_counts))
        return materialized_df

    monkeypatch.setattr(components, "materialize", materialize_spy)
    with runtime.workspace(session):
        nodes = session.range(1, n_edges + 1, numPartitions=8)
        star_edges = materialize(
            nodes.selectExpr("id as node", "least(id - 1, 1) as parent")
        )
        assert (
            components.connected_components(star_edges).filter("parent = 0").count()
            == n_edges
        )
    assert max(max_rows_per_file) < n_edges / 3
