"""Check connected components and distances against BFS on graphs too large for a single task."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from fleetglass.operators import graph, graph_tasks
from fleetglass.schemas import STRING, columns
from fleetglass.session import create_small_dataframe, temporarily
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_edges(seed):
    """Generate small components, a large one with a hub and chains, duplicates and a self-loop."""
    rng = random.Random(seed)
    sparse = [(f"s{rng.randrange(500)}", f"s{rng.randrange(500)}") for _ in range(200)]
    dense = [(f"é{rng.randrange(150)}", f"é{rng.randrange(150)}") for _ in range(250)]
    hub = [("é0", f"leaf{i}") for i in range(200)]
    chains = [
        (f"t{i}-{step}", f"t{i}-{step + 1}") for i in range(8) for step in range(25)
    ]
    bridges = [(f"leaf{i}", f"t{i}-0") for i in range(8)]
    return [*sparse, *dense, *hub, *hub[:50], *chains, *bridges, ("loop", "loop")]


def compute_distances(edges, source):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def create_edges_df(spark, edges):
    return create_small_dataframe(spark, edges, columns(a=STRING, b=STRING))


def collect_components(components_df):
    components = defaultdict(list)
    for node, component in components_df.collect():
        components[component].append(node)
    return components


def test_connected_components_match_bfs(spark):
    edges = generate_edges(1)
    components = collect_components(
        graph.connected_components(create_edges_df(spark, edges))
    )
    assert sum(map(len, components.values())) == len(
        {node for edge in edges for node in edge}
    )
    for component, members in components.items():
        assert sorted(members) == sorted(compute_distances(edges, component))


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls, contract = [], graph._contract
    monkeypatch.setattr(
        graph, "_contract", lambda *args: calls.append(1) or contract(*args)
    )
    chain_df = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    assert [
        len(members)
        for members in collect_components(graph.connected_components(chain_df)).values()
    ] == [1001]
    assert len(calls) <= 10


def test_nearest_source_matches_bfs(spark):
    edges = generate_edges(2)
    sources = ["t0-9", "t1-9", "t1-9", "s1", "s2", "s3", "s4", "unlinked"]
    nearest = {}
    for source in sources:
        for node, hops in compute_distances(edges, source).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    sources_df = create_small_dataframe(spark, zip(sources), columns(node=STRING))
    result_df = graph.nearest_source(create_edges_df(spark, edges), sources_df)
    assert_same_rows(
        result_df, [(node, source, hops) for node, (hops, source) in nearest.items()]
    )


def test_long_chain_is_searched_in_partitions_within_edge_limit(spark, monkeypatch):
    labels, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df, label: labels.append(label) or materialize(df, label),
    )
    chain_df = spark.range(400).selectExpr("xxhash64(id) AS a", "xxhash64(id + 1) AS b")
    result_df = graph.nearest_source(chain_df, spark.sql("SELECT xxhash64(0L) AS node"))
    assert_same_rows(
        result_df, spark.range(401).selectExpr("xxhash64(id)", "xxhash64(0L)", "id")
    )
    assert labels.count("reached") <= 20
    partitioned_df, _ = graph._partition_edges(
        create_edges_df(spark, generate_edges(3))
    )
    assert (
        max(row["count"] for row in partitioned_df.groupBy("cell").count().collect())
        == 150
    )


def test_graph_within_edge_limit_is_searched_by_component_in_parallel(
    spark, monkeypatch
):
    assignments_per_iteration = []
    materialize = graph.materialize

    def materialize_spy(df, label):
        if label == "reached":
            assignments_per_iteration.append(
                set(df.select("cell", spark_partition_id()).collect())
            )
        return materialize(df, label)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    monkeypatch.setattr(graph, "_all_cores_for", lambda *_: 4)
    nodes_df = spark.range(180)
    chains_df = nodes_df.filter("id % 3 < 2").selectExpr("id AS a", "id + 1 AS b")
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}):
        result_df = graph.nearest_source(
            chains_df, nodes_df.filter("id % 3 = 0").toDF("node")
        )
    assert_same_rows(result_df, nodes_df.selectExpr("id", "id - id % 3", "id % 3"))
    (assignments,) = assignments_per_iteration
    assert (
        len(assignments) == len({partition_id for _, partition_id in assignments}) == 4
    )


def test_chunk_batches_respects_edge_limit():
    batches = [pa.record_batch({"n": range(size)}) for size in (3, 11, 1, 2)]
    assert [len(chunk) for chunk in graph_tasks._chunk_batches(iter(batches), 5)] == [
        5,
        5,
        5,
        2,
    ]
