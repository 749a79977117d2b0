"""Connected components and shortest paths on an undirected edge list (non-null ``a`` and ``b``).

Propagating labels one hop at a time would take one Spark job per hop of the graph's diameter.
Instead, each task contracts or searches its entire local subgraph. Every pass is materialized to
shared storage, which keeps query plans short and lets the results survive executor loss.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from fleetglass.operators.graph_tasks import merge_locally, search_locally
from fleetglass.operators.ranking import number_rows
from fleetglass.operators.skew import SALT_COL, HotKeys, lookup_join
from fleetglass.schemas import BIGINT, BOOLEAN, columns
from fleetglass.session import EDGES_PER_TASK, get_setting
from fleetglass.sources.scratch import materialize, materialize_and_count

# One contraction pass: its nodes with ``parent`` and ``place``, and an upper bound on their count.
Level = tuple[DataFrame, int]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reversed_edge)))


def _num_tasks(df: DataFrame, edges: int) -> int:
    return max(1, math.ceil(edges / get_setting(df.sparkSession, EDGES_PER_TASK)))


def _all_cores_for(df: DataFrame, edges: int) -> int:
    return max(_num_tasks(df, edges), df.sparkSession.sparkContext.defaultParallelism)


def _contract(
    edges: DataFrame, size: int, num_tasks: int, attempt: int, ordered: bool
) -> DataFrame:
    """Run one contraction pass, returning each node's per-task ``root`` and its chosen ``parent``.

    All edges of a node are shuffled to its home partition, unless it is a hot key. Redrawing the
    random ranks on each pass shrinks the roots to a fraction of the nodes, as in Bögeholz et al.,
    "In-database connected component analysis" (2020).
    """
    arcs = _symmetrize_edges(edges)
    dtype = edges.schema["a"].dataType
    salted = (
        HotKeys(arcs, ["a"], size).split(arcs).repartition(num_tasks, "a", SALT_COL)
    )
    ranks = {
        f"rank_{endpoint}": xxhash64(lit(attempt), endpoint) for endpoint in ("a", "b")
    }
    merge = partial(
        merge_locally,
        limit=get_setting(edges.sparkSession, EDGES_PER_TASK),
        ordered=ordered,
    )
    if ordered:
        # Sort so that traversal positions depend only on the graph, not on input row order.
        salted = salted.sortWithinPartitions("a", "b")
    roots = salted.drop(SALT_COL).withColumns(ranks)
    roots = roots.mapInArrow(
        merge, columns(node=dtype, root=dtype, at_home=BOOLEAN, place=BIGINT)
    )
    # A node has at most one row per edge chunk here, regardless of its degree.
    node_window = Window.partitionBy("node").orderBy(desc("at_home"), "root", "place")
    parent_cols = {
        "parent": first("root").over(node_window),
        "place": first("place").over(node_window),
    }
    return roots.withColumns(parent_cols).drop("at_home").distinct()


def _contract_graph(edges: DataFrame, size: int, ordered: bool = False) -> list[Level]:
    """Contract the graph until no edges remain."""
    # The first pass is by far the largest. Later passes use fewer tasks so that each merges more.
    num_tasks = _all_cores_for(edges, 2 * size)
    is_unmerged = col("root") != col("parent")
    levels = []
    while size or not levels:
        roots = _contract(edges, size, num_tasks, len(levels), ordered)
        roots, remaining = materialize_and_count(roots, "contraction", is_unmerged)
        levels.append((roots.filter(~is_unmerged).drop("root"), 2 * size))
        endpoints = least("root", "parent").alias("a"), greatest(
            "root", "parent"
        ).alias("b")
        edges = roots.filter(is_unmerged).select(*endpoints).distinct()
        size = min(remaining, size)
        num_tasks = _num_tasks(edges, 2 * size)
    return levels


def _propagate_labels(
    levels: list[Level], label: Callable[[Column], Column]
) -> DataFrame:
    """Derive each node's ``label`` from its parent's label, which is null for top-level parents."""
    labels = levels[-1][0].select("node", label(lit(None)).alias("label"))
    for parents, max_nodes in reversed(levels[:-1]):
        hot_keys = HotKeys(parents, ["parent"], max_nodes)
        joined = lookup_join(
            parents, labels.toDF("parent", "label"), ["parent"], "left", hot_keys
        )
        labels = joined.select("node", label(col("label")).alias("label"))
    return materialize(labels, "labels") if len(levels) > 1 else labels


def _compute_components(edges: DataFrame, size: int) -> DataFrame:
    labels = _propagate_labels(
        _contract_graph(edges, size), lambda label: coalesce(label, "parent")
    )
    return labels.toDF("node", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by one member node.

    The number of passes is logarithmic in the size of the graph, regardless of its topology.
    """
    return _compute_components(*materialize_and_count(edges.select("a", "b"), "edges"))


def _partition_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Assign each edge to a ``cell``, a partition of nearby edges that fits in one task.

    Return the assigned edges and the edge count. A graph within the per-task limit is
    hash-partitioned by component across all cores, so its cells share no nodes. A larger graph is
    sorted by each node's traversal positions in the contraction passes to preserve locality.
    """
    limit = get_setting(edges.sparkSession, EDGES_PER_TASK)
    edges, size = materialize_and_count(edges.select("a", "b"), "edges")
    if size <= limit:
        components = _compute_components(edges, size).toDF("a", "component")
        joined = lookup_join(edges, components, ["a"], hot=HotKeys(edges, ["a"], size))
        cell = pmod(xxhash64("component"), lit(_all_cores_for(edges, size))).cast("int")
        return materialize(joined.select("a", "b", cell.alias("cell")), "edges"), size

    def extend_path(prefix: Column) -> Column:
        return array_append(coalesce(prefix, array(xxhash64("parent"))), col("place"))

    paths = _propagate_labels(_contract_graph(edges, size, ordered=True), extend_path)
    joined = edges
    for endpoint in ("a", "b"):
        hot_keys = HotKeys(edges, [endpoint], size)
        joined = lookup_join(
            joined, paths.toDF(endpoint, f"to_{endpoint}"), [endpoint], hot=hot_keys
        )
    joined = materialize(
        joined.select("a", "b", greatest("to_a", "to_b").alias("route")), "edges"
    )
    cell = floor((col("rn") - 1) / limit).alias("cell")
    return number_rows(joined, ["route", "a", "b"]).select("a", "b", cell), size


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the hop count ``steps``.

    Ties are broken by the smallest source. Edges are partitioned once into task-sized cells. Each
    cell runs a local breadth-first search, and reruns it only when another cell finds a better path
    to a shared boundary node. The number of passes therefore depends on how many cells a shortest
    path crosses rather than on its length.
    """
    cells, size = _partition_edges(edges)
    node_cells = cells.select(explode(array("a", "b")).alias("node"), "cell").distinct()
    shared_nodes = (
        node_cells.groupBy("node").count().filter(col("count") > 1).drop("count")
    )
    is_split = size > get_setting(edges.sparkSession, EDGES_PER_TASK)
    boundary = (
        materialize(node_cells.join(shared_nodes, "node"), "borders")
        if is_split
        else None
    )

    initial = sources.select(
        "node", lit(0).alias("steps"), col("node").alias("source")
    ).distinct()
    cost = struct("steps", "source")
    results = [initial]
    seeds = initial.join(node_cells, "node")
    known_costs = initial.select("node", cost.alias("way"))
    while True:
        active = cells.join(seeds.select("cell").distinct(), "cell", "left_semi")
        # Both sides share lineage, so rename their columns to avoid ambiguous references.
        active = active.withColumnRenamed("cell", "home")
        seeds = seeds.toDF(*seeds.columns)
        if not is_split:
            # Repartition explicitly, or Spark would coalesce small cells into a single task.
            num_tasks = _all_cores_for(edges, size)
            active = active.repartitionById(num_tasks, "home")
            seeds = seeds.repartitionById(num_tasks, "cell")
        cogrouped = active.groupBy("home").cogroup(seeds.groupBy("cell"))
        reached = materialize(
            cogrouped.applyInArrow(search_locally, seeds.schema.toNullable()), "reached"
        )
        results.append(reached.select(*initial.columns))
        if boundary is None:
            break
        # Previously known costs have a null cell, which sorts first, so they win ties.
        updates = reached.join(boundary, "node", "left_semi").select(
            "node", cost.alias("way"), "cell"
        )
        candidates = updates.unionByName(known_costs, allowMissingColumns=True).groupBy(
            "node"
        )
        best = candidates.agg(
            F.min(struct("way", col("cell").alias("finder"))).alias("best")
        )
        best, num_improved = materialize_and_count(
            best.select("node", "best.*"), "ways", isnotnull("finder")
        )
        if not num_improved:
            break
        frontier = best.join(boundary, "node").filter(col("cell") != col("finder"))
        known_costs = best.drop("finder")
        seeds = frontier.select("node", "way.*", "cell")
    nearest = (
        reduce(DataFrame.union, results).groupBy("node").agg(F.min(cost).alias("way"))
    )
    return nearest.select("node", "way.source", "way.steps")
