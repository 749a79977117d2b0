"""Count distinct two-hop neighbors without enumerating paths through high-degree hubs.

A cloned image appears as one device with many installations, listed under many accounts. A direct
join would produce their Cartesian product. Instead, accounts and installations are each grouped by
hub signature (a hash of the set of hubs they connect to), and only the signatures are paired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    count_distinct,
    least,
    lit,
    struct,
    xxhash64,
)

from fleetglass.operators.skew import HotKeys, lookup_join, many_to_many_join
from fleetglass.session import map_concurrently
from fleetglass.sources.scratch import materialize, materialize_and_count

# A hub's in-degree and out-degree both exceed this. Non-hubs yield at most this many paths per edge.
_HUB_DEGREE_THRESHOLD = 16


def _skew_aware_lookup(
    left: DataFrame, max_rows: int, right: DataFrame, how: str, *keys: str
) -> DataFrame:
    return lookup_join(left, right, keys, how, HotKeys(left, keys, max_rows))


def _paths(in_edges: DataFrame, out_edges: DataFrame, max_rows: int) -> DataFrame:
    hot_keys = HotKeys(in_edges, ["via"], max_rows), HotKeys(
        out_edges, ["via"], max_rows
    )
    return (
        many_to_many_join(in_edges, out_edges, ["via"], hot=hot_keys)
        .drop("via")
        .distinct()
    )


def _add_hub_signatures(
    edges: DataFrame, max_rows: int, hubs: DataFrame, node_col: str
) -> DataFrame:
    """Add ``is_hub`` and a 128-bit signature of each ``node_col`` node's hubs (null if none)."""
    flagged = _skew_aware_lookup(edges, max_rows, hubs, "left", "via")
    digest = struct(*(bit_xor(xxhash64(lit(seed), "via")).alias(seed) for seed in "ab"))
    signatures = (
        flagged.filter("is_hub").groupBy(node_col).agg(digest.alias(f"{node_col}_kind"))
    )
    return materialize(
        _skew_aware_lookup(flagged, max_rows, signatures, "left", node_col), "kinds"
    )


def count_two_hops(in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    """Count the distinct ``ends`` two hops from each ``start``, omitting starts that reach none.

    ``in_edges`` connects start nodes to intermediate nodes, and ``out_edges`` connects intermediate
    nodes to end nodes. Each must have two columns, with no nulls or duplicate edges.
    """
    spark = in_edges.sparkSession
    edge_dfs = (in_edges.toDF("start", "via"), out_edges.toDF("via", "end"))
    materialized = map_concurrently(
        spark, lambda edges: materialize_and_count(edges, "links"), edge_dfs
    )
    (in_edges, out_edges), max_rows = (edges for edges, _ in materialized), max(
        n for _, n in materialized
    )
    min_degree = least(count("start"), count("end"))
    all_edges = in_edges.unionByName(out_edges, allowMissingColumns=True)
    hubs = (
        all_edges.groupBy("via")
        .agg((min_degree > _HUB_DEGREE_THRESHOLD).alias("is_hub"))
        .filter("is_hub")
    )
    hubs, edges_by_col = materialize(hubs, "hubs"), {
        "start": in_edges,
        "end": out_edges,
    }
    in_edges, out_edges = map_concurrently(
        spark,
        lambda node_col: _add_hub_signatures(
            edges_by_col[node_col], max_rows, hubs, node_col
        ),
        edges_by_col,
    )

    hub_starts = in_edges.filter("is_hub")
    hub_ends = out_edges.filter("is_hub")
    signature_edges = hub_starts.select("start_kind", "via"), hub_ends.select(
        "via", "end_kind"
    )
    signature_pairs = materialize(
        _paths(*(edges.distinct() for edges in signature_edges), max_rows), "kinds"
    )
    end_counts = hub_ends.groupBy("end_kind").agg(count_distinct("end").alias("ends"))
    reachable_counts = (
        signature_pairs.join(end_counts, "end_kind").groupBy("start_kind").sum("ends")
    )
    hub_starts = hub_starts.select("start", "start_kind").distinct()
    counts_via_hubs = _skew_aware_lookup(
        hub_starts, max_rows, reachable_counts, "inner", "start_kind"
    ).drop("start_kind")

    non_hub_edges = (
        edges.filter("is_hub IS NULL").drop("is_hub") for edges in (in_edges, out_edges)
    )
    paths = _paths(*non_hub_edges, max_rows)
    max_paths = 2 * _HUB_DEGREE_THRESHOLD * max_rows
    uncounted_paths = _skew_aware_lookup(
        paths, max_paths, signature_pairs, "left_anti", *signature_pairs.columns
    )
    partial_counts = uncounted_paths.select("start", lit(1).alias("ends")).union(
        counts_via_hubs
    )
    return partial_counts.groupBy("start").agg(F.sum("ends").alias("ends"))
