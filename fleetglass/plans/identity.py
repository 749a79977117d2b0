"""Identity resolution for devices linked directly or transitively by shared installations.

The graph is bipartite, with device and installation nodes. Pairwise device edges would grow
quadratically with installation size, and one placeholder installation has very many devices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, substr

from fleetglass.operators.graph import connected_components, nearest_source
from fleetglass.operators.skew import HotKeys, lookup_join

_DEVICE_PREFIX = "d"
_INSTALLATION_PREFIX = "i"


def _make_node_id(prefix: str, id_column: str) -> Column:
    return concat(lit(prefix), id_column)


def _strip_node_prefix(node_column: str) -> Column:
    return substr(node_column, lit(2))


def _devices(device_map: DataFrame) -> DataFrame:
    return device_map.filter(col("device_id") != "").select("device_id").distinct()


def _select_device_nodes(nodes: DataFrame) -> DataFrame:
    devices = nodes.filter(col("node").startswith(_DEVICE_PREFIX))
    return devices.withColumn("device_id", _strip_node_prefix("node")).drop("node")


def _build_edges(device_map: DataFrame) -> DataFrame:
    """Build device-installation edges, skipping single-device installations, which link nothing."""
    valid_rows = device_map.filter(
        (col("device_id") != "") & (col("instance_id") != "")
    )
    edges = valid_rows.select("device_id", "instance_id").distinct()
    shared_installations = (
        edges.groupBy("instance_id").count().filter(col("count") > 1).drop("count")
    )
    hot_keys = HotKeys(valid_rows, ["instance_id"])
    return lookup_join(
        edges, shared_installations, ["instance_id"], hot=hot_keys
    ).select(
        _make_node_id(_DEVICE_PREFIX, "device_id").alias("a"),
        _make_node_id(_INSTALLATION_PREFIX, "instance_id").alias("b"),
    )


def device_identity_groups(device_map: DataFrame) -> DataFrame:
    """Return each device's group ID (smallest device ID) and size, ignoring null and empty IDs."""
    members = _select_device_nodes(connected_components(_build_edges(device_map)))
    groups = members.groupBy("component").agg(
        F.min("device_id").alias("group_id"), count("*").alias("group_size")
    )
    device_groups = lookup_join(members, groups, ["component"])
    return (
        _devices(device_map)
        .join(device_groups, "device_id", "left")
        .select(
            "device_id",
            coalesce("group_id", "device_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def flagged_device_distance(device_map: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each device's nearest flagged device and its distance in shared-installation hops.

    Ties are broken by smallest ID. Both values are null if no flagged device is reachable.
    """
    flagged = scores.filter(col("is_flagged") & (col("device_id") != ""))
    sources = flagged.select(_make_node_id(_DEVICE_PREFIX, "device_id").alias("node"))
    distances = _select_device_nodes(
        nearest_source(_build_edges(device_map), sources)
    ).select(
        "device_id",
        (col("steps") / 2).cast("int").alias("hops"),
        _strip_node_prefix("source").alias("nearest_flagged"),
    )
    return _devices(device_map).join(distances, "device_id", "left")
