"""Joins and aggregations that map device risk scores to installations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from fleetglass.functions.numbers import finite_or_null, is_finite
from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.sketches import weighted_percentiles
from fleetglass.operators.skew import HotKeys, lookup_join, many_to_many_join
from fleetglass.operators.user_functions import apply_table_function
from fleetglass.schemas import (
    BIGINT,
    DEVICE_MAP,
    DEVICE_SCORES,
    DOUBLE,
    STRING,
    columns,
)

SCORED_INSTALLATIONS_SCHEMA = StructType([*DEVICE_MAP, *DEVICE_SCORES[1:]])

ROLL_UP_INPUT_SCHEMAS = (DEVICE_MAP, columns(device_id=STRING, score=DOUBLE))
ROLL_UP_OUTPUT_SCHEMA = columns(
    instance_id=STRING, device_count=BIGINT, max_score=DOUBLE
)


def _join_scores(
    device_map: DataFrame, scores: DataFrame, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return many_to_many_join(
            device_map, filter_not_null(scores, "device_id"), ["device_id"], "left"
        )
    join_keys = {
        "_id": coalesce("device_id", lit("")),
        "_missing": col("device_id").isNull(),
    }
    scores = scores.withColumns(join_keys).drop("device_id")
    return many_to_many_join(
        device_map.withColumns(join_keys), scores, list(join_keys), "left"
    )


def attach_scores(
    device_map: DataFrame, scores: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Left join each installation to all score rows for its device.

    Null device IDs match each other only when ``null_safe`` is true.
    """
    join_fn = partial(_join_scores, null_safe=null_safe)
    return apply_table_function(
        join_fn,
        (device_map, scores),
        (DEVICE_MAP, DEVICE_SCORES),
        SCORED_INSTALLATIONS_SCHEMA,
    )


def device_risk(scores: DataFrame) -> DataFrame:
    """Return each device's maximum finite ``score`` and whether any of its rows is flagged.

    ``score`` and ``is_flagged`` are each null if the device has no valid value for that column.
    """
    return (
        filter_not_null(scores, "device_id")
        .groupBy("device_id")
        .agg(
            F.max(finite_or_null(col("score"))).alias("score"),
            F.max("is_flagged").alias("is_flagged"),
        )
    )


def roll_up_to_installations(device_map: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the device count and maximum finite score per installation."""
    max_scores = scores.groupBy("device_id").agg(
        F.max(finite_or_null(col("score"))).alias("score")
    )
    installation_devices = filter_not_null(device_map, "instance_id").distinct()
    return (
        lookup_join(
            installation_devices,
            max_scores,
            ["device_id"],
            "left",
            HotKeys(device_map, ["device_id"]),
        )
        .groupBy("instance_id")
        .agg(
            count("device_id").alias("device_count"), F.max("score").alias("max_score")
        )
    )


def score_percentiles(device_map: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute score percentiles across scored installations.

    Score rows are weighted by their device's installation count, which avoids the many-to-many
    join in :func:`attach_scores`.
    """
    installation_counts = device_map.groupBy("device_id").agg(
        count("*").alias("installations")
    )
    finite_scores = scores.filter(is_finite(col("score"))).select("device_id", "score")
    weighted_scores = lookup_join(finite_scores, installation_counts, ["device_id"])
    return weighted_percentiles(weighted_scores, "score", "installations")
