"""As-of joins and schema migration for the sparse daily enrichment view."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct
from pyspark.sql.types import StructType

from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.skew import lookup_join
from fleetglass.plans.upkeep import ENRICHMENT_ORDER_COLUMNS, ENRICHMENT_VALUE_COLUMNS
from fleetglass.sources.readers import scan_versioned_view
from fleetglass.sources.runs import run_folder
from fleetglass.sources.tags import DEVICE_DATA, DEVICE_OUTPUT, Tag, with_tag
from fleetglass.sources.writers import write_partitioned_without_shuffle, write_parquet

_CAST_FAILURES_COLUMN = "_unconverted"


def enrich_as_of(activity: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Left-join each row to its device's latest enrichment on or before its ``event_date``.

    Ties within a day are broken by latest write, then by greatest values. Both sides are first
    deduplicated by device and day, so window partition sizes are bounded by the number of days.
    """
    keys = ["device_id", "event_date"]
    record = struct(*ENRICHMENT_ORDER_COLUMNS, *ENRICHMENT_VALUE_COLUMNS)
    by_device_day = enrichment.groupBy(
        "device_id", col("snapshot_date").alias("event_date")
    )
    activity_keys = activity.select(*keys).distinct()
    timeline = by_device_day.agg(F.max(record).alias("row")).unionByName(
        activity_keys, allowMissingColumns=True
    )
    latest_record = F.max("row").over(
        Window.partitionBy("device_id").orderBy("event_date")
    )
    forward_filled = filter_not_null(timeline, *keys).withColumn(
        "latest", latest_record
    )
    matched = forward_filled.filter("row IS NULL AND latest IS NOT NULL")
    output_cols = (
        f"latest.{name}" for name in ("snapshot_date", *ENRICHMENT_VALUE_COLUMNS)
    )
    return lookup_join(activity, matched.select(*keys, *output_cols), keys, "left")


def run_enrichment(
    activity: DataFrame, enrichment: DataFrame, output: str
) -> DataFrame:
    """Write :func:`enrich_as_of` to Parquet, tagged as device data with limited retention."""
    return write_parquet(
        with_tag(enrich_as_of(activity, enrichment), DEVICE_OUTPUT), output
    )


@dataclass(frozen=True)
class MigrationResult:
    """A migrated view and the per-column count of values set to null by failed casts."""

    table: DataFrame
    unconverted: dict[str, int]


def migrate_view(
    spark: SparkSession,
    path: str,
    schema: StructType,
    source_version: str,
    target_version: str,
    run_mode: str,
    tag: Tag = DEVICE_DATA,
) -> MigrationResult:
    """Cast all daily partitions of ``source_version`` to ``schema`` and write ``target_version``.

    The source is never modified, and its column types may vary by partition. A rerun overwrites
    the target version.
    """
    if source_version == target_version:
        raise ValueError(
            f"the target version must not be the source's, {source_version}"
        )
    scan_args = run_mode, date.min, date.max
    source_df = scan_versioned_view(
        spark, path, schema, source_version, *scan_args, lost=_CAST_FAILURES_COLUMN
    )
    cast_failures = dict(
        source_df.select(explode(_CAST_FAILURES_COLUMN))
        .groupBy("col")
        .count()
        .collect()
    )
    target_path = run_folder(path, target_version, run_mode)
    converted_df = with_tag(source_df.drop(_CAST_FAILURES_COLUMN), tag)
    write_partitioned_without_shuffle(converted_df, target_path, ["snapshot_date"])
    target_df = spark.read.schema(converted_df.schema).parquet(target_path)
    return MigrationResult(
        target_df, {name: cast_failures.get(name, 0) for name in schema.names}
    )
