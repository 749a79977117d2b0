"""Device tables maintained incrementally by merging in each new batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.counting import add_up_counts
from fleetglass.plans.telemetry import ADDRESS_KEYS
from fleetglass.sources.merged_table import MergedTable
from fleetglass.sources.tags import DEVICE_DATA

ENRICHMENT_VALUE_COLUMNS = ("os_build", "score_text", "usage_text")
ENRICHMENT_ORDER_COLUMNS = ("snapshot_date", "written_at")


class DeviceAddresses(MergedTable):
    """Event count and last-seen time per device and IP address."""

    def __init__(self, spark: SparkSession, path: str):
        merge_fn = partial(add_up_counts, keys=ADDRESS_KEYS, time="client_time")
        super().__init__(spark, path, merge_fn, DEVICE_DATA)

    def merge_activity(self, batch_id: str, activity_df: DataFrame) -> bool:
        """Merge an activity batch into the counts, unless ``batch_id`` was already processed."""
        events_df = activity_df.select(
            *ADDRESS_KEYS, lit(1).alias("cnt"), "client_time"
        )
        return self.merge(batch_id, events_df)


def latest_enrichment(rows: DataFrame) -> DataFrame:
    """Return the latest row per device, breaking ties by greatest value rather than load order."""
    latest = F.max(struct(*ENRICHMENT_ORDER_COLUMNS, *ENRICHMENT_VALUE_COLUMNS)).alias(
        "newest"
    )
    latest_df = rows.groupBy("device_id").agg(latest).select("device_id", "newest.*")
    return latest_df.select(
        "device_id", *ENRICHMENT_VALUE_COLUMNS, *ENRICHMENT_ORDER_COLUMNS
    )


class CurrentEnrichment(MergedTable):
    """One current enrichment row per device."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, latest_enrichment, DEVICE_DATA)

    def upsert(self, batch_id: str, enrichment_df: DataFrame) -> bool:
        """Upsert a batch, which may contain snapshots older than those already stored."""
        df = enrichment_df.select(
            "device_id", *ENRICHMENT_VALUE_COLUMNS, *ENRICHMENT_ORDER_COLUMNS
        )
        return self.merge(batch_id, filter_not_null(df, "device_id"))
