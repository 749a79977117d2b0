"""An activity store that applies erasure requests as they arrive."""

from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetglass.operators.columns import filter_not_null
from fleetglass.plans.governance import erase_from_table, erase_subjects
from fleetglass.schemas import STRING
from fleetglass.sources import files
from fleetglass.sources.merged_table import MergedTable
from fleetglass.sources.scratch import materialize, short_lived
from fleetglass.sources.stored_table import StoredTable
from fleetglass.sources.tags import DEVICE_DATA, Tag, with_tag
from fleetglass.sources.writers import write_parquet
from fleetglass.streaming.micro_batches import for_each_batch

# The suppression list must survive erasure of its devices, so it is not tagged as device data.
_SUPPRESSION_LIST_TAG = Tag("suppression list")


class ErasureAwareStore:
    """Stores incoming activity. Erasure requests delete a device's rows and suppress future ones.

    A lock serializes the two streams' batches, so each row is either written before its device is
    suppressed and then erased, or arrives afterwards and is filtered out. A device is added to the
    suppression list only after erasure completes, so duplicate requests are no-ops.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._rows = files.join(path, "activity")
        self._barred = MergedTable(
            spark,
            files.join(path, "barred"),
            lambda df: df.distinct(),
            _SUPPRESSION_LIST_TAG,
        )
        self._turn = Lock()

    def start(
        self,
        activity_df: DataFrame,
        requests_df: DataFrame,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume the erasure and ingestion queries."""
        StoredTable.finish_stopped_rewrite(self._spark, self._rows)
        device_ids_df = filter_not_null(requests_df, "device_id").select("device_id")
        schema = StructType([*with_tag(activity_df, DEVICE_DATA).schema]).add(
            "batch", STRING
        )
        erase_fn = partial(
            self._erase, StoredTable(self._spark, self._rows, schema, ["batch"])
        )
        checkpoint = files.join(self._path, "_checkpoint")
        return [
            for_each_batch(
                device_ids_df, erase_fn, files.join(checkpoint, "requests"), interval
            ),
            for_each_batch(
                activity_df, self._store, files.join(checkpoint, "activity"), interval
            ),
        ]

    def read(self) -> DataFrame:
        """Return the stored activity rows."""
        with self._turn:
            return StoredTable.open(self._spark, self._rows).read().drop("batch")

    @short_lived()
    def _erase(self, table: StoredTable, requests_df: DataFrame, batch_id: int) -> None:
        if self._barred:
            requests_df = requests_df.distinct().join(
                self._barred.read(), "device_id", "left_anti"
            )
        new_requests_df = materialize(requests_df, "requests")
        if new_requests_df.isEmpty():
            return
        with self._turn:
            if files.exists(self._spark, self._rows):
                erase_from_table(table, new_requests_df)
            self._barred.merge(f"batch-{batch_id}", new_requests_df)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = with_tag(batch_df, DEVICE_DATA)
        with self._turn:
            retained_df = (
                erase_subjects(tagged_df, self._barred.read())
                if self._barred
                else tagged_df
            )
            write_parquet(retained_df, files.join(self._rows, f"batch={batch_id}"))
