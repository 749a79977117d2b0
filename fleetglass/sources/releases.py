"""Store differentially private releases and track the privacy budget they spend in a ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType, StructType

from fleetglass.functions.dates import utc_now
from fleetglass.schemas import DOUBLE, STRING, UTC_TIME, columns
from fleetglass.sources import files
from fleetglass.sources.journal import Journal, Record
from fleetglass.sources.tags import PRIVATE_RELEASE, Tag, with_tag
from fleetglass.sources.writers import write_parquet

_LEDGER_ENTRY_SCHEMA = columns(
    periods=ArrayType(STRING), epsilon=DOUBLE, delta=DOUBLE, released_at=UTC_TIME
)
_ALL_PERIODS = "all"


class ReleaseStore:
    """A write-once store for noisy counts, so that noise is sampled only once per period.

    Repeated releases of the same counts would let the noise be averaged out, so a period already in
    the ledger cannot be republished. Counts become readable only once their entry is committed.
    """

    def __init__(self, spark: SparkSession, path: str, tag: Tag = PRIVATE_RELEASE):
        self._spark = spark
        self._path = path
        self._tag = tag
        self._entries: list[Record] = []

    def periods(self) -> set[str]:
        """Return the periods that have been published."""
        self._open_ledger()
        return self._known_periods()

    def publish(
        self,
        counts_df: DataFrame,
        periods: Sequence[str],
        epsilon: float,
        delta: float = 0.0,
    ) -> None:
        """Write the counts for ``periods``, recording ``epsilon`` and ``delta`` as spent by each."""
        ledger = self._open_ledger()
        if already_published := sorted(self._known_periods().intersection(periods)):
            raise ValueError(
                f"the budget of {already_published} has already been spent"
            )
        counts_df = with_tag(counts_df, self._tag)
        write_parquet(counts_df, self._folder(len(ledger)))
        entry = {
            "periods": periods,
            "epsilon": epsilon,
            "delta": delta,
            "released_at": utc_now(),
        }
        ledger.add("release", {**entry, "schema": counts_df.schema.jsonValue()})

    def publish_once(
        self, counts_df: DataFrame, epsilon: float, delta: float = 0.0
    ) -> DataFrame:
        """Publish a one-off release with no periods and return the stored counts.

        ``counts_df`` is evaluated only if the release does not exist yet.
        """
        if _ALL_PERIODS not in self.periods():
            self.publish(counts_df, [_ALL_PERIODS], epsilon, delta)
        stored_df = self.read()
        entry = self._entries[-1]
        if (entry["epsilon"], entry["delta"], stored_df.columns) != (
            epsilon,
            delta,
            counts_df.columns,
        ):
            raise ValueError(
                f"{self._path} holds another release, with other columns or budget"
            )
        return stored_df

    def read(self) -> DataFrame:
        """Read the counts for all published periods."""
        if not self._open_ledger():
            raise FileNotFoundError(f"nothing has been published in {self._path} yet")
        reader = self._spark.read.schema(
            StructType.fromJson(self._entries[-1]["schema"])
        )
        return reader.parquet(*map(self._folder, range(len(self._entries))))

    def ledger(self) -> DataFrame:
        """Return one row per published period with the privacy budget it spent."""
        entries_df = self._open_ledger().as_table(_LEDGER_ENTRY_SCHEMA)
        return entries_df.select(
            explode("periods").alias("period"), *_LEDGER_ENTRY_SCHEMA.names[1:]
        )

    def _open_ledger(self) -> Journal:
        """Open the ledger and refresh the cache. Entries are immutable, so only new ones are read."""
        ledger = Journal(self._spark, files.join(self._path, "ledger"))
        cached = self._entries
        self._entries = cached + [
            ledger[index] for index in range(len(cached), len(ledger))
        ]
        return ledger

    def _known_periods(self) -> set[str]:
        return {period for entry in self._entries for period in entry["periods"]}

    def _folder(self, index: int) -> str:
        return files.join(self._path, f"counts-{index + 1}")
