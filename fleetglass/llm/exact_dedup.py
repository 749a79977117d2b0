"""Incremental exact deduplication of a growing folder of documents, using stateful streaming.

For each digest, RocksDB stores the id and locator (file and row index) of the first document seen.
There is no watermark, so state never expires, and no text is stored in it. A later document with
the same digest is a candidate duplicate: both texts are fetched by locator and compared in full,
so a hash collision never merges different texts.

The state belongs to a streaming aggregation, which partially aggregates before the shuffle, so a
text with a billion duplicates costs one row per task. State and decisions are stored in a shared
folder, and a batch that is retried after a failure overwrites its own decisions.
"""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetglass.llm.batches import use_small_batches
from fleetglass.llm.documents import (
    ascii_lower,
    broadcast_if_small,
    unique_column_name,
    text_or_empty,
)
from fleetglass.operators.skew import HotKeys, lookup_join
from fleetglass.session import create_small_dataframe
from fleetglass.sources import files
from fleetglass.sources.scratch import (
    materialize,
    materialize_and_count,
    create_temp_folder,
    short_lived,
)
from fleetglass.streaming.micro_batches import for_each_batch, starting_with

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
_ENTRY_SCHEMA = "struct<doc_id: long, file: string, row: long>"
_DECISIONS_SCHEMA = f"entry {_ENTRY_SCHEMA}, digest binary, first {_ENTRY_SCHEMA}, collided boolean, batch long"


def _entry() -> Column:
    """Return a row's id and locator. Entries are unique and sort by id, nulls first."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


class ExactDeduplicator:
    """Finds duplicate documents in the Parquet files at ``source``, which must be immutable.

    Texts are compared after ASCII lowercasing, with null treated as empty. Rows are identified by
    file and row index, so identical rows are ordinary duplicates, and ids may be null or
    non-unique. ``folder`` holds everything needed to restart. Lowering ``digest_bytes`` shrinks the
    state and makes hash collisions more likely, but does not change any decision.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        schema: StructType | str = "doc_id long, text string",
        digest_bytes: int = 32,
    ):
        self._spark = spark
        self._schema = schema
        self._digest_bytes = digest_bytes
        self._state = files.join(folder, "state")
        self._decisions = files.join(folder, "decisions")
        parent, _, name = source.rstrip("/").rpartition("/")
        # A streaming file source accepts a directory or a glob, but not a plain file path.
        self._source = (
            source if files.is_folder(spark, source) else f"{parent}/{{{name}}}"
        )

    def _digest(self) -> Column:
        size = self._digest_bytes

        @arrow_udf("binary")
        def lowercase_sha256(texts: pa.Array) -> pa.Array:
            lowered = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
            return pa.array(
                [hashlib.sha256(text).digest()[:size] for text in lowered], pa.binary()
            )

        return lowercase_sha256(text_or_empty())

    def start(
        self, interval: str | None = None, batch_bytes: int = 2**40
    ) -> StreamingQuery:
        """Start a query that processes new files and stops, or polls every ``interval`` if set."""
        use_small_batches(self._spark)
        # By default, Spark skips files more than a week older than the newest one.
        reader = self._spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        new_rows = reader.schema(self._schema).parquet(self._source)
        new_rows = new_rows.select(
            self._digest().alias("digest"), _entry().alias("entry")
        )
        # The timestamp is constant per batch, so max picks the earliest batch, then the largest id.
        with_age = new_rows.withColumn("age", -unix_micros(current_timestamp()))
        first_seen = with_age.groupBy("digest").agg(
            F.max(struct("age", "entry"))["entry"].alias("first")
        )
        combined = new_rows.unionByName(first_seen, allowMissingColumns=True)
        with starting_with(self._spark, _ROCKSDB_STATE_CONF):
            return for_each_batch(
                combined, self._decide, self._state, interval, "update"
            )

    def catch_up(self) -> None:
        """Process all available files, blocking until done."""
        self.start().awaitTermination()

    def _texts(self, entries: DataFrame) -> DataFrame:
        """Fetch the ``text`` of each ``entry``, reading only the referenced files."""
        entries, n_rows = materialize_and_count(entries.distinct(), "wanted")
        file_rows = entries.select("entry.file").distinct().collect()
        paths = [files.uri_to_path(row.file) for row in file_rows]
        docs = self._spark.read.schema(self._schema).parquet(*paths)
        texts = docs.select(_entry().alias("entry"), text_or_empty().alias("text"))
        # Extra rows from entry hash collisions are harmless: no candidate refers to them.
        hashes = broadcast_if_small(
            entries.select(xxhash64("entry").alias("hash")), n_rows
        )
        return materialize(
            texts.join(hashes, xxhash64("entry") == col("hash"), "semi"), "texts"
        )

    def _false_hits(self, candidates: DataFrame, n_candidates: int) -> DataFrame:
        """Return the entry and text of candidates that differ from their digest's first document."""
        texts = self._texts(
            candidates.select(explode(array("entry", "first")).alias("entry"))
        )
        hot_keys = HotKeys(candidates, ["first"], n_candidates)
        pairs = lookup_join(
            candidates.join(texts, "entry"),
            texts.toDF("first", "known"),
            ["first"],
            hot=hot_keys,
        )
        text, first_text = col("text"), col("known")
        collisions = pairs.filter(
            (text != first_text) & (ascii_lower(text) != ascii_lower(first_text))
        )
        return collisions.select("entry", ascii_lower(text).alias("text"))

    def _settle(self, collisions: DataFrame, batch_id: int) -> DataFrame:
        """Map each colliding ``entry`` to ``true_first``, the first entry with the same full text."""
        candidates = collisions.withColumn("is_known", lit(False))
        prior_firsts = self.decisions().filter(
            f"collided AND entry = first AND batch < {batch_id}"
        )
        if not prior_firsts.isEmpty():
            texts = self._texts(prior_firsts.select("entry")).join(
                prior_firsts, "entry", "semi"
            )
            candidates = candidates.union(
                texts.select("entry", ascii_lower(col("text")), lit(True))
            )
        first = F.max(struct("is_known", "entry"))["entry"].alias("true_first")
        return lookup_join(
            collisions, candidates.groupBy("text").agg(first), ["text"]
        ).drop("text")

    @short_lived()
    def _decide(self, batch: DataFrame, batch_id: int) -> None:
        """Write the decisions for a micro-batch, which holds new rows and their digests' state."""
        path = files.join(create_temp_folder(self._spark, "arrivals"), "rows")
        batch.write.parquet(path)
        staged = self._spark.read.schema(batch.schema).parquet(path)
        new_rows, first_seen = (
            staged.select("digest", name).dropna() for name in ("entry", "first")
        )
        is_candidate = col("entry") != col("first")
        matched = lookup_join(new_rows, first_seen, ["digest"]).withColumn(
            "collided", lit(False)
        )
        decisions, n_candidates = materialize_and_count(
            matched, "matched", is_candidate
        )
        if n_candidates:
            collisions = self._false_hits(decisions.filter(is_candidate), n_candidates)
            collisions, n_collisions = materialize_and_count(collisions, "collisions")
            if n_collisions:
                resolved = decisions.join(
                    self._settle(collisions, batch_id), "entry", "left"
                )
                first = coalesce("true_first", "first")
                collided = isnotnull("true_first")
                decisions = resolved.select(
                    "digest", "entry", first.alias("first"), collided.alias("collided")
                )
        decisions.write.mode("overwrite").parquet(
            files.join(self._decisions, f"batch={batch_id}")
        )

    def decisions(self) -> DataFrame:
        """Return each row's ``entry``, ``digest``, ``batch`` and the ``first`` entry with its text.

        Decisions are final. To read each text once, filter on ``entry = first``, which selects the
        row with the largest id in the earliest batch that contained the text.
        """
        if not files.exists(self._spark, self._decisions):
            return create_small_dataframe(
                self._spark, [], StructType.fromDDL(_DECISIONS_SCHEMA)
            )
        return self._spark.read.schema(_DECISIONS_SCHEMA).parquet(self._decisions)

    def groups(self) -> DataFrame:
        """Map each processed row to the row kept for its duplicate group, independent of batching.

        The row with the largest id is kept, with ties going to the last in file and row order. The
        columns are ``entry``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
        """
        decisions = self.decisions()
        group_stats = decisions.groupBy("first").agg(
            F.max("entry").alias("keeper"), count("*").alias("group_size")
        )
        duplicate_groups = materialize(
            group_stats.filter(col("group_size") > 1), "copied"
        )
        kept_entry = coalesce("keeper", "entry")
        return lookup_join(decisions, duplicate_groups, ["first"], "left").select(
            "entry",
            "entry.doc_id",
            kept_entry["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (kept_entry == col("entry")).alias("kept"),
            "digest",
        )

    def survivors(self) -> DataFrame:
        """Return the source rows, excluding the duplicates identified by :meth:`groups`."""
        docs = self._spark.read.schema(self._schema).parquet(self._source)
        entry_col = unique_column_name(docs, "_entry")
        duplicates = (
            self.groups().filter(~col("kept")).select(col("entry").alias(entry_col))
        )
        # An entry includes its file path, so it is about the size of four small rows.
        duplicates = broadcast_if_small(
            *materialize_and_count(duplicates, "copies", lit(4))
        )
        return (
            docs.withColumn(entry_col, _entry())
            .join(duplicates, entry_col, "left_anti")
            .drop(entry_col)
        )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by text as in :meth:`ExactDeduplicator.groups`, preserving the input columns.

    Locators require files, so a DataFrame that is not read directly from Parquet is first
    materialized in the shared folder. Empty input gives empty output.
    """
    spark = docs.sparkSession
    # A user column named ``_metadata`` would shadow Spark's file metadata column.
    metadata_alias = unique_column_name(docs, "_own_metadata")
    renamed = docs.withColumnRenamed("_metadata", metadata_alias)
    source = files.stored_at(renamed) or files.stored_at(
        materialize(renamed, "documents")
    )
    folder = create_temp_folder(spark, "deduplication")
    deduplicator = ExactDeduplicator(spark, source, folder, renamed.schema)
    deduplicator.catch_up()
    return deduplicator.survivors().toDF(*docs.columns)
