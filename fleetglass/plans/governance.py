"""Data subject erasure and retention enforcement for DataFrames and stored tables."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    octet_length,
    when,
    xxhash64,
)

from fleetglass.functions.dates import as_time, time_literal
from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.skew import lookup_join
from fleetglass.schemas import BIGINT, BOOLEAN, STRING, UTC_TIME, columns
from fleetglass.session import (
    map_concurrently,
    create_small_dataframe,
    will_be_broadcast,
)
from fleetglass.sources import files
from fleetglass.sources.journal import Journal
from fleetglass.sources.stored_table import StoredTable, find_tables
from fleetglass.sources.tags import DEVICE_DATA, Tag, get_tag, get_write_time
from fleetglass.sources.writers import write_parquet

# Broadcast the IDs to erase if their estimated size, including per-ID overhead, fits this limit.
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ID = 32

_ERASURE_AUDIT_SCHEMA = columns(
    table_name=STRING,
    rows_before=BIGINT,
    rows_erased=BIGINT,
    rows_after=BIGINT,
    devices_erased=BIGINT,
)
_EXPIRY_AUDIT_SCHEMA = columns(
    table_name=STRING,
    folder=STRING,
    written_at=UTC_TIME,
    expired=BOOLEAN,
    rows_before=BIGINT,
    rows_after=BIGINT,
)


def _get_subject_column(tag: Tag | None) -> str:
    if tag is None or tag.subject is None:
        raise ValueError(
            "the table is not tagged with a subject column, so nothing can be erased"
        )
    return tag.subject


def _get_requested_subjects(
    requests: DataFrame, request_column: str, subject: str
) -> DataFrame:
    return (
        filter_not_null(requests, request_column)
        .select(request_column)
        .distinct()
        .toDF(subject)
    )


def erase_subjects(
    df: DataFrame,
    requests: DataFrame,
    subject: str | None = None,
    request_column: str = "device_id",
) -> DataFrame:
    """Drop rows whose subject appears in ``requests``. Null IDs never match.

    ``subject`` defaults to the subject column in the table's tag.
    """
    subject = subject or _get_subject_column(get_tag(df.schema))
    return lookup_join(
        df,
        _get_requested_subjects(requests, request_column, subject),
        [subject],
        "left_anti",
    )


@dataclass(frozen=True)
class Erasure:
    """An erasure plan for a stored table, with row counts and the affected partitions."""

    table: StoredTable
    requested: DataFrame
    rows_before: int
    rows_erased: int
    subjects_erased: int
    longest_id: int
    folders: list[str]

    @classmethod
    def plan(
        cls, table: StoredTable, requests: DataFrame, request_column: str = "device_id"
    ) -> "Erasure":
        """Build an erasure plan, scanning only the table's tagged subject column."""
        subject = _get_subject_column(table.tag)
        requested = _get_requested_subjects(requests, request_column, subject)
        group_keys = dict.fromkeys([*table.partition_by, subject])
        counts = table.read().select(*group_keys, lit(1).alias("_rows"))
        if not will_be_broadcast(requested):
            counts = counts.groupBy(*group_keys).agg(count("*").alias("_rows"))
        joined = counts.join(requested.withColumn("_id", col(subject)), subject, "left")
        is_requested = col("_id").isNotNull()
        *totals, partitions = joined.agg(
            F.sum("_rows"),
            F.sum(when(is_requested, col("_rows"))),
            count_distinct("_id"),
            F.max(octet_length(col("_id").cast("string"))),
            collect_set(when(is_requested, table.partition())),
        ).first()
        return cls(
            table, requested, *(n or 0 for n in totals), table.folders_of(partitions)
        )

    @property
    def rows_after(self) -> int:
        """The expected row count after erasure."""
        return self.rows_before - self.rows_erased

    def carry_out(self) -> None:
        """Rewrite the affected partitions without the requested subjects' rows."""
        if self.folders:
            self.table.rewrite(
                self.folders, self._remaining(self.table.read(self.folders))
            )

    def verify(self) -> None:
        """Raise if a requested subject remains or the row count differs from the plan."""
        after = Erasure.plan(self.table, self.requested, *self.requested.columns)
        if after.rows_erased or after.rows_before != self.rows_after:
            raise RuntimeError(
                f"after erasure {self.table.path} has {after.rows_before} rows instead of "
                f"{self.rows_after}, {after.rows_erased} of them of requested subjects"
            )

    def _remaining(self, df: DataFrame) -> DataFrame:
        join_keys = self.requested.columns
        if will_be_broadcast(self.requested):
            return lookup_join(df, self.requested, join_keys, "left_anti")
        if (
            self.subjects_erased * (self.longest_id + _BYTES_PER_ID)
            <= MAX_BROADCAST_BYTES
        ):
            # Large request lists are mostly unknown or already erased IDs; broadcast only matches.
            matched_ids = (
                df.select(join_keys)
                .distinct()
                .join(self.requested, join_keys, "left_semi")
            )
            return df.join(broadcast(matched_ids), join_keys, "left_anti")
        remaining = lookup_join(df, self.requested, join_keys, "left_anti")
        if len(self.folders) == 1:
            return remaining
        return remaining.hint("rebalance", *self.table.partition_by)


def erase_from_table(
    table: StoredTable, requests: DataFrame, request_column: str = "device_id"
) -> Erasure:
    """Delete the requested subjects' rows from a tagged table and return the executed plan."""
    StoredTable.finish_stopped_rewrite(table.spark, table.path)
    erasure = Erasure.plan(table, requests, request_column)
    erasure.carry_out()
    return erasure


def erase_from_all_tables(
    spark: SparkSession, root: str, requests: DataFrame, audit: str
) -> DataFrame:
    """Erase the requested devices from every table under ``root`` that is tagged as device data.

    Each table is verified after erasure. The returned audit report contains no device IDs and is
    written to ``<audit>/report``. ``audit`` is tied to one set of requests: rerunning with the same
    directory resumes the unfinished tables and reports counts from before the first run.
    """
    tables = {
        name: table
        for name, table in find_tables(spark, root, repair=True).items()
        if table.tag.category == DEVICE_DATA.category
    }
    if not tables:
        raise FileNotFoundError(f"no table below {root} is tagged as device data")
    _claim_audit_folder(spark, audit, requests)

    def erase_and_verify(name: str) -> list:
        progress = Journal(spark, files.join(audit, "progress", name))
        if "verified" not in progress:
            erasure = Erasure.plan(tables[name], requests)
            if "counted" not in progress:
                row_counts = [
                    erasure.rows_before,
                    erasure.rows_erased,
                    erasure.rows_after,
                ]
                progress.add(
                    "counted",
                    dict(
                        zip(
                            _ERASURE_AUDIT_SCHEMA.names,
                            [name, *row_counts, erasure.subjects_erased],
                        )
                    ),
                )
            erasure.carry_out()
            erasure.verify()
            progress.add("verified", {})
        return list(progress[0].values())

    report = create_small_dataframe(
        spark, map_concurrently(spark, erase_and_verify, tables), _ERASURE_AUDIT_SCHEMA
    )
    return write_parquet(report, files.join(audit, "report"))


def _claim_audit_folder(spark: SparkSession, audit: str, requests: DataFrame) -> None:
    """Refuse to take tables as finished that were finished for other requests."""
    requested = _get_requested_subjects(requests, "device_id", "device_id")
    fingerprint = str(requested.agg(bit_xor(xxhash64("device_id"))).first()[0])
    journal = Journal(spark, files.join(audit, "requests"))
    if not journal:
        journal.add(fingerprint, {})
    elif fingerprint not in journal:
        raise ValueError(
            f"{audit} is the audit of other requests; give these a folder of their own"
        )


def _is_expired(written_at: str, as_of: datetime | str, days: int) -> Column:
    if days < 0:
        raise ValueError(f"the days to keep must not be negative, got {days}")
    cutoff = time_literal(as_time(as_of) - timedelta(days=days))
    return col(written_at).isNotNull() & (col(written_at) <= cutoff)


def apply_retention(
    df: DataFrame, written_at: str, as_of: datetime | str, days: int = 7
) -> DataFrame:
    """Drop rows written at least ``days`` days before ``as_of``. Null timestamps never expire."""
    return df.filter(~_is_expired(written_at, as_of, days))


def expire_stored_rows(
    table: StoredTable, written_at: str, as_of: datetime | str, days: int = 7
) -> int:
    """Delete expired rows by rewriting their partitions, and return the number deleted."""
    StoredTable.finish_stopped_rewrite(table.spark, table.path)
    expired = table.read().filter(_is_expired(written_at, as_of, days))
    counts = expired.groupBy(table.partition()).count().collect()
    if folders := table.folders_of(partition for partition, _ in counts):
        table.rewrite(
            folders, apply_retention(table.read(folders), written_at, as_of, days)
        )
    return sum(row_count for _, row_count in counts)


def _count_rows_per_partition(table: StoredTable) -> dict[str, int]:
    counts = {
        tuple(partition): n
        for partition, n in table.read().groupBy(table.partition()).count().collect()
    }
    return {folder: counts.get(values, 0) for values, folder in table.folders().items()}


def _audit_expiry(
    spark: SparkSession, root: str, as_of: datetime, enforce: bool
) -> DataFrame:
    tables = find_tables(spark, root, repair=enforce)

    def audit_table(name: str) -> list[tuple]:
        table = tables[name]
        before = after = _count_rows_per_partition(table)
        write_times = {
            folder: get_write_time(spark, files.join(table.path, folder))
            for folder in before
        }
        cutoff = as_of - timedelta(days=table.tag.expiry_days)
        expired = {
            folder for folder, time in write_times.items() if time and time <= cutoff
        }
        if enforce and (
            to_truncate := [folder for folder in expired if before[folder]]
        ):
            table.rewrite(to_truncate, table.read([]))
            after = _count_rows_per_partition(table)
        return [
            (
                name,
                folder,
                write_times[folder],
                folder in expired,
                before[folder],
                after[folder],
            )
            for folder in before
        ]

    expiring_tables = (
        name for name, table in tables.items() if table.tag.expiry_days is not None
    )
    return create_small_dataframe(
        spark,
        chain(*map_concurrently(spark, audit_table, expiring_tables)),
        _EXPIRY_AUDIT_SCHEMA,
    )


def find_expired_outputs(
    spark: SparkSession, root: str, as_of: datetime | str
) -> DataFrame:
    """List non-empty partitions under ``root`` past their tagged retention period. Read-only."""
    report = _audit_expiry(spark, root, as_time(as_of), enforce=False)
    expired = report.filter("expired AND rows_before > 0")
    return expired.select(
        "table_name", "folder", "written_at", col("rows_before").alias("row_count")
    )


def expire_outputs(spark: SparkSession, root: str, as_of: datetime | str) -> DataFrame:
    """Truncate each partition under ``root`` whose age has reached its tagged retention period.

    Age is measured from the last run that wrote the partition; erasure does not reset it. Other
    partitions are untouched. The audit report has one row per partition subject to retention, with
    counts read from storage. The job is safe to rerun after an interruption.
    """
    return _audit_expiry(spark, root, as_time(as_of), enforce=True)
