"""A Parquet table that is updated incrementally by merging each delivery exactly once."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetglass.sources import files
from fleetglass.sources.journal import Journal, Record
from fleetglass.sources.tags import Tag, with_tag
from fleetglass.sources.writers import write_parquet


class MergedTable:
    """A merge-on-read table of all deliveries merged so far.

    ``combine`` reduces rows to the table's merged form. It must accept its own output, so that it
    can be reapplied to the union of several reduced deliveries.

    Each delivery is reduced and written as a separate part, so merge cost scales with the size of
    the delivery. Parts are combined at read time. Once there are ``max_parts`` parts, the next merge
    first compacts the newest into one. An older part is included only when the newer parts' total
    size reaches its own, so each row is rewritten a logarithmic number of times.

    A part is written to an unused directory and then committed to a journal, so a failure at any
    point leaves the previous version readable. Directories are reused to bound storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        tag: Tag | None = None,
        max_parts: int = 16,
    ):
        if max_parts < 2:
            raise ValueError(
                f"a table needs room for at least two parts, got {max_parts}"
            )
        self._spark = spark
        self._path = path
        self._combine = combine
        self._tag = tag
        self._max_parts = max_parts

    def __bool__(self) -> bool:
        return bool(self._journal())

    def __contains__(self, delivery_id: str) -> bool:
        return delivery_id in self._journal()

    def merge(self, delivery_id: str, df: DataFrame) -> bool:
        """Merge a delivery idempotently. Return ``False`` and skip it if it was already merged."""
        journal = self._journal()
        if delivery_id in journal:
            return False
        recent_commits = [journal[index] for index in range(len(journal))[-2:]]
        used_names = {name for commit in recent_commits for name in commit["parts"]}
        free_names = (
            name for name in map("rows-{}".format, count()) if name not in used_names
        )
        part_sizes = dict(recent_commits[-1]["parts"]) if recent_commits else {}
        if len(part_sizes) >= self._max_parts:
            parts_to_compact = _select_parts_to_compact(part_sizes)
            part_sizes = {
                name: size
                for name, size in part_sizes.items()
                if name not in parts_to_compact
            }
            self._add_part(
                part_sizes,
                next(free_names),
                self._stored(recent_commits[-1], parts_to_compact),
            )
        schema = self._add_part(part_sizes, next(free_names), df)
        journal.add(delivery_id, {"parts": part_sizes, "schema": schema.jsonValue()})
        return True

    def read(self) -> DataFrame:
        """Read the current table. The result remains readable through the next two merges."""
        commit = self._current()
        df = self._stored(commit, commit["parts"])
        return df if len(commit["parts"]) == 1 else self._combine(df)

    def read_changed(self, keys: Sequence[str]) -> DataFrame:
        """Read the current rows whose ``keys`` appear in the latest delivery (null-safe match)."""
        commit = self._current()
        *older_parts, latest_part = commit["parts"]
        latest_df = self._stored(commit, [latest_part])
        if not older_parts:
            return latest_df
        older_df = self._stored(commit, older_parts)
        matched_df = older_df.join(
            latest_df, [older_df[k].eqNullSafe(latest_df[k]) for k in keys], "semi"
        )
        return self._combine(matched_df.union(latest_df))

    def _journal(self) -> Journal:
        return Journal(self._spark, files.join(self._path, "deliveries"))

    def _current(self) -> Record:
        if not (journal := self._journal()):
            raise FileNotFoundError(f"nothing has been merged into {self._path} yet")
        return journal[-1]

    def _stored(self, commit: Record, parts: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*(files.join(self._path, name) for name in parts))

    def _add_part(
        self, part_sizes: dict[str, int], name: str, df: DataFrame
    ) -> StructType:
        reduced_df = self._combine(df)
        part_path = files.join(self._path, name)
        stored_df = write_parquet(
            with_tag(reduced_df, self._tag) if self._tag else reduced_df, part_path
        )
        part_sizes[name] = files.stored_bytes(self._spark, part_path)
        return stored_df.schema


def _select_parts_to_compact(part_sizes: Mapping[str, int]) -> list[str]:
    """Select the newest parts for compaction, always including at least the last two.

    The selection starts at the first part that is no larger than all later parts combined.
    """
    sizes = list(part_sizes.values())
    start_indices = (
        i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
    )
    return list(part_sizes)[next(start_indices, -2) :]
