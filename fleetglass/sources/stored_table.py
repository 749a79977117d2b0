"""Table discovery and crash-safe rewrites for deleting rows."""

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array
from pyspark.sql.types import StructType

from fleetglass.schemas import STRING, columns
from fleetglass.session import map_concurrently, create_small_dataframe
from fleetglass.sources import files
from fleetglass.sources.journal import Journal, Record
from fleetglass.sources.readers import scan_folders, scan_table
from fleetglass.sources.tags import Tag, get_tag, record_write_time, get_write_time
from fleetglass.sources.writers import write_with_filename_marker

log = logging.getLogger(__name__)

# Spark's folder name for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _find_data_file_path_parts(spark: SparkSession, path: str) -> list[str] | None:
    """Return the partition folders and name of the first Parquet file under ``path``, if any."""
    for name in files.list_visible_names(spark, path):
        if "=" in name:
            if path_parts := _find_data_file_path_parts(spark, files.join(path, name)):
                return [name, *path_parts]
        elif name.endswith(".parquet") and not files.is_folder(
            spark, files.join(path, name)
        ):
            return [name]
    return None


def _hidden_sibling_path(path: str, suffix: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.{suffix}"


def _parse_partition_values(folder: str) -> tuple[str | None, ...]:
    raw_values = (name.partition("=")[2] for name in folder.split("/") if name)
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value)
        for value in raw_values
    )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table stored in a folder, optionally partitioned.

    The schema is merged across all files so that a rewrite drops no columns. Partition values are
    read as strings so that rewritten rows keep their exact partition paths.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    @classmethod
    def finish_stopped_rewrite(cls, spark: SparkSession, path: str) -> None:
        """Recover an interrupted rewrite at ``path`` by completing the partitions it had started.

        Partitions that it had not modified, or that another job has written since, are left
        unchanged. The caller must plan their rewrite again from the current data.
        """
        journal = Journal(spark, _hidden_sibling_path(path, "rewrites"))
        if journal and (plan := journal[-1]):
            table = cls(
                spark, path, StructType.fromJson(plan["schema"]), plan["partition_by"]
            )
            for folder in plan["folders"]:
                if table._was_begun(plan, folder):
                    table._publish(plan, folder)
            table._stage(create_small_dataframe(spark, [], table.schema), plan["mark"])
            journal.add("finished", {})
            log.warning("Finished a stopped rewrite of %s", path)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "StoredTable | None":
        """Return the table at ``path``, or ``None`` if there is none."""
        path_parts = _find_data_file_path_parts(spark, path)
        if path_parts is None:
            return None
        data_cols = spark.read.parquet(
            path, mergeSchema=True, recursiveFileLookup=True
        ).schema
        partition_cols = columns(
            **{name.partition("=")[0]: STRING for name in path_parts[:-1]}
        )
        return cls(
            spark, path, StructType([*data_cols, *partition_cols]), partition_cols.names
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Like :meth:`find`, but raise ``FileNotFoundError`` if the table does not exist."""
        table = cls.find(spark, path)
        if table is None:
            raise FileNotFoundError(f"there is no folder of Parquet files at {path}")
        return table

    @property
    def tag(self) -> Tag | None:
        """The table's tag, if it has one."""
        return get_tag(self.schema)

    def read(self, folders: Sequence[str] = ("",)) -> DataFrame:
        """Read the whole table, or only the given partition folders."""
        return scan_folders(self.spark, self.path, folders, self.schema)

    def partition(self) -> Column:
        """Return an array column of partition values, empty for an unpartitioned table."""
        return array(*self.partition_by).cast("array<string>")

    def folders(self) -> dict[tuple[str | None, ...], str]:
        """Map each :meth:`partition` value to its folder, relative to the table path."""
        folders = [""]
        for column in self.partition_by:
            folders = [
                f"{folder}/{name}".lstrip("/")
                for folder in folders
                for name in files.list_names(self.spark, files.join(self.path, folder))
                if name.startswith(f"{column}=")
            ]
        return {_parse_partition_values(folder): folder for folder in folders}

    def folders_of(self, partitions: Iterable[Sequence[str | None]]) -> list[str]:
        """Return the folders for the given :meth:`partition` values."""
        requested = set(map(tuple, partitions))
        return [
            folder for values, folder in self.folders().items() if values in requested
        ]

    def rewrite(self, folders: Sequence[str], retained_df: DataFrame) -> None:
        """Overwrite the given partition folders with ``retained_df``, leaving others unchanged.

        The rows are staged once next to the table, and the plan is journaled. Each folder is then
        overwritten with an empty table and its staged files are moved in, so a complete copy always
        exists for :meth:`finish_stopped_rewrite`. The new files keep the tag and are sorted by its
        subject column. If the table has a retention period, partition write times are preserved.
        """
        journal = Journal(self.spark, _hidden_sibling_path(self.path, "rewrites"))
        if journal and journal[-1]:
            raise RuntimeError(
                f"a stopped rewrite of {self.path} has to be finished first"
            )
        layout = {
            "schema": self.schema.jsonValue(),
            "partition_by": list(self.partition_by),
        }
        plan = {**layout, "mark": uuid.uuid4().hex, "folders": {}}
        journal.add("staging", plan)
        plan["folders"] = dict(
            zip(folders, map_concurrently(self.spark, self._contents, folders))
        )
        self._stage(retained_df, plan["mark"])
        journal.add("staged", plan)
        map_concurrently(
            self.spark, lambda folder: self._publish(plan, folder), folders
        )
        journal.add("finished", {})

    def _contents(self, folder: str) -> Record:
        path = files.join(self.path, folder)
        has_ttl = self.tag and self.tag.expiry_days is not None
        written_at = get_write_time(self.spark, path) if has_ttl else None
        return {
            "files": files.list_visible_names(self.spark, path),
            "written_at": written_at,
        }

    def _stage(self, df: DataFrame, marker: str) -> None:
        if self.tag and self.tag.subject:
            df = df.sortWithinPartitions(*self.partition_by, self.tag.subject)
        staging_path = _hidden_sibling_path(self.path, "staged")
        write_with_filename_marker(
            df.to(self.schema.toNullable()), staging_path, marker, self.partition_by
        )

    def _was_begun(self, plan: Record, folder: str) -> bool:
        """Check if a folder has files from this rewrite, or has had files removed and none added."""
        names = set(files.list_visible_names(self.spark, files.join(self.path, folder)))
        has_only_deletions = not names or names < set(plan["folders"][folder]["files"])
        return has_only_deletions or any(plan["mark"] in name for name in names)

    def _publish(self, plan: Record, folder: str) -> None:
        spark = self.spark
        snapshot = plan["folders"][folder]
        staging_path, target_path = (
            files.join(root, folder)
            for root in (_hidden_sibling_path(self.path, "staged"), self.path)
        )
        names = files.list_visible_names(spark, target_path)
        if not any(plan["mark"] in name for name in names):
            if not set(names) <= set(snapshot["files"]):
                raise RuntimeError(
                    f"another job has written to {target_path} during its rewrite"
                )
            empty_df = create_small_dataframe(spark, [], self.schema).drop(
                *self.partition_by
            )
            write_with_filename_marker(empty_df, target_path, plan["mark"])
        for name in files.list_visible_names(spark, staging_path):
            files.move(
                spark, files.join(staging_path, name), files.join(target_path, name)
            )
        if snapshot["written_at"]:
            record_write_time(spark, target_path, snapshot["written_at"])


def find_tables(
    spark: SparkSession, root: str, repair: bool = False
) -> dict[str, StoredTable]:
    """Recursively find the tagged tables under ``root``, keyed by relative path.

    Partitions with conflicting column types are returned as separate tables. The scan is read-only
    unless ``repair`` is set, in which case it also recovers interrupted rewrites.
    """
    if not files.is_folder(spark, root):
        raise FileNotFoundError(f"there is no folder at {root}")

    def visit(name: str) -> tuple[StoredTable | None, list[str]]:
        if repair:
            StoredTable.finish_stopped_rewrite(spark, files.join(root, name))
        return _inspect_path(spark, files.join(root, name))

    tables, paths = {}, _list_candidate_tables(spark, root)
    while paths:
        results = map_concurrently(spark, visit, paths)
        tables.update(
            {name: table for name, (table, _) in zip(paths, results) if table}
        )
        paths = [
            files.join(name, child)
            for name, (_, children) in zip(paths, results)
            for child in children
        ]
    return tables


def _inspect_path(
    spark: SparkSession, path: str
) -> tuple[StoredTable | None, list[str]]:
    """Return the tagged table at ``path`` or, if there is none, the child names to search next."""
    path_parts = _find_data_file_path_parts(spark, path)
    if path_parts and get_tag(scan_table(spark, files.join(path, *path_parts)).schema):
        try:
            return StoredTable.open(spark, path), []
        except Py4JJavaError as error:
            if len(path_parts) == 1 or "CANNOT_MERGE" not in str(error):
                raise
    return None, _list_candidate_tables(spark, path)


def _list_candidate_tables(spark: SparkSession, path: str) -> list[str]:
    """List subfolders of ``path``, plus tables left with only a rewrite journal after a crash."""
    names = set()
    for name in files.list_names(spark, path):
        if name.startswith(".") and name.endswith(".rewrites"):
            names.add(name[1:].removesuffix(".rewrites"))
        elif not (
            files.is_hidden(name) or name.startswith("part-") or name.endswith(".json")
        ):
            names.add(name)
    return sorted(names)
