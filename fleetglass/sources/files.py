"""Helpers for listings and small files on any Spark-accessible file system. Not for table data."""

import re
import uuid
from datetime import datetime, timedelta
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``, skipping empty ones."""
    return "/".join([folder.rstrip("/"), *filter(None, segments)])


def uri_to_path(uri: str) -> str:
    """Decode a file metadata URI and escape glob characters so Spark reads exactly that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _texts(spark: SparkSession, java_array) -> list[str]:
    """Fetch a Java array as strings in a single JVM call.

    Fetching a large table's file paths one at a time takes minutes.
    """
    joined = (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(java_array)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if ``path`` is not a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(entry.rpartition("/")[2] for entry in _texts(spark, paths))


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether any input file of ``df`` is under ``folder``, at any depth."""
    fs, hadoop_path = get_filesystem_and_path(df.sparkSession, folder)
    folder_uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    input_uris = map(urlsplit, _texts(df.sparkSession, df._jdf.inputFiles()))
    return any(
        uri.netloc == folder_uri.netloc and uri.path.startswith(f"{folder_uri.path}/")
        for uri in input_uris
    )


def stored_at(df: DataFrame) -> str | None:
    """Return the source path if ``df`` is a plain scan of one Parquet path, otherwise ``None``."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    roots = plan.relation().location().rootPaths()
    return uri_to_path(roots.head().toUri().toString()) if roots.size() == 1 else None


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(("_", "."))


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those that Spark's readers ignore."""
    return [name for name in list_names(spark, path) if not is_hidden(name)]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return a file's modification time as a naive UTC datetime."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    epoch_millis = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if none exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker that Spark puts in the root directory of a completed write."""
    touch(spark, join(folder, SUCCESS_MARKER))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.rename(get_filesystem_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = join(hadoop_path.getParent().toString(), f".{uuid.uuid4().hex}")
    stream = fs.create(get_filesystem_and_path(spark, temp_path)[1], False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)
