"""Governance tags that record a table's data category, data subject and retention period.

A tag is column metadata, so it is stored in the footer of every Parquet file and cannot be
separated from the data it describes. Retention is measured from the write time, which varies by
partition and is stored in a sidecar file in each folder.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetglass.functions.dates import as_time, utc_now
from fleetglass.sources import files

_METADATA_KEY = "fleetglass.tag"
_WRITE_TIME_FILE = "_WRITTEN_AT"


@dataclass(frozen=True)
class Tag:
    """A data category, the column that identifies the data subject, and the retention in days."""

    category: str
    subject: str | None = None
    expiry_days: int | None = None


DEVICE_DATA = Tag("device connectivity and configuration", subject="device_id")
DEVICE_OUTPUT = Tag(DEVICE_DATA.category, subject="device_id", expiry_days=7)
CENSUS_DATA = Tag("census answers", subject="person_id")
AUDIT_ONLY = Tag("audit table with exact counts, not for release")
PRIVATE_RELEASE = Tag("differentially private release")


def with_tag(df: DataFrame, tag: Tag) -> DataFrame:
    """Tag a table, replacing any tag that it inherited from its inputs."""
    tag_col = tag.subject or df.columns[0]
    if tag_col not in df.columns:
        raise ValueError(f"the subject column {tag_col!r} is not among {df.columns}")
    tag_metadata = {"category": tag.category, "is_subject": tag.subject is not None}
    if tag.expiry_days is not None:
        tag_metadata["expiry_days"] = tag.expiry_days

    def retag_column(field):
        metadata = {
            key: value for key, value in field.metadata.items() if key != _METADATA_KEY
        }
        if field.name == tag_col:
            metadata[_METADATA_KEY] = tag_metadata
        elif metadata == field.metadata:
            return df[field.name]
        else:
            # Spark ignores empty metadata, so clear the old tag's value instead of removing its key.
            metadata[_METADATA_KEY] = {}
        return df[field.name].alias(field.name, metadata=metadata)

    return df.select(*map(retag_column, df.schema))


def get_tag(schema: StructType) -> Tag | None:
    """Return the tag stored in a schema, or ``None`` if it is untagged."""
    for field in schema:
        if tag_metadata := field.metadata.get(_METADATA_KEY):
            subject = field.name if tag_metadata["is_subject"] else None
            return Tag(
                tag_metadata["category"], subject, tag_metadata.get("expiry_days")
            )
    return None


def record_write_time(
    spark: SparkSession, folder: str, time: datetime | str | None = None
) -> None:
    """Record ``time`` (default: now) as a folder's write time, unless one is already recorded."""
    path = files.join(folder, _WRITE_TIME_FILE)
    if not files.exists(spark, path):
        files.create_text(spark, path, as_time(time or utc_now()).isoformat())


def get_write_time(spark: SparkSession, folder: str) -> datetime | None:
    """Return a folder's recorded write time, falling back to its latest file modification time."""
    path = files.join(folder, _WRITE_TIME_FILE)
    if files.exists(spark, path):
        return as_time(files.read_text(spark, path))
    names = files.list_visible_names(spark, folder)
    return max(
        (files.modified_at(spark, files.join(folder, name)) for name in names),
        default=None,
    )
