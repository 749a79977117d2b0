"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate tables are written there rather than kept on executors, so losing an executor loses
nothing. This module is the only place where the library removes anything, and it removes only the
uniquely named folders that it has made itself.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetglass.sources import files

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("short_lived", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetglass-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is deleted when the application or :func:`short_lived` block exits."""
    path = files.join(
        get_checkpoint_folder(spark), "fleetglass", f"{prefix}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if (cleanup_stack := _CLEANUP_STACK.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete a block's temp folders on exit, so long-running streams do not accumulate them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to temporary storage and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = files.join(create_temp_folder(spark, prefix), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, prefix: str, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass.

    ``weight`` is either a predicate selecting the rows to count or a numeric weight per row.
    """
    observation = Observation()
    total = F.sum(lit(1) if weight is None else weight.cast("long"))
    materialized_df = materialize(df.observe(observation, total.alias("rows")), prefix)
    return materialized_df, observation.get["rows"] or 0
