"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows we hint as a broadcast build side. Every caller also
# proves an upper bound on the row count (usually the vocabulary size); above
# this bound the join is left to the planner and adaptive execution.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and served tables.

    It is the session's ``spark.checkpoint.dir``, which on a cluster names
    shared storage that every executor and the driver can reach. Only a
    local-mode session without the setting gets a fresh folder of its own
    (there, the machine's disk is the whole cluster's storage); any other
    session without it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="platelens-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/platelens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Used to cut lineage: later stages read the written table, so a lost
    executor recomputes from the table rather than from the raw inputs, and
    a result used twice is computed once.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str, format: str = "parquet") -> bool:
    """Whether a table can be read at ``path``; errors other than a missing path are raised."""
    try:
        spark.read.schema("found string").format(format).load(path)  # with a schema, no data is read
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def broadcast_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when ``max_rows`` (a proven upper bound) is small enough.

    Otherwise return it unchanged, so the planner picks a shuffle join and
    adaptive execution may still broadcast it from runtime statistics.
    """
    if max_rows <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df


# Rows per Arrow batch for Python steps over large values (HTML pages, photos).
LARGE_VALUE_BATCH_ROWS = 256


@contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int = LARGE_VALUE_BATCH_ROWS) -> Iterator[None]:
    """Bound the rows per Arrow batch for the actions run inside the block.

    Python steps over large values (whole pages, photo bytes) would otherwise
    get batches of 10 000 rows; the previous setting is restored afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
