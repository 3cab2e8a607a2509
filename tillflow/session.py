"""Where jobs keep the tables they write.

Jobs that materialise data (quarantine tables, checkpoints that cut lineage,
streaming state, exports) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private temporary folder; on a cluster the setting is required, because a
machine-local folder would not be visible to every executor.

Each run writes into a fresh sub-folder, so nothing a job writes ever replaces
or deletes earlier data.  Only steps that the same run has written and no longer
needs are removed.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, making sure RDD checkpoints use it too."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or None
    if base is None:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="tillflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A path no earlier run has used, under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/tillflow/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write ran to its end, in name order.

    Spark adds the ``_SUCCESS`` file last, so a folder that a stopped job left
    half written has files but no marker.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def python_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy Python steps.

    Adaptive execution merges small shuffle partitions by byte size, which
    would put a small but compute-heavy input (series to fit, text pairs to
    score) into one task.  A repartition to a fixed count is left alone, so
    Python work is spread over at least every core of the cluster.
    """
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


_passing: ContextVar[list[str] | None] = ContextVar("passing_steps", default=None)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, what ``cut_lineage`` has written inside; only results written elsewhere stay readable."""
    made: list[str] = []
    outer = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in made:
            step = spark._jvm.org.apache.hadoop.fs.Path(path)
            step.getFileSystem(spark._jsc.hadoopConfiguration()).delete(step, True)


def cut_lineage(df):
    """Writes ``df`` to the shared folder once and reads it back.

    Parquet files take far less room than a Spark checkpoint of the same rows, and
    later steps read only the columns they need.  They survive the loss of executors.
    """
    path = new_run_dir(df.sparkSession, "steps")
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
