"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "marketlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh private folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="marketlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the shared folder for one job's output."""
    return f"{checkpoint_root(spark)}/marketlens/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named input table under a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


#: Parts that rows are first dealt into when they are shuffled.  Up to 200 (``spark.shuffle.sort.bypassMergeThreshold``), a
#: task writes its rows straight to the parts; for more, it gathers and sorts all of them in memory first.
SHUFFLE_PARTS = 200
#: How much of stored files or shuffled rows a task gets, about.
TASK_SIZE = "16m"


@contextmanager
def fine_shuffles(spark: SparkSession):
    """While this is open, a task gets about ``TASK_SIZE`` of files or shuffled rows, whatever the session's settings.

    Adaptive execution puts small parts together, so small tables still get few tasks.  The size is that of packed rows,
    which can take fifty times as much memory.  The session's own settings are put back.
    """
    prefix = "spark.sql.adaptive"
    parts = f"{prefix}.coalescePartitions.initialPartitionNum"
    usual = int(spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {parts: str(max(usual, SHUFFLE_PARTS)), f"{prefix}.advisoryPartitionSizeInBytes": TASK_SIZE,
                "spark.sql.files.maxPartitionBytes": TASK_SIZE}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialiser(spark: SparkSession, purpose: str, packed: bool = True):
    """A function that writes a DataFrame as Parquet under the shared folder and reads it back.

    Used to cut lineage where a result is read more than once: later reads
    scan the stored columns instead of recomputing the plan, and a lost
    executor costs a re-read, not a recomputation from the raw tables.

    Readers get as much of the files per task as ``spark.sql.files.maxPartitionBytes`` says.  Rows that repeat each
    other pack into next to nothing, so a task could get any number of them; unless ``packed``, they are stored as they are.
    """
    options = {} if packed else {"compression": "none", "parquet.enable.dictionary": "false"}

    def materialise(df):
        path = work_path(spark, purpose)
        with fine_shuffles(spark):
            df.write.mode("overwrite").options(**options).parquet(path)
        # the schema is known, so reading back needs no inference pass over the files
        return spark.read.schema(df.schema).parquet(path)
    return materialise


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor, once per application.

    Spark serves the archive to the executors itself, as with ``--py-files``; where the package is installed on the
    cluster, this changes nothing.
    """
    context = spark.sparkContext
    if getattr(context, "_marketlens_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(package):  # loaded from an archive that was shipped already
        return
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="marketlens-code-"), "marketlens"), "zip",
                                  root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    context.addPyFile(archive)
    context._marketlens_shipped = True


def rebalanced(df, columns):
    """``df`` arranged for a write partitioned by ``columns``.

    The rebalance hint shuffles rows by the partition columns so each value
    lands in few tasks (few files per folder instead of one per task), and
    adaptive execution splits a value holding a large share of the rows
    across several tasks and merges small ones.
    """
    return df.hint("rebalance", *columns)
