"""Computing a DataFrame once and cutting its lineage.

Service answers are side effects: if two actions read the same lazy DataFrame, the
service is called twice. :func:`materialize` writes the rows once as a table in the
shared folder named by the session's ``spark.checkpoint.dir`` (never an executor-local
copy), so later reads and lost executors do not repeat the calls. Such stage tables are
deleted when the application ends, or earlier through :func:`release`, :func:`temporary_tables` and
:func:`materialize_last`.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_own_tables: set[str] = set()
_block = threading.local()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir`` setting;
    a job cannot run without one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        # A single-machine session: its own temporary folder is shared by every task.
        configured = tempfile.mkdtemp(prefix="cachewise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Have the shuffle files of each write in the block deleted as soon as it ends. Otherwise they
    stay on the executors' disks until the driver's JVM happens to collect the plan."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as a Parquet table in the checkpoint folder, and
    return a DataFrame that reads the stored rows.

    A written table rather than ``Dataset.checkpoint``: an eager RDD checkpoint runs its
    input twice (once to count, once to save), which would call the service twice. The
    table is deleted when the application ends."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    with _shuffles_deleted(spark):
        df.write.option("compression", "zstd").parquet(path)
    _own_tables.add(path)
    if getattr(_block, "paths", None) is not None:
        _block.paths.append(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this application made deleted when the application ends."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the tables that :func:`materialize` stored in it on this
    thread. A stream runs each micro-batch in such a block, so that it leaves none behind."""
    outer, _block.paths = getattr(_block, "paths", None), []
    try:
        yield
    finally:
        for path in _block.paths:
            hadoop_path, fs = _hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
            _own_tables.discard(path)
        _block.paths = outer


def materialize_last(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``build`` returns, as :func:`materialize` does, and delete the tables that were
    stored on the way there."""
    with temporary_tables(spark):
        stored = materialize(build())
        path = _block.paths.pop()
    if _block.paths is not None:
        _block.paths.append(path)
    return stored


def release(*stored: DataFrame) -> None:
    """Delete the tables behind DataFrames returned by :func:`materialize`, for long-running
    jobs. Nothing may read them afterwards. Other DataFrames' files are left alone."""
    for df in stored:
        for path in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
            own = next((p for p in _own_tables if path.rstrip("/").endswith(p.split(":", 1)[-1].lstrip("/"))), None)
            if own:
                hadoop_path, fs = _hadoop_path(df.sparkSession, own)
                fs.delete(hadoop_path, True)
                _own_tables.discard(own)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, for a job's own tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
