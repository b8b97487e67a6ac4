"""Session-level helpers: the shared work folder and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SHIPPED: set[str] = set()
_MADE: set[str] = set()
_TEMPORARY: ContextVar[tuple[list, ...]] = ContextVar("temporary_tables", default=())


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``) and the job's own work tables live there,
    so they survive the loss of an executor. When the setting is absent the session
    must be local (tests, a laptop); a fresh folder is then made and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if root:
        if not current.isDefined():
            sc.setCheckpointDir(root)
        return root
    if current.isDefined():
        return current.get()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="crawlsift-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/crawlsift-work/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``crawlsift`` importable on Python workers (once per Spark context).

    Pandas UDFs and ``mapInArrow`` functions are pickled by reference to their module,
    so every worker needs the package. It is zipped and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="crawlsift-pyfiles-")
    zpath = os.path.join(out_dir, "crawlsift.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for fname in files:
                if fname.endswith((".py", ".sql")):
                    full = os.path.join(root, fname)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def spread(df):
    """``df`` dealt over as many partitions as the setting ``spark.crawlsift.inputPartitions`` says.

    Heavy per-row work (tokenising, parsing archives) runs in the scan's tasks, so a table that was
    written as one big row group is processed by one task. The setting is for such inputs; without
    it, rows stay where they are. Rows are hashed on all their columns, which is the same after retries.
    """
    partitions = df.sparkSession.conf.get("spark.crawlsift.inputPartitions", None)
    return df.repartition(int(partitions), *df.columns) if partitions else df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files go as soon as it ends, for queries whose result is stored."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def short_id(*columns: str) -> Column:
    """Eight bytes of a key, to pick out rows by a list so short that every task can hold it.

    Different keys may share them, so what comes after must still tell the picked rows apart.
    """
    return F.xxhash64(*columns)


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table under the checkpoint root and return it read back.

    This cuts the lineage (a lost executor recomputes from the table, not from the
    start) and, unlike an eager ``checkpoint()`` of an uncached plan, computes the
    plan only once.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with short_lived_shuffles(spark):
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    _MADE.add(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._crawlsift_path = path
    if _TEMPORARY.get():
        _TEMPORARY.get()[-1].append(out)
    return out


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables that ``materialize`` writes in this block once it ends, also after a failure.

    Tables passed to ``keep`` stay, or go with the block around this one.
    """
    made: list = []
    token = _TEMPORARY.set((*_TEMPORARY.get(), made))
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for table in made:
            discard(table)


def keep(table):
    """Let a table outlive the innermost ``temporary_tables`` block; returns it."""
    *outer, inner = _TEMPORARY.get()
    inner[:] = [t for t in inner if t is not table]
    if outer:
        outer[-1].append(table)
    return table


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether any store that Spark reads has this path; a store's errors are raised."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def discard(df) -> None:
    """Delete the table behind a DataFrame returned by ``materialize`` in this run (nothing else)."""
    path = getattr(df, "_crawlsift_path", None)
    if path is None or path not in _MADE:
        return
    delete_own(df.sparkSession, path)
    _MADE.discard(path)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)
