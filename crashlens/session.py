"""Session helpers: where jobs keep their tables, and recommended settings.

Jobs that materialise tables (the clean incident table, the ingest target,
streaming checkpoints) write below the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  On a local session without that setting a fresh
folder is created and registered, so local runs and tests work unchanged;
on a cluster the setting is required, because a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "crashlens"

# Version of the tables kept between applications; raise it when their content
# or columns change, so that tables of older code are left alone.
LAYOUT = "v6"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one for local runs."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="crashlens-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def storage_root(spark: SparkSession) -> str:
    """The folder for tables that later applications find again.

    That is ``spark.checkpoint.dir`` as configured; Spark's own checkpoints lie
    in a folder below it that each application makes anew.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def table_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of a named table the jobs maintain below the checkpoint root.

    ``source`` (an input folder) keys the table to its input, so jobs over
    different inputs never overwrite each other's tables.
    """
    root = f"{storage_root(spark)}/{APP_FOLDER}/{LAYOUT}"
    if source is None:
        return f"{root}/{name}"
    key = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{root}/{key}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique to that run."""
    return f"{checkpoint_root(spark)}/{APP_FOLDER}/runs/{name}-{uuid.uuid4().hex[:12]}"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the files under ``paths``: their names, sizes and modification times.

    Uses the Hadoop file system of each path, so it works on any store Spark
    reads; only metadata is listed, no data is read.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    entries = []
    for p in dict.fromkeys(paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append(f"{p}:missing")
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def stored_table(spark: SparkSession, folder: str, build) -> DataFrame:
    """Read the table stored in ``folder``, writing it from ``build()`` first if absent.

    Every write goes to a fresh attempt folder and counts only once Spark has
    committed it (its ``_SUCCESS`` marker exists), so an interrupted write is
    never read and never has to be removed.  A stored table is never
    rewritten: new inputs get a new folder through their fingerprint.
    """
    done = _committed_attempt(spark, folder)
    if done is None:
        done = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
        build().write.parquet(done)
    return spark.read.parquet(done)


def committed_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table stored in ``folder``, or None if none has been committed."""
    done = _committed_attempt(spark, folder)
    return spark.read.parquet(done) if done else None


def _committed_attempt(spark: SparkSession, folder: str) -> str | None:
    sc = spark.sparkContext
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    for st in sorted(fs.listStatus(path), key=lambda s: s.getPath().getName()):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            return st.getPath().toString()
    return None


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the adaptive-execution and time-zone settings the jobs are planned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
