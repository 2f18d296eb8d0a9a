"""Spark session defaults and shared-folder helpers.

Every job in this package is plain DataFrame code, so it runs in any session.
`build_session` gives the settings the jobs assume (UTC session zone, adaptive
execution, Arrow transfer for the few Python steps) and is what the command line
entry points and tests use.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "blockflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for the block jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Captured pages run to tens of kilobytes; smaller Arrow batches bound the
        # memory of the Python workers that tokenise them.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder for a written table, in storage every executor can reach.

    It lies under the cluster's checkpoint folder (`spark.checkpoint.dir`).
    """
    return os.path.join(_required_base(spark), f"{name}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or `fallback` when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


# Stage tables written in this session, by (application, folder, name, input signature).
_STAGED: dict[tuple, str] = {}
# Folders of the tables that `stage_table` wrote.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store an intermediate table as Parquet in the cluster's checkpoint folder and read it back.

    Later steps then read the stored rows instead of recomputing the lineage
    (parsing and deduplication) for every branch of their plan, a lost executor
    does not force that recomputation, and reads of the stored table get column
    pruning and pushed filters. The table is computed once (an RDD checkpoint
    would compute it twice: once to count, once to save). On a cluster without a
    checkpoint folder the job stops: there is no place that all executors share.
    """
    spark = df.sparkSession
    path = _store(df, _required_base(spark), name)
    stored = spark.read.parquet(path)
    _WRITTEN[stored] = path
    return stored


def drop_stages(*tables: DataFrame) -> None:
    """Removes tables that `stage_table` returned, once nothing reads them any more.

    Without this they stay until the application ends.
    """
    for table in tables:
        path = _WRITTEN.pop(table, None)
        if path:
            file_system, folder = _file_system(table.sparkSession, path)
            file_system.delete(folder, True)


def _required_base(spark: SparkSession) -> str:
    base = _checkpoint_base(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return base


def _checkpoint_base(spark: SparkSession) -> str | None:
    """The cluster's shared folder; a session on one machine without one gets a temporary folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and re.fullmatch(r"local(\[[^,\]]*(,[^\]]*)?\])?", spark.sparkContext.master):
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="blockflow-"))
    return base


def shared_stage(spark: SparkSession, name: str, reuse_key: tuple, build) -> DataFrame:
    """A stage table shared by the jobs of one application: built and stored once per input.

    `build()` makes the table; it is called only when no table of this name was
    stored in this application under the same `reuse_key`, which must change
    whenever the inputs change (see `sources.tables.input_signature`). This is how
    a pipeline's later steps read a stage table an earlier step wrote.
    """
    base = _checkpoint_base(spark)
    key = (spark.sparkContext.applicationId, base, name, reuse_key)
    if base and key in _STAGED and _exists(spark, _STAGED[key]):
        return spark.read.parquet(_STAGED[key])
    df = build()
    if not base:
        return df
    _STAGED[key] = _store(df, base, name)
    return spark.read.parquet(_STAGED[key])


def shared_folder(spark: SparkSession, name: str, reuse_key: tuple, fill) -> str:
    """A folder shared by the jobs of one application, such as a fitted model's.

    `fill(path)` writes it, once per `reuse_key`; it is removed when the application's JVM ends.
    """
    base = _required_base(spark)
    key = (spark.sparkContext.applicationId, base, name, reuse_key)
    if key not in _STAGED or not _exists(spark, _STAGED[key]):
        path = os.path.join(base, f"{name}-{uuid.uuid4().hex}")
        fill(path)
        _remove_at_exit(spark, path)
        _STAGED[key] = path
    return _STAGED[key]


def _store(df: DataFrame, base: str, name: str) -> str:
    """Writes a stage table to a new folder, which is removed when the application's JVM ends."""
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _remove_at_exit(df.sparkSession, path)
    return path


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    file_system, folder = _file_system(spark, path)
    file_system.deleteOnExit(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    file_system, folder = _file_system(spark, path)
    return file_system.exists(folder)


def _file_system(spark: SparkSession, path: str) -> tuple:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder
