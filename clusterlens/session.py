"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder this library writes durable intermediate state to.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage that
    every executor and the driver can reach; a cluster session without it is
    refused.  A local session without it gets a fresh temporary folder, which is
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors and the driver share")
    if not root:
        root = tempfile.mkdtemp(prefix="clusterlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`work_root`."""
    return "/".join([work_root(spark), "clusterlens", *parts])


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under :func:`work_root` for one run's output."""
    return work_path(spark, "runs", f"{prefix}-{uuid.uuid4().hex[:12]}")


def _let_workers_import(spark: SparkSession) -> None:
    """Python workers look for this library where the driver found it.

    That is enough on one machine or with a shared installation; elsewhere,
    submit the library with the job.
    """
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if here not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*paths, here])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    _let_workers_import(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None if there is no such path; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def input_tag(spark: SparkSession, data_dir: str, table: str = "conn_records", setting: object = None) -> str:
    """A short tag of a table's files (names, sizes, times) and a setting, to key what was derived from them.

    It changes when the table does.  Only the files' names and sizes are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir.rstrip('/')}/{table}.parquet")
    seen = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((*seen, setting)).encode("utf-8")).hexdigest()[:16]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions.

    Small inputs read as one or two file splits would otherwise run CPU-heavy
    scoring on one core.  Large inputs already have more splits than cores and
    pass through without a shuffle, as do streams.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
