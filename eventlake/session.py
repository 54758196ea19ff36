"""Session settings every job relies on, and the shared work area for job output."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct results: date parts are UTC, Parquet timestamps are
# written as microseconds (so min/max statistics can skip row groups), and a partitioned
# overwrite replaces only the partitions present in the new data.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Partitioned writes cost per file more than per byte, so small inputs keep several write tasks
# instead of being coalesced into one task that writes every folder; large inputs are split by
# the advisory partition size as usual.  Applied around partitioned writes with session_conf.
WRITE_TASKS_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Landing files are small and quick to open.  By default Spark counts each as 4 MB, which gives a few
# dozen to a task, and a task takes longer to prepare the parser than to parse them.  Applied with
# session_conf where a folder of them is read.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}

# Settings that help at scale but do not change results.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need and make sure lineage cuts have a shared folder."""
    for key, value in {**TUNING_CONF, **REQUIRED_CONF}.items():
        spark.conf.set(key, value)
    # Folders of a partitioned table are listed by a few tasks for each core, not by one task each.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    workspace(spark)
    return spark


def workspace(spark: SparkSession) -> str:
    """Shared folder for job output and lineage cuts.

    It is ``spark.checkpoint.dir`` as the cluster sets it, or the folder given to
    ``setCheckpointDir``.  Only a local session without either gets a fresh folder of its own,
    because there the driver and the executors share one machine; a cluster session without
    it is an error.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    root = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root and current.isDefined():
        return str(current.get()).rstrip("/")
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="eventlake-")
    if current.isEmpty():
        context.setCheckpointDir(root)
    return str(root).rstrip("/")


def filesystem_of(spark: SparkSession, path: str):
    """Hadoop's filesystem and path object for ``path``, which may lack a scheme."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its filesystem, as Spark resolves it: a path without one lies in the default one."""
    filesystem, hpath = filesystem_of(spark, path)
    return filesystem.makeQualified(hpath).toString()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the workspace for one run of one job."""
    path = f"{workspace(spark)}/{name}/{uuid.uuid4().hex}"
    filesystem, hpath = filesystem_of(spark, path)
    filesystem.mkdirs(hpath)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any filesystem Spark can reach."""
    filesystem, hpath = filesystem_of(spark, path)
    return bool(filesystem.exists(hpath))


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
