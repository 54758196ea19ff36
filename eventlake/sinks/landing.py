"""Writers for landing files, the quarantine and the dated body archive."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schemas import MESSAGE_SCHEMA
from eventlake.session import WRITE_TASKS_CONF, qualified, session_conf

# Ship this module's task functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Payloads reach a Python task in batches of this size, however many rows that is.
SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_WRITTEN = "batch_key string, n_bytes bigint"


def open_filesystem(root: str):
    """An Arrow filesystem and base path for a qualified path such as file:/, s3:// or hdfs://."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(root)


def _write_objects(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(root)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            sizes = []
            # One payload at a time: together they can take hundreds of megabytes.
            for key, payload in zip(batch.column("batch_key"), batch.column("payload").cast(pa.large_binary())):
                data = payload.as_buffer() or b""
                # Write under a temporary name and rename, so a reader never sees half a file;
                # a retried task rewrites the same name with the same bytes.
                tmp = f"{base}/.{key}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, f"{base}/{key}")
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column("batch_key"), pa.array(sizes, pa.int64())], ["batch_key", "n_bytes"])

    return write


def write_landing_batches(batches: DataFrame, root: str) -> DataFrame:
    """Store each batch's payload as one object named by its batch_key under ``root``.

    One object per batch matters: the landing reader takes only the first JSON array of a
    file.  Spark's file writers choose their own file names, so each task writes its objects
    itself (local, HDFS or object-store paths through Arrow's filesystems).  Returns the keys
    written with their sizes; the write happens when that result is computed.
    """
    return batches.select("batch_key", "payload").mapInArrow(
        _write_objects(qualified(batches.sparkSession, root)), _WRITTEN
    )


def store_landing_batches(batches: DataFrame, root: str) -> None:
    """Run ``write_landing_batches``, with few payloads in a task's memory at once."""
    with session_conf(batches.sparkSession, SMALL_BATCHES_CONF):
        write_landing_batches(batches, root).write.format("noop").mode("overwrite").save()


def write_quarantine(rejected: DataFrame, root: str, mode: str = "append") -> None:
    """Store rejected deliveries with their body kind, partitioned by UTC arrival day (rebalanced
    on the day, so each day gets few files)."""
    with session_conf(rejected.sparkSession, WRITE_TASKS_CONF):
        _write_quarantine(rejected, root, mode)


def _write_quarantine(rejected: DataFrame, root: str, mode: str) -> None:
    (
        rejected.select(*MESSAGE_SCHEMA.fieldNames(), "body_kind")
        .withColumn("arrival_date", F.to_date("arrival_ts"))
        .hint("rebalance", "arrival_date")
        .write.mode(mode)
        .partitionBy("arrival_date")
        .parquet(root)
    )


# Microsecond timestamps, so archived arrival times read back exactly.
_JSON_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ARCHIVE_SCHEMA = "message_id BIGINT, arrival_ts TIMESTAMP, body STRING, yyyy STRING, mm STRING, dd STRING"


def write_dated_archive(deliveries: DataFrame, root: str, mode: str = "append") -> None:
    """Archive raw deliveries as JSON records in folders yyyy=YYYY/mm=MM/dd=DD of arrival time.

    Nothing is parsed: invalid and null bodies are archived like any other.  A rebalance on the
    day gives few files per day, and adaptive execution splits a busy day over several tasks.
    """
    with session_conf(deliveries.sparkSession, WRITE_TASKS_CONF):
        _write_dated_archive(deliveries, root, mode)


def _write_dated_archive(deliveries: DataFrame, root: str, mode: str) -> None:
    ts = F.col("arrival_ts")
    (
        deliveries.select("message_id", "arrival_ts", "body")
        .withColumns(
            {"yyyy": F.date_format(ts, "yyyy"), "mm": F.date_format(ts, "MM"), "dd": F.date_format(ts, "dd")}
        )
        .hint("rebalance", "yyyy", "mm", "dd")
        .write.mode(mode)
        .option("timestampFormat", _JSON_TS)
        .partitionBy("yyyy", "mm", "dd")
        .json(root)
    )


def read_dated_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive back; the folder names give yyyy, mm and dd as text."""
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .option("timestampFormat", _JSON_TS)
        .json(root)
        .select("yyyy", "mm", "dd", "message_id", "arrival_ts", "body")
    )
