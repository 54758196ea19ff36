"""Jobs that write tables, files or exports and return what they wrote, read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.bodies import OBJECT
from eventlake.operators.batching import BATCH_CAP, WINDOW_SECONDS, assign_batches, pack_batches
from eventlake.operators.deliveries import classify_bodies
from eventlake.operators.event_reports import visible_daily_type_counts
from eventlake.operators.gateway_reports import retain_recent, type_access_log
from eventlake.session import WRITE_TASKS_CONF, configure, run_dir, session_conf
from eventlake.sinks.export import export_query_result as _export, read_exported
from eventlake.sinks.landing import read_dated_archive, store_landing_batches, write_dated_archive, write_quarantine
from eventlake.sources.tables import access_log, event_history, queue_messages

EXPORT_COLUMNS = ["application", "timestamp_year", "timestamp_month", "timestamp_day", "type", "n_events"]


def export_query_result(
    spark: SparkSession, data_dir: str, query_id: str = "elearn_daily_type_counts", results_root: str | None = None
) -> DataFrame:
    """Run the saved question and save its result as CSV under results/<query_id>; read it back."""
    configure(spark)
    root = results_root or run_dir(spark, "query_results")
    result = visible_daily_type_counts(event_history(spark, data_dir)).select(*EXPORT_COLUMNS)
    path = _export(result, root, query_id)
    return read_exported(spark, path, EXPORT_COLUMNS)


def archive_dated_bodies(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Archive every delivery's raw body as JSON in arrival-dated folders; read the archive back."""
    configure(spark)
    root = archive_root or run_dir(spark, "body_archive")
    write_dated_archive(queue_messages(spark, data_dir), root)
    return read_dated_archive(spark, root)


ACCESS_TABLE_COLUMNS = [
    "request_id", "ip", "request_ts", "request_date", "http_method", "resource_path", "status",
    "protocol", "response_length", "error_message", "error_type", "integration_status",
]


def access_log_ingest(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, table_root: str | None = None
) -> DataFrame:
    """Type the access log, keep the 30 days before ``as_of`` and store it by request day."""
    configure(spark)
    root = table_root or run_dir(spark, "requests")
    kept = retain_recent(type_access_log(access_log(spark, data_dir)), as_of)
    rows = kept.withColumn("request_date", F.to_date("request_ts")).select(*ACCESS_TABLE_COLUMNS)
    with session_conf(spark, WRITE_TASKS_CONF):
        rows.hint("rebalance", "request_date").write.mode("append").partitionBy("request_date").parquet(root)
    return spark.read.schema(rows.schema).parquet(root).select(*ACCESS_TABLE_COLUMNS)


BATCH_COLUMNS = ["batch_key", "window_start", "batch_seq", "n_records", "payload"]


def pack_messages(
    spark: SparkSession,
    deliveries: DataFrame,
    landing_root: str,
    quarantine_root: str,
    batches_root: str,
    window_seconds: int = WINDOW_SECONDS,
    cap: int = BATCH_CAP,
) -> DataFrame:
    """Check, window, chunk and pack deliveries; write quarantine, batch table and landing files.

    The classified deliveries feed two writers, so they are checkpointed first; the packed
    batches are stored as a Parquet table and the landing objects are written from it.
    """
    classified = classify_bodies(deliveries).checkpoint()
    write_quarantine(classified.where(F.col("body_kind") != F.lit(OBJECT)), quarantine_root)
    ok = classified.where(F.col("body_kind") == F.lit(OBJECT))
    packed = pack_batches(assign_batches(ok, window_seconds, cap), window_seconds).select(*BATCH_COLUMNS)
    packed.write.mode("overwrite").parquet(batches_root)
    stored = spark.read.parquet(batches_root)
    store_landing_batches(stored, landing_root)
    return stored


def pack_messages_to_landing(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Pack queued deliveries into landing files of at most 1,000 bodies per 5-minute window."""
    configure(spark)
    root = out_root or run_dir(spark, "packing")
    return pack_messages(
        spark, queue_messages(spark, data_dir), f"{root}/landing", f"{root}/quarantine", f"{root}/batches"
    )
