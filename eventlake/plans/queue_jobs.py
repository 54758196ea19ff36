"""Jobs over queue deliveries (``queue_messages``), each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.bodies import OBJECT
from eventlake.operators import clustering
from eventlake.operators import deliveries as ops
from eventlake.operators import queue_reports as reports
from eventlake.operators.batching import assign_batches as _assign_batches
from eventlake.operators.batching import batch_key
from eventlake.session import configure
from eventlake.sources.tables import queue_messages


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return queue_messages(spark, data_dir)


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_volume(_deliveries(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_event_report(_deliveries(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingest_lag_quantiles(_deliveries(spark, data_dir))


def performance_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.performance_metric_quantiles(_deliveries(spark, data_dir))


def top_error_messages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_error_messages(_deliveries(spark, data_dir), k)


def daily_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_distinct_sessions(_deliveries(spark, data_dir))


def data_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_key_profile(_deliveries(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarantine_summary(_deliveries(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.redelivery_report(_deliveries(spark, data_dir))


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_redelivered(_deliveries(spark, data_dir))


def duplicate_body_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_body_report(_deliveries(spark, data_dir))


def classify_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.classified_deliveries(_deliveries(spark, data_dir))


def decode_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode_typed_events(_deliveries(spark, data_dir))


def parse_event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_event_timestamps(_deliveries(spark, data_dir))


def wrap_form_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.form_envelopes(_deliveries(spark, data_dir))


def _accepted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted deliveries reduced to their ordering keys, checkpointed.

    Numbering reads its input twice (rows and slice counts); the checkpoint holds three narrow
    columns, so bodies are checked once and the second read is cheap.
    """
    ok = ops.classify_bodies(_deliveries(spark, data_dir)).where(F.col("body_kind") == F.lit(OBJECT))
    return ok.select("message_id", "receive_count", "arrival_ts").checkpoint()


def assign_batches(spark: SparkSession, data_dir: str, window_seconds: int = 300, cap: int = 1000) -> DataFrame:
    """Every accepted delivery with its arrival window, position and batch number."""
    ok = _accepted_keys(spark, data_dir)
    return _assign_batches(ok, window_seconds, cap).select(
        "message_id", "receive_count", "arrival_ts", "window_start", "position", "batch_seq"
    )


def consumer_outages(spark: SparkSession, data_dir: str, min_gap: float = 3600) -> DataFrame:
    """Spells in which the queue consumer received nothing, with the events that had to wait."""
    return reports.consumer_outages(_deliveries(spark, data_dir), min_gap)


def error_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of error events (first deliveries) by message template and top stack frame."""
    errors = ops.first_delivery_events(_deliveries(spark, data_dir), data_keys=["message", "stack"]).where(
        F.col("canonical_type") == F.lit("Error")
    )
    return clustering.error_message_clusters(errors)


def count_batch_records(spark: SparkSession, data_dir: str, window_seconds: int = 300, cap: int = 1000) -> DataFrame:
    """The record count of every landing batch that packing the accepted deliveries produces."""
    assigned = _assign_batches(_accepted_keys(spark, data_dir), window_seconds, cap)
    counts = assigned.groupBy("window_start", "batch_seq").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.select(
        batch_key(F.col("window_start"), F.col("batch_seq"), window_seconds).alias("batch_key"),
        "window_start",
        "batch_seq",
        "n_records",
    )
