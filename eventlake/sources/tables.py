"""Readers for the pipeline's raw tables, stored as Parquet under one folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of queued messages: message_id, arrival_ts, receive_count, body."""
    return read_table(spark, data_dir, "queue_messages")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing objects held as rows: batch_key, last_modified, payload."""
    return read_table(spark, data_dir, "landing_files")


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the event table loaded by earlier runs, with their stored partition values."""
    return read_table(spark, data_dir, "event_history")


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway access-log records, 16 text fields each."""
    return read_table(spark, data_dir, "access_log")
