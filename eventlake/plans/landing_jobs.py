"""Jobs over landing batches (``landing_files``), each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import landing_reports as reports
from eventlake.operators.enrich import default_empty_data as _default_empty_data
from eventlake.operators.enrich import to_table_rows
from eventlake.session import configure
from eventlake.sources import landing
from eventlake.sources.tables import event_history, landing_files


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return landing_files(spark, data_dir)


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_inventory(_batches(spark, data_dir))


def scan_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_payloads(_batches(spark, data_dir))


def default_empty_data(spark: SparkSession, data_dir: str) -> DataFrame:
    scanned = landing.scan_payloads(_batches(spark, data_dir))
    return _default_empty_data(scanned).select("batch_key", "application", "timestamp", "type", "data")


def corrupt_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.corrupt_landing_report(_batches(spark, data_dir))


def batch_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.batch_size_distribution(_batches(spark, data_dir))


def late_partition_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_partition_touches(_batches(spark, data_dir))


def reconcile_landing_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconcile_landing_to_table(_batches(spark, data_dir), event_history(spark, data_dir))


def project_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing events as event-table rows: application, timestamp, type and UTC date parts."""
    return to_table_rows(landing.scan_payloads(_batches(spark, data_dir)).drop("batch_key", "is_corrupt"))


def route_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing-file day and lateness bucket: events filed and partitions they land in."""
    return reports.late_event_routing(_batches(spark, data_dir))
