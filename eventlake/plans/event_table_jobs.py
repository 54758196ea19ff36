"""Jobs over the stored event table (``event_history``), each taking (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import clustering, volume_models
from eventlake.operators import event_reports as reports
from eventlake.operators.enrich import add_date_parts as _add_date_parts
from eventlake.operators.visibility import DEFAULT_PROJECTION, Projection
from eventlake.operators.visibility import filter_projected_partitions as _filter_visible
from eventlake.schemas import OUTPUT_COLUMNS
from eventlake.plans.user_sql import run_user_sql
from eventlake.session import configure
from eventlake.sources.event_table import limit_to_days
from eventlake.sources.tables import event_history


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return event_history(spark, data_dir)


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_type_counts(_events(spark, data_dir))


def event_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_count_rollup(_events(spark, data_dir))


def error_rate_by_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.error_rate_by_app_day(_events(spark, data_dir))


def app_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.app_first_last_seen(_events(spark, data_dir))


def silent_applications(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, quiet_days: int = 7
) -> DataFrame:
    return reports.silent_applications(_events(spark, data_dir), as_of, quiet_days)


def type_mix_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_mix_by_app(_events(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_of_day_profile(_events(spark, data_dir))


def table_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_partition_stats(_events(spark, data_dir))


def hidden_rows_report(spark: SparkSession, data_dir: str, projection: Projection = DEFAULT_PROJECTION) -> DataFrame:
    return reports.hidden_rows_report(_events(spark, data_dir), projection)


def application_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.application_name_variants(_events(spark, data_dir))


def normalize_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_normalization(_events(spark, data_dir))


def elearn_daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved question: events per day and type for 'elearn' in the visible partitions."""
    return reports.visible_daily_type_counts(_events(spark, data_dir), DEFAULT_PROJECTION)


def partition_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.partition_paths(_events(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.preview_events(_events(spark, data_dir), n)


def add_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the UTC date parts of every stored row from its timestamp."""
    events = _events(spark, data_dir).select("application", "timestamp", "type")
    return _add_date_parts(events).select(*OUTPUT_COLUMNS)


def filter_projected_partitions(
    spark: SparkSession, data_dir: str, projection: Projection = DEFAULT_PROJECTION
) -> DataFrame:
    return _filter_visible(_events(spark, data_dir), projection).select(*OUTPUT_COLUMNS)


def scan_event_table(
    spark: SparkSession, data_dir: str, from_day: dt.date | None = None, to_day: dt.date | None = None
) -> DataFrame:
    """Read the stored rows with their declared types, optionally within an inclusive day range."""
    return limit_to_days(_events(spark, data_dir), from_day, to_day).select(*OUTPUT_COLUMNS)


# Parameterised question run by default through the published view.
DEFAULT_USER_SQL = (
    "SELECT application, timestamp_year, timestamp_month, timestamp_day, type, count(*) AS n_events "
    "FROM events WHERE timestamp_year BETWEEN :from_year AND :to_year "
    "GROUP BY application, timestamp_year, timestamp_month, timestamp_day, type"
)


def query_events(
    spark: SparkSession,
    data_dir: str,
    sql: str = DEFAULT_USER_SQL,
    args: dict | None = None,
    view: str = "events",
) -> DataFrame:
    """Run user SQL with named parameters over the view ``events`` of the visible partitions."""
    events = _filter_visible(_events(spark, data_dir)).select(*OUTPUT_COLUMNS)
    events.createOrReplaceTempView(view)
    return run_user_sql(spark, sql, args if args is not None else {"from_year": 2024, "to_year": 2099})


def volume_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    return volume_models.volume_anomalies(_events(spark, data_dir), threshold)


def forecast_daily_volume(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    return volume_models.forecast_daily_volume(_events(spark, data_dir), horizon_days)


def app_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return clustering.app_profile_clusters(_events(spark, data_dir), k)
