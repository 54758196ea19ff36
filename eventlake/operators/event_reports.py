"""Reports over the stored event table (application, timestamp, type and the date parts).

Every report groups on the stored application exactly as written, with null as its own
group, and counts rows with bag semantics: identical rows are separate events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.event_types import normalize_event_type
from eventlake.functions.partition_paths import partition_dir
from eventlake.operators.visibility import DEFAULT_PROJECTION, Projection, filter_projected_partitions, hidden_reason
from eventlake.schemas import KEYS, OUTPUT_COLUMNS

def _count():
    return F.count(F.lit(1))


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp").isNotNull())


def daily_type_counts(events: DataFrame) -> DataFrame:
    """Rows per stored partition and canonical type (null for unknown types)."""
    return (
        events.withColumn("canonical_type", normalize_event_type(F.col("type")))
        .groupBy(*KEYS, "canonical_type")
        .agg(_count().alias("n_events"))
    )


_LEVELS = {0: "day", 1: "month", 3: "year", 7: "all"}


def event_count_rollup(events: DataFrame) -> DataFrame:
    """Counts per application at day, month, year and overall level, from the UTC date of timestamp.

    One ROLLUP: a single aggregation computes all levels, partially combined before the shuffle.
    """
    ts = F.col("timestamp")
    dated = _dated(events).select(
        "application",
        F.year(ts).cast("int").alias("year"),
        F.month(ts).cast("int").alias("month"),
        F.dayofmonth(ts).cast("int").alias("day"),
    )
    rolled = dated.rollup("application", "year", "month", "day").agg(
        _count().alias("n_events"), F.grouping_id().alias("_gid")
    )
    level = None
    for gid, name in _LEVELS.items():
        cond = F.col("_gid") == F.lit(gid)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return rolled.where(F.col("_gid") < 8).select("application", level.alias("level"), "year", "month", "day", "n_events")


def error_rate_by_app_day(events: DataFrame) -> DataFrame:
    """Each application's daily event count, error count and error share."""
    return (
        _dated(events)
        .withColumn("event_date", F.to_date("timestamp"))
        .groupBy("application", "event_date")
        .agg(
            _count().alias("n_events"),
            F.count_if(normalize_event_type(F.col("type")) == F.lit("Error")).alias("n_errors"),
        )
        .withColumn("error_rate", F.col("n_errors") / F.col("n_events"))
    )


def app_first_last_seen(events: DataFrame) -> DataFrame:
    """First and last event time, distinct active UTC days and event count per application."""
    return (
        _dated(events)
        .groupBy("application")
        .agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count_distinct(F.to_date("timestamp")).alias("n_active_days"),
            _count().alias("n_events"),
        )
    )


def silent_applications(events: DataFrame, as_of: dt.datetime | None = None, quiet_days: int = 7) -> DataFrame:
    """Applications whose latest event at or before ``as_of`` is more than ``quiet_days`` old.

    Without ``as_of``, the reference time is the latest event time that is not in the future;
    no event lies between that time and now, so "at or before now" selects the same rows.
    """
    dated = _dated(events).where(F.col("application").isNotNull())
    bound = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    last = dated.where(F.col("timestamp") <= bound).groupBy("application").agg(F.max("timestamp").alias("last_ts"))
    if as_of is None:
        # Scalar subquery over the per-application maxima.
        reference = last.agg(F.max("last_ts")).scalar()
    else:
        reference = F.lit(as_of).cast("timestamp")
    gap = F.unix_micros(F.col("_as_of")) - F.unix_micros(F.col("last_ts"))
    day_us = 86_400_000_000
    return (
        last.withColumn("_as_of", reference)
        .where(gap > F.lit(quiet_days * day_us))
        .select("application", "last_ts", F.floor(gap / F.lit(day_us)).cast("bigint").alias("silent_days"))
    )


def type_mix_by_app(events: DataFrame) -> DataFrame:
    """Each application's share of Error, Trace, Performance and unrecognised (null) events."""
    counts = (
        events.withColumn("canonical_type", normalize_event_type(F.col("type")))
        .groupBy("application", "canonical_type")
        .agg(_count().alias("n_events"))
    )
    # The window runs over the aggregated counts: at most five rows per application.
    total = F.sum("n_events").over(Window.partitionBy("application"))
    return counts.withColumn("share", F.col("n_events") / total)


def hour_of_day_profile(events: DataFrame) -> DataFrame:
    """Events per application and UTC hour of day, with the number of distinct days seen."""
    return (
        _dated(events)
        .groupBy("application", F.hour("timestamp").cast("int").alias("hour"))
        .agg(_count().alias("n_events"), F.count_distinct(F.to_date("timestamp")).alias("n_days"))
    )


def table_partition_stats(events: DataFrame) -> DataFrame:
    """Rows, time bounds and misfiled rows (UTC date differs from the stored parts) per partition."""
    ts = F.col("timestamp")
    misfiled = ts.isNotNull() & ~(
        F.year(ts).eqNullSafe(F.col("timestamp_year"))
        & F.month(ts).eqNullSafe(F.col("timestamp_month"))
        & F.dayofmonth(ts).eqNullSafe(F.col("timestamp_day"))
    )
    return events.groupBy(*KEYS).agg(
        _count().alias("n_rows"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
        F.count_if(misfiled).alias("n_misfiled"),
    )


def hidden_rows_report(events: DataFrame, p: Projection = DEFAULT_PROJECTION) -> DataFrame:
    """Rows per first reason the projected view hides them ('visible' when it does not)."""
    return events.groupBy(hidden_reason(p).alias("reason")).agg(_count().alias("n_rows"))


def application_name_variants(events: DataFrame) -> DataFrame:
    """Stored application names that collide after trimming white space and lower-casing."""
    per_value = events.where(F.col("application").isNotNull()).groupBy("application").agg(_count().alias("n_rows"))
    normalized = F.lower(F.regexp_replace("application", r"(?U)^\s+|\s+$", ""))
    # The window runs over distinct stored names, not over events.
    n_variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        per_value.withColumn("normalized", normalized)
        .withColumn("n_variants", n_variants)
        .where(F.col("n_variants") >= 2)
        .select("normalized", F.col("application").alias("variant"), "n_rows", "n_variants")
    )


def type_normalization(events: DataFrame) -> DataFrame:
    """Each distinct stored type with its canonical type and row count."""
    return (
        events.groupBy("type")
        .agg(_count().alias("n_rows"))
        .select("type", normalize_event_type(F.col("type")).alias("canonical_type"), "n_rows")
    )


def visible_daily_type_counts(events: DataFrame, p: Projection = DEFAULT_PROJECTION) -> DataFrame:
    """Rows per day and stored type among the visible partitions."""
    return (
        filter_projected_partitions(events, p)
        .groupBy(*KEYS, "type")
        .agg(_count().alias("n_events"))
        .select("application", "timestamp_year", "timestamp_month", "timestamp_day", "type", "n_events")
    )


def partition_paths(events: DataFrame) -> DataFrame:
    """The relative directory of every distinct stored partition."""
    parts = events.select(*KEYS).distinct()
    return parts.withColumn("partition_dir", partition_dir(*[F.col(k) for k in KEYS]))


def preview_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, nulls first.

    ORDER BY with LIMIT runs as a top-k: each task keeps its best ``n`` rows.
    """
    return events.select(*OUTPUT_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in OUTPUT_COLUMNS]).limit(n)
