"""Reports over landing batches: parse quality, sizes, and which partitions they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.enrich import add_date_parts
from eventlake.schemas import KEYS
from eventlake.sources.landing import EMPTY, FIELD_ERRORS, OK, SPOILT, TRAILING, parse_payloads, scan_payloads

def _count():
    return F.count(F.lit(1))


def _rows_given(state, events):
    """Rows the landing reader gives for a payload: none when empty, one when spoilt."""
    return (
        F.when(state == F.lit(EMPTY), F.lit(0))
        .when(state == F.lit(SPOILT), F.lit(1))
        .otherwise(F.size(events))
        .cast("bigint")
    )


def _has_trailing_text(payload):
    """True when text other than white space follows the payload's first JSON value.

    The payload is parsed inside ``[payload, "<sha-256>"]``: the digest comes back as the
    second of exactly two elements only when nothing follows the first value.
    """
    digest = F.sha2(payload, 256)
    wrapped = F.from_json(F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]')), "array<string>")
    clean = F.coalesce((F.size(wrapped) == F.lit(2)) & (F.try_element_at(wrapped, F.lit(2)) == digest), F.lit(False))
    return ~clean


def file_status():
    """Status of a file parsed by ``parse_payloads``: empty, spoilt, trailing, field_errors or ok."""
    state = F.col("state")
    return (
        F.when(state == F.lit(EMPTY), F.lit(EMPTY))
        .when(state == F.lit(SPOILT), F.lit(SPOILT))
        .when(_has_trailing_text(F.col("payload")), F.lit(TRAILING))
        .when(F.col("field_error"), F.lit(FIELD_ERRORS))
        .otherwise(F.lit(OK))
    )


def corrupt_landing_report(batches: DataFrame) -> DataFrame:
    """Classify every landing file: empty, spoilt, trailing, field_errors or ok."""
    parsed = parse_payloads(batches.select("batch_key", "payload"))
    return parsed.select(
        "batch_key",
        file_status().alias("status"),
        _rows_given(F.col("state"), F.col("events")).alias("n_rows"),
        F.octet_length("payload").cast("bigint").alias("n_bytes"),
    )


# Histogram buckets of rows per landing file: (label, lowest size, highest size).
SIZE_BUCKETS = [("0", 0, 0), ("1", 1, 1), ("2-9", 2, 9), ("10-99", 10, 99), ("100-999", 100, 999), ("1000+", 1000, None)]


def batch_size_distribution(batches: DataFrame) -> DataFrame:
    """Files and rows per size bucket of rows per file."""
    parsed = parse_payloads(batches.select("batch_key", "payload"))
    size = _rows_given(F.col("state"), F.col("events"))
    bucket = None
    for label, lo, hi in SIZE_BUCKETS:
        cond = size >= lo if hi is None else size.between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return (
        parsed.select(size.alias("size"), bucket.alias("bucket"))
        .groupBy("bucket")
        .agg(_count().alias("n_files"), F.sum("size").cast("bigint").alias("n_rows"))
    )


def stored_rows(batches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows as the load job stores them: parsed, UTC date parts added, empty application as null."""
    extra = extra or []
    scanned = scan_payloads(batches, keep=extra, keep_data=False)
    rows = add_date_parts(scanned)
    return rows.withColumn("application", F.nullif(F.col("application"), F.lit("")))


def late_partition_touches(batches: DataFrame) -> DataFrame:
    """For each landing file, the earlier-dated partitions it adds rows to and how late."""
    rows = stored_rows(batches, ["last_modified"])
    part_date = F.make_date("timestamp_year", "timestamp_month", "timestamp_day")
    file_date = F.to_date("last_modified")
    touched = rows.where(
        F.col("timestamp_year").isNotNull() & F.col("timestamp_month").isNotNull() & F.col("timestamp_day").isNotNull()
    ).where(part_date < file_date)
    return touched.groupBy("batch_key", *KEYS).agg(
        _count().alias("n_rows"), F.max(F.datediff(file_date, part_date)).cast("int").alias("days_late")
    )


def landing_partition_counts(batches: DataFrame) -> DataFrame:
    """Rows per stored partition that loading these landing files would write."""
    return stored_rows(batches).groupBy(*KEYS).agg(_count().alias("n_rows"))


def reconcile_landing_to_table(batches: DataFrame, table: DataFrame) -> DataFrame:
    """Per partition: rows the landing files would write against rows the table holds."""
    landing = landing_partition_counts(batches).withColumnRenamed("n_rows", "n_landing")
    stored = (
        table.withColumn("application", F.nullif(F.col("application"), F.lit("")))
        .groupBy(*KEYS)
        .agg(_count().alias("n_table"))
    )
    cond = [landing[k].eqNullSafe(stored[k]) for k in KEYS]
    joined = landing.join(stored, cond, "full_outer")
    return joined.select(
        *[F.coalesce(landing[k], stored[k]).alias(k) for k in KEYS],
        F.coalesce("n_landing", F.lit(0)).cast("bigint").alias("n_landing"),
        F.coalesce("n_table", F.lit(0)).cast("bigint").alias("n_table"),
    ).withColumn("n_diff", F.col("n_table") - F.col("n_landing"))


# Lateness buckets in days between an event's stored day and its landing file's day:
# (label, fewest days, most days); negative days are events dated after their file.
LATENESS_BUCKETS = [
    ("future", None, -1),
    ("same_day", 0, 0),
    ("1_day", 1, 1),
    ("2_7_days", 2, 7),
    ("8_30_days", 8, 30),
    ("over_30_days", 31, None),
]


def late_event_routing(batches: DataFrame) -> DataFrame:
    """Where landing files file their events, relative to the file's own UTC day.

    Every event is stored under its own day however late it arrives; this counts, per file day
    and lateness bucket, the events and the distinct partitions they land in ('undated' for
    events without a timestamp, which go to the default partition).
    """
    rows = stored_rows(batches, ["last_modified"])
    part_date = F.make_date("timestamp_year", "timestamp_month", "timestamp_day")
    days = F.datediff(F.to_date("last_modified"), part_date)
    bucket = F.when(F.col("timestamp_year").isNull(), F.lit("undated"))
    for label, lo, hi in LATENESS_BUCKETS:
        if lo is None:
            cond = days <= hi
        elif hi is None:
            cond = days >= lo
        else:
            cond = days.between(lo, hi)
        bucket = bucket.when(cond, F.lit(label))
    partition = F.concat_ws(
        "/", F.coalesce("application", F.lit("")), "timestamp_year", "timestamp_month", "timestamp_day"
    )
    return (
        rows.select(F.to_date("last_modified").alias("file_date"), bucket.alias("lateness"), partition.alias("p"))
        .groupBy("file_date", "lateness")
        .agg(_count().alias("n_events"), F.count_distinct("p").alias("n_partitions"))
    )
