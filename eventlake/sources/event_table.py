"""Reading the partitioned event table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.partition_paths import partition_values
from eventlake.schemas import EVENT_TABLE_SCHEMA, KEYS, OUTPUT_COLUMNS
from eventlake.sources.partition_files import listed_folders, read_folders


def stored_date(df: DataFrame):
    """The calendar date formed by the stored date parts, or null when they form none."""
    return F.try_make_timestamp(
        years=F.col("timestamp_year"),
        months=F.col("timestamp_month"),
        days=F.col("timestamp_day"),
        hours=F.lit(0),
        mins=F.lit(0),
        secs=F.lit(0),
        timezone=F.lit("UTC"),
    ).cast("date")


def day_key(year, month, day):
    """year * 10000 + month * 100 + day, an integer that orders calendar days."""
    return year * 10000 + month * 100 + day


def limit_to_days(df: DataFrame, from_day: dt.date | None, to_day: dt.date | None) -> DataFrame:
    """Keep rows whose stored date parts form a real date in [from_day, to_day].

    An absent bound leaves that side open, however far the stored years reach.  The bounds are
    stated on the partition columns, so the scan reads only partitions that can hold such dates.
    """
    if from_day is None and to_day is None:
        return df
    y, m, d = F.col("timestamp_year"), F.col("timestamp_month"), F.col("timestamp_day")
    key = day_key(y, m, d)
    cond = m.between(1, 12) & d.between(1, 31) & stored_date(df).isNotNull()
    if from_day is not None:
        cond &= (y >= from_day.year) & (key >= day_key(from_day.year, from_day.month, from_day.day))
    if to_day is not None:
        cond &= (y <= to_day.year) & (key <= day_key(to_day.year, to_day.month, to_day.day))
    return df.where(cond)


def with_full_names(df: DataFrame) -> DataFrame:
    """Restore application names too long for a directory name from the files' application_name."""
    if "application_name" not in df.columns:
        return df
    return df.withColumn("application", F.coalesce("application_name", "application")).drop("application_name")


def read_event_files(spark: SparkSession, root: str | list[str], *extra: Column) -> DataFrame:
    """Rows of all files under ``root`` in the columns of EVENT_TABLE_SCHEMA, then ``extra`` ones.

    Partition values are taken from each file's path, and conditions on them still select the files
    to open.  Spark's own discovery of partitions takes time with the square of their number.
    """
    stored = T.StructType([field for field in EVENT_TABLE_SCHEMA if field.name not in KEYS])
    files = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(*([root] if isinstance(root, str) else root))
    return files.select(*stored.fieldNames(), *partition_values(F.col("_metadata.file_path")), *extra)


def scan_event_table(
    spark: SparkSession, root: str, from_day: dt.date | None = None, to_day: dt.date | None = None
) -> DataFrame:
    """Read the Parquet event table under ``root`` with its declared types.

    The explicit schema keeps application as text ('007' stays '007').  An optional inclusive
    day range is judged on the stored date parts and prunes partitions.  Without one, tasks read
    all files through Arrow.
    """
    if from_day is None and to_day is None:
        return read_folders(listed_folders(spark, [root]))
    df = read_event_files(spark, root)
    return with_full_names(limit_to_days(df, from_day, to_day)).select(*OUTPUT_COLUMNS)
