"""Helpers the operations share: intermediate tables, hidden column names, ASCII lower case."""

from __future__ import annotations

import string
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import filesystem_of, run_dir, session_conf

# Shuffle files are removed as soon as the job that wrote an intermediate table ends.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the session's shared work area and read back.

    Cuts the lineage: later jobs read the files, also when executors are lost.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/rows"
    with session_conf(spark, _FREE_SHUFFLES):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote, once nothing reads it any more."""
    filesystem, path = filesystem_of(table.sparkSession, _written.pop(table))
    filesystem.delete(path, True)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most so many rows; joined by shuffle beyond."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
