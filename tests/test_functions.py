"""Column functions on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from eventlake.functions.event_types import normalize_event_type
from eventlake.functions.partition_paths import escape_partition_value
from eventlake.functions.timestamps import format_wire, strict_timestamp
from eventlake.operators.visibility import hidden_reason


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_normalize_event_type(spark):
    cases = {"error": "Error", "TRACE": "Trace", "2": "Performance", "0": "Error", "Performance": "Performance",
             "Warning": None, "Perf": None, "": None, " Error": None, "1.0": None}
    df = _one_col(spark, list(cases) + [None])
    got = {r.v: r.c for r in df.select("v", normalize_event_type(F.col("v")).alias("c")).collect()}
    assert got == {**cases, None: None}


def test_escape_partition_value(spark):
    # Made-up application names with separators, control characters and non-ASCII text.
    cases = {"a/b=c": "a%2Fb%3Dc", "": "__HIVE_DEFAULT_PARTITION__", "x\u0001y": "x%01y", "Ünï 🙂": "Ünï 🙂",
             "50%#": "50%25%23", "q'\"*:?\\{[]^": "q%27%22%2A%3A%3F%5C%7B%5B%5D%5E"}
    df = _one_col(spark, list(cases) + [None])
    got = {r.v: r.e for r in df.select("v", escape_partition_value(F.col("v")).alias("e")).collect()}
    assert got == {**cases, None: "__HIVE_DEFAULT_PARTITION__"}


def test_strict_timestamp_and_wire_format(spark):
    df = _one_col(spark, ["2024-01-05T10:00:00.123Z", "2024-01-05T10:00:00Z", "2024-02-31T00:00:00.000Z",
                          "2024-01-05T10:00:00.1234Z", "2024-01-05 10:00:00.123Z", None])
    got = [r.t for r in df.select(strict_timestamp(F.col("v")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 10, 0, 0, 123000), None, None, None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 5, 10, 0, 0, 123456),)], "t timestamp")
    assert ts.select(format_wire(F.col("t"))).collect()[0][0] == "2024-01-05T10:00:00.123Z"


def test_hidden_reason_order(spark):
    rows = [("elearn", 2024, 1, 31), ("elearn", 2024, 2, 31), ("shop", 2024, 1, 1), ("elearn", 2100, 1, 1),
            ("elearn", 2023, 13, 1), ("elearn", 2024, 13, 1), (None, 2024, 1, 1), ("elearn", None, 1, 1), ("Elearn", 2024, 1, 1)]
    df = spark.createDataFrame(rows, "application string, timestamp_year int, timestamp_month int, timestamp_day int")
    got = [r.reason for r in df.select(hidden_reason().alias("reason")).collect()]
    assert got == ["visible", "visible", "application", "year", "year", "month_day", "null_part", "null_part", "application"]
