"""Saving query results as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def result_dir(results_root: str, query_id: str) -> str:
    return f"{results_root.rstrip('/')}/results/{query_id}"


def export_query_result(result: DataFrame, results_root: str, query_id: str) -> str:
    """Write ``result`` as CSV with a header under ``results/<query_id>``, replacing any earlier export.

    A null is written as an empty field and empty text as a quoted empty string, so both read
    back as they were; text with commas, quotes or newlines is quoted.
    """
    path = result_dir(results_root, query_id)
    (
        result.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


# A null value marker no exported text holds, so that only unquoted empty fields read as null
# and a quoted empty field reads back as empty text.
_NO_NULL_MARKER = "\u0001"


def read_exported(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NO_NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
