"""Running user SQL against published views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_QUOTES = "spark.sql.ansi.doubleQuotedIdentifiers"


def run_user_sql(spark: SparkSession, sql: str, args: dict | None = None, double_quoted_names: bool = False) -> DataFrame:
    """Run ``sql`` with named parameters (``:name``) bound from ``args``.

    With ``double_quoted_names`` the text may quote names as "db"."table", as ANSI SQL does;
    the setting applies while the statement is analysed and is then restored.
    """
    if not double_quoted_names:
        return spark.sql(sql, args=args or {})
    previous = spark.conf.get(_QUOTES, None)
    spark.conf.set(_QUOTES, "true")
    try:
        return spark.sql(sql, args=args or {})
    finally:
        if previous is None:
            spark.conf.unset(_QUOTES)
        else:
            spark.conf.set(_QUOTES, previous)
