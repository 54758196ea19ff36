"""Row-wise enrichment of parsed events into event-table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.schemas import OUTPUT_COLUMNS

# Marker map that stands in for an event sent without data.
EMPTY_DATA_MARKER = {"__empty": "true"}


def add_date_parts(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add integer UTC timestamp_year, timestamp_month and timestamp_day (null for a null time).

    Relies on the session time zone being UTC, which ``eventlake.session.configure`` sets.
    """
    ts = F.col(ts_col)
    return df.withColumns(
        {
            "timestamp_year": F.year(ts).cast("int"),
            "timestamp_month": F.month(ts).cast("int"),
            "timestamp_day": F.dayofmonth(ts).cast("int"),
        }
    )


def default_empty_data(df: DataFrame) -> DataFrame:
    """Replace a null or empty ``data`` map with the marker map; keep every other map."""
    marker = F.create_map(*[F.lit(x) for kv in EMPTY_DATA_MARKER.items() for x in kv])
    has_entries = F.coalesce(F.size("data") > 0, F.lit(False))
    return df.withColumn("data", F.when(has_entries, F.col("data")).otherwise(marker))


def project_output(df: DataFrame, keep_data: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select the event-table columns in order; ``data`` only on request, then ``extra``."""
    cols = OUTPUT_COLUMNS + (["data"] if keep_data else []) + list(extra)
    return df.select(*cols)


def to_table_rows(events: DataFrame, keep_data: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed events (application, timestamp, type, data) to event-table rows.

    The default map for empty data is computed only when ``data`` is kept; events read
    without a data column are fine when it is not.
    """
    dated = events.transform(add_date_parts)
    if keep_data:
        dated = dated.transform(default_empty_data)
    return dated.transform(lambda d: project_output(d, keep_data, extra))
