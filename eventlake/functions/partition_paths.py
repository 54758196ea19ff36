"""Hive-style partition directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name Spark and Hive give a partition whose value is null or empty.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters escaped as %XX in a partition value, besides all control characters.
ESCAPED_CHARS = "\"%'*/:=?\\{[]^#"

_ESCAPE_CLASS = "[" + "".join("\\" + c for c in ESCAPED_CHARS) + "\\x00-\\x1F\\x7F]"


def escape_partition_value(value: Column) -> Column:
    """Escape a partition value the way Spark names partition directories."""
    chars = F.split(value, "")
    escaped = F.transform(
        chars,
        lambda c: F.when(c.rlike(_ESCAPE_CLASS), F.concat(F.lit("%"), F.upper(F.hex(c)))).otherwise(c),
    )
    # Most names have nothing to escape and skip the work on single characters.
    return (
        F.when(value.isNull() | (value == F.lit("")), F.lit(DEFAULT_PARTITION))
        .when(value.rlike(_ESCAPE_CLASS), F.array_join(escaped, ""))
        .otherwise(value)
    )


def unescape(text: Column) -> Column:
    """``text`` with every %XX replaced; a plus sign stays one."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), F.coalesce(decoded, text)).otherwise(text)


def folder_of(file: Column) -> Column:
    """The path of a file without its name."""
    return F.regexp_replace(file, "/[^/]*$", "")


def partition_values(file: Column) -> list[Column]:
    """application, timestamp_year, timestamp_month and timestamp_day as the folders of a file name them.

    ``file`` is a path as ``_metadata.file_path`` gives it, which escapes the folders' names again.
    """
    application, *days = folder_values(folder_of(file))
    return [unescape(application).alias("application"), *days]


def folder_values(folder: Column) -> list[Column]:
    """The values of ``partition_values`` from the path of a partition's folder as it is written."""

    def value(level: int) -> Column:
        name = F.substring_index(F.substring_index(folder, "/", -level), "/", 1)
        return F.nullif(F.substring_index(name, "=", -1), F.lit(DEFAULT_PARTITION))

    days = ["timestamp_day", "timestamp_month", "timestamp_year"]
    dates = [value(level).cast("int").alias(name) for level, name in enumerate(days, 1)]
    return [unescape(value(4)).alias("application"), *reversed(dates)]


def partition_dir(application: Column, year: Column, month: Column, day: Column) -> Column:
    """'application=A/timestamp_year=Y/timestamp_month=M/timestamp_day=D', as written."""

    def part(name: str, col: Column) -> Column:
        return F.concat(F.lit(name + "="), F.coalesce(col.cast("string"), F.lit(DEFAULT_PARTITION)))

    return F.concat_ws(
        "/",
        F.concat(F.lit("application="), escape_partition_value(application)),
        part("timestamp_year", year),
        part("timestamp_month", month),
        part("timestamp_day", day),
    )
