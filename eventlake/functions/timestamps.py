"""Event timestamp parsing against the declared wire format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared wire format of event times: UTC with exactly three fraction digits and a literal Z.
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# A time of day alone names no instant, though Spark would take it as one of today.
STARTS_WITH_DATE = r"^\s*[+-]?[0-9]{4,}(-|\s*$)"
_WIRE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"


def timestamp_text(body: Column) -> Column:
    """The top-level 'timestamp' value of a body as text (a number gives its digits)."""
    return F.from_json(body, "struct<timestamp:string>")["timestamp"]


def iso_timestamp(text: Column) -> Column:
    """The instant named by ISO-8601 text that starts with a date; UTC where it has no offset."""
    return F.when(text.rlike(STARTS_WITH_DATE), text.try_cast("timestamp"))


def epoch_seconds(text: Column) -> Column:
    """The instant of a number of seconds since 1970, fractions included; null out of range."""
    micros = (text.try_cast("decimal(24,6)") * F.lit(1_000_000)).try_cast("bigint")
    return F.timestamp_micros(micros)


def strict_timestamp(text: Column) -> Column:
    """The instant named by text in exactly the wire format, else null."""
    return F.when(text.rlike(_WIRE_SHAPE), F.try_to_timestamp(text, F.lit(WIRE_FORMAT)))


def format_wire(ts: Column) -> Column:
    """Write a timestamp in the wire format, in UTC; null outside years 1 to 9999."""
    return F.when(F.year(ts).between(1, 9999), F.date_format(ts, WIRE_FORMAT))
