"""Operators over queue deliveries: checking, de-duplicating and decoding bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.bodies import OBJECT, body_kind, decode_typed_event, parse_event
from eventlake.functions.event_types import normalize_event_type


def classify_bodies(deliveries: DataFrame) -> DataFrame:
    """Add ``body_kind``: 'object', 'non_object' or 'malformed'. A per-row check, no shuffle."""
    return deliveries.withColumn("body_kind", body_kind(F.col("body")))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("body_kind") == F.lit(OBJECT))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("body_kind") != F.lit(OBJECT))


def dedupe_redelivered(deliveries: DataFrame) -> DataFrame:
    """One row per message_id: its first delivery and how many deliveries it had.

    The first delivery has the lowest receive_count, then the earliest arrival_ts; rows tied
    on both are copies.  One aggregation keyed by message_id, partially combined before the
    shuffle, so redeliveries and copies collapse map-side.
    """
    first = F.min(F.struct("receive_count", "arrival_ts", "body"))
    return (
        deliveries.groupBy("message_id")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("n_deliveries"))
        .select("message_id", "f.arrival_ts", "f.receive_count", "f.body", "n_deliveries")
    )


def parsed_events(deliveries: DataFrame, keep_data: bool = True) -> DataFrame:
    """Accepted deliveries with their body parsed under the event schema.

    Adds application, timestamp, type, (data) and canonical_type; keeps the delivery columns.
    """
    cols = ["application", "timestamp", "type"] + (["data"] if keep_data else [])
    ok = accepted(classify_bodies(deliveries))
    parsed = ok.select(*deliveries.columns, F.explode(parse_event(F.col("body"), keep_data)).alias("_e"))
    return parsed.select(*deliveries.columns, *[F.col("_e")[c].alias(c) for c in cols]).withColumn(
        "canonical_type", normalize_event_type(F.col("type"))
    )


def first_delivery_events(
    deliveries: DataFrame, keep_data: bool = True, data_keys: list[str] | None = None
) -> DataFrame:
    """The first delivery of each message whose body is one JSON object, parsed.

    Every delivery of a message carries the same body, so each delivery is checked and parsed
    where it is read and only the parsed fields - not the raw body - travel through the shuffle
    on message_id that picks the first delivery (lowest receive_count, then earliest arrival).
    ``data_keys`` keeps only those keys of the data map, which narrows the shuffle further.
    Columns: message_id, arrival_ts, receive_count, application, timestamp, type, [data],
    canonical_type.
    """
    parsed = deliveries.select(
        "message_id",
        "arrival_ts",
        "receive_count",
        body_kind(F.col("body")).alias("body_kind"),
        F.explode(parse_event(F.col("body"), keep_data)).alias("e"),
    )
    names = ["application", "timestamp", "type"] + (["data"] if keep_data else [])
    fields = {name: F.col("e")[name] for name in names}
    if keep_data and data_keys:
        keys = list(data_keys)
        fields["data"] = F.map_filter(fields["data"], lambda k, v: k.isin(keys))
    row = F.struct("arrival_ts", "receive_count", "body_kind", *[value.alias(name) for name, value in fields.items()])
    first = parsed.groupBy("message_id").agg(
        F.min_by(row, F.struct("receive_count", "arrival_ts")).alias("f")
    )
    return (
        first.where(F.col("f.body_kind") == F.lit(OBJECT))
        .select("message_id", "f.arrival_ts", "f.receive_count", *[F.col(f"f.{n}").alias(n) for n in names])
        .withColumn("canonical_type", normalize_event_type(F.col("type")))
    )


def decode_typed_events(deliveries: DataFrame) -> DataFrame:
    """Accepted deliveries decoded with case-insensitive keys into typed, validated events."""
    ok = accepted(classify_bodies(deliveries))
    return ok.select("message_id", "receive_count", decode_typed_event(F.col("body")).alias("t")).select(
        "message_id", "receive_count", "t.application", "t.timestamp", "t.type", "t.is_valid"
    )
