"""Checks and decoders for raw message bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.event_types import normalize_event_type
from eventlake.functions.timestamps import STARTS_WITH_DATE, epoch_seconds, iso_timestamp
from eventlake.schemas import STRICT_JSON

OBJECT = "object"
NON_OBJECT = "non_object"
MALFORMED = "malformed"

# JSON white space, the only characters allowed around a body's value.
_JSON_SPACE = " \t\n\r"


def body_kind(body: Column) -> Column:
    """Label a body 'object', 'non_object' or 'malformed' under strict JSON.

    The strict variant parser rejects single quotes and repeated keys at any depth, but it
    stops after the first value and ignores what follows.  So the body is parsed inside
    ``[body, "<sha-256 of body>"]``: it is exactly one value only when the second element comes
    back as that digest, which text inside the body cannot forge.
    """
    text = F.coalesce(body, F.lit(""))
    digest = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    single = F.try_variant_get(wrapped, "$[1]", "string") == digest
    first_char = F.substring(F.ltrim(text, F.lit(_JSON_SPACE)), 1, 1)
    return (
        F.when(body.isNull(), F.lit(MALFORMED))
        .when(F.coalesce(single, F.lit(False)) & (first_char == F.lit("{")), F.lit(OBJECT))
        .when(F.coalesce(single, F.lit(False)), F.lit(NON_OBJECT))
        .otherwise(F.lit(MALFORMED))
    )


# The fields of an event as text, whatever JSON value they have; text never fails to convert, so
# a repeated key keeps its last value.
TEXT_FIELDS = "struct<application:string,timestamp:string,type:string,data:string>"
DATA_FIELD = "struct<data:map<string,string>>"
# The same fields with their JSON types, read only where the text leaves the type open.
TYPED_FIELDS = "struct<application:variant,timestamp:variant,type:variant>"

_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _type_is_open(text: Column) -> Column:
    """Whether a field's text could be a string as well as an object, an array or a number."""
    nested = [F.coalesce(text[name].rlike(r"^[{\[]"), F.lit(False)) for name in ("application", "type")]
    return nested[0] | nested[1] | F.coalesce(text["timestamp"].rlike(_NUMBER), F.lit(False))


def needs_types(texts: Column) -> Column:
    """Whether any event of an array of TEXT_FIELDS needs its TYPED_FIELDS."""
    return F.exists(texts, _type_is_open)


def _is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def _scalar_text(text: Column, typed: Column) -> Column:
    return F.when(~F.coalesce(text.rlike(r"^[{\[]"), F.lit(False)) | _is_string(typed), text)


def _last_values(data: Column) -> Column:
    """The map with one entry a key: the last one."""
    keys = F.map_keys(data)
    once = F.array_distinct(keys)

    def last(key: Column) -> Column:
        return F.element_at(F.filter(F.map_entries(data), lambda e: e["key"] == key), -1)["value"]

    return F.when(F.size(once) < F.size(keys), F.map_from_arrays(once, F.transform(once, last))).otherwise(data)


def event_of(text: Column, typed: Column, data: Column | None) -> Column:
    """The event struct of one JSON object, with ``failed``: a value was there but does not fit.

    ``text`` has TEXT_FIELDS, ``typed`` TYPED_FIELDS (null where needs_types is false) and
    ``data`` the data map; without it the struct has no data.
    """
    number = F.coalesce(text["timestamp"].rlike(_NUMBER), F.lit(False)) & ~_is_string(typed["timestamp"])
    fields = {
        "application": _scalar_text(text["application"], typed["application"]),
        "timestamp": F.when(number, epoch_seconds(text["timestamp"])).otherwise(iso_timestamp(text["timestamp"])),
        "type": _scalar_text(text["type"], typed["type"]),
    }
    if data is not None:
        fields["data"] = F.when(text["data"].startswith("{"), _last_values(data))
    failed = F.lit(False)
    for name, value in fields.items():
        failed |= text[name].isNotNull() & value.isNull()
    return F.when(text.isNotNull(), F.struct(*[v.alias(n) for n, v in fields.items()], failed.alias("failed")))


def parse_event(body: Column, keep_data: bool = True) -> Column:
    """Parse one body as an array of one event struct, with the field rules of landing files.

    Keys match case-sensitively and a repeated key keeps its last value; unknown keys are
    ignored.  application and type are text or another scalar's JSON text, timestamp is ISO-8601
    text or a number of epoch seconds, and data is an object.  Any other value becomes null.
    The event is null if the body is no JSON object.  Explode the array: taking fields of the
    expression itself would parse the body again for each of them.
    """
    texts = F.array(F.from_json(body, TEXT_FIELDS, STRICT_JSON))

    def parts(text: Column) -> Column:
        fields = [text.alias("text"), F.when(_type_is_open(text), F.from_json(body, TYPED_FIELDS, STRICT_JSON)).alias("typed")]
        if keep_data:
            fields.append(F.from_json(body, DATA_FIELD, STRICT_JSON)["data"].alias("data"))
        return F.struct(*fields)

    # Each step names what the next one uses more than once.
    return F.transform(
        F.transform(texts, parts), lambda p: event_of(p["text"], p["typed"], p["data"] if keep_data else None)
    )


def _last_value_ci(entries: Column, name: str) -> Column:
    matches = F.filter(entries, lambda e: F.lower(e["key"]) == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def decode_typed_event(body: Column) -> Column:
    """Decode an object body into (application, timestamp, type, is_valid), ignoring key case.

    When several keys match a name, the last one in the text wins.  application must be a JSON
    string; timestamp an ISO-8601 string; type a known word or the number 0, 1 or 2.
    """
    entries = F.map_entries(F.from_json(body, "map<string,variant>"))
    app_v = _last_value_ci(entries, "application")
    ts_v = _last_value_ci(entries, "timestamp")
    type_v = _last_value_ci(entries, "type")

    def is_string(v: Column) -> Column:
        return F.schema_of_variant(v) == F.lit("STRING")

    application = F.when(is_string(app_v), F.variant_get(app_v, "$", "string"))
    timestamp = F.when(
        is_string(ts_v) & F.variant_get(ts_v, "$", "string").rlike(STARTS_WITH_DATE),
        F.try_variant_get(ts_v, "$", "timestamp"),
    )
    type_text = (
        F.when(is_string(type_v), F.variant_get(type_v, "$", "string"))
        .when(F.schema_of_variant(type_v).isin(_INTEGRAL), F.variant_get(type_v, "$", "bigint").cast("string"))
    )
    canonical = normalize_event_type(type_text)
    return F.struct(
        application.alias("application"),
        timestamp.alias("timestamp"),
        canonical.alias("type"),
        (application.isNotNull() & timestamp.isNotNull() & canonical.isNotNull()).alias("is_valid"),
    )
