"""The form-encoded envelope in which the gateway hands a request body to the queue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENVELOPE_PREFIX = "Action=SendMessage&MessageBody="


def wrap_form_envelope(body: Column) -> Column:
    """'Action=SendMessage&MessageBody=' plus the body, UTF-8 form-URL-encoded."""
    return F.concat(F.lit(ENVELOPE_PREFIX), F.url_encode(body))


def unwrap_form_envelope(envelope: Column) -> Column:
    """The body carried by an envelope: the decoded MessageBody value, or null."""
    fields = F.str_to_map(envelope, F.lit("&"), F.lit("="))
    return F.try_url_decode(F.try_element_at(fields, F.lit("MessageBody")))
