"""Schemas of the event pipeline."""

from pyspark.sql import types as T

# The four partition columns of the event table, in directory order.
KEYS = ["application", "timestamp_year", "timestamp_month", "timestamp_day"]

# A row of the event table as readers see it.
OUTPUT_COLUMNS = ["application", "timestamp", "type", "timestamp_year", "timestamp_month", "timestamp_day"]

# Columns stored inside the Parquet files; the rest live in directory names.
STORED_COLUMNS = ["timestamp", "type"]

# application_name is stored only for applications too long to be a directory name.
EVENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("application", T.StringType()),
        T.StructField("timestamp_year", T.IntegerType()),
        T.StructField("timestamp_month", T.IntegerType()),
        T.StructField("timestamp_day", T.IntegerType()),
    ]
)

# Parser options: JSON as its standard has it, without single quotes or NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# One delivery of a queued message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("receive_count", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# One landing object: a JSON array of message bodies.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("batch_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Gateway access-log columns as logged, and the JSON key each is written under.
ACCESS_LOG_FIELDS = [
    ("request_id", "requestId"),
    ("ip", "ip"),
    ("identity_user", "user"),
    ("identity_caller", "caller"),
    ("request_time", "requestTime"),
    ("http_method", "httpMethod"),
    ("resource_path", "resourcePath"),
    ("status", "status"),
    ("protocol", "protocol"),
    ("response_length", "responseLength"),
    ("error_message", "errorMessage"),
    ("error_message_string", "errorMessageString"),
    ("error_type", "errorType"),
    ("error_cause", "errorCause"),
    ("integration_error", "integrationError"),
    ("integration_status", "integrationStatus"),
]

ACCESS_LOG_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in ACCESS_LOG_FIELDS])
