"""eventlake: a Spark-native pipeline and analytics library for application events.

Client applications post JSON events; a consumer packs the message bodies into JSON-array
landing files; a load job turns those into a Parquet event table partitioned by application
and UTC day; analysts query that table with Spark SQL.  Every step here is a DataFrame
transformation, a Spark reader or writer, or a Structured Streaming query.

Layout:
    functions/   column expressions (type normalisation, body checks, timestamp parsing, ...)
    sources/     readers for landing payloads, the event table and the raw tables
    operators/   DataFrame -> DataFrame transformations and reports
    sinks/       writers: landing files, the partitioned event table, exports, archives
    streaming/   restartable Structured Streaming jobs
    plans/       end-to-end jobs taking (spark, data_dir)
"""

__version__ = "0.1.0"
