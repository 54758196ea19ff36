"""Reading landing batches: JSON arrays of event bodies.

A landing batch either sits in a folder as one file per batch (the landing area) or travels
as a row ``(batch_key, payload)``.  Both are parsed alike: one row
per array element under the fixed event schema, and a spoilt file as a single all-null row
flagged corrupt.
"""

from __future__ import annotations

import bz2
import gzip
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.bodies import DATA_FIELD, TEXT_FIELDS, TYPED_FIELDS, event_of, needs_types
from eventlake.schemas import STRICT_JSON
from eventlake.session import qualified, workspace
from eventlake.sinks.landing import open_filesystem

# Ship this module's task functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCAN_COLUMNS = ["batch_key", "application", "timestamp", "type", "data", "is_corrupt"]

EMPTY = "empty"
SPOILT = "spoilt"
TRAILING = "trailing"
FIELD_ERRORS = "field_errors"
OK = "ok"


def _is_blank(payload: Column) -> Column:
    return F.coalesce(F.ltrim(payload, F.lit(" \t\n\r")) == F.lit(""), F.lit(True))


def parse_payloads(batches: DataFrame, keep_data: bool = True) -> DataFrame:
    """Add the parse of each payload: ``events``, ``state`` and ``field_error``.

    ``events`` is the typed array; ``state`` is 'empty' for a blank payload or ``[]``,
    'spoilt' when the first array is invalid or holds a non-object element, else 'ok';
    ``field_error`` is true when some element has a field value that could not be converted.
    Everything after the first array is ignored, as the file reader does.  Without
    ``keep_data`` the data maps are not built, which leaves the other fields unchanged.
    """
    payload = F.col("payload")

    def parse(fields: str) -> Column:
        return F.from_json(payload, f"array<{fields}>", STRICT_JSON)

    parsed = batches.withColumn("_text", parse(TEXT_FIELDS))
    parsed = parsed.withColumn("_typed", F.when(needs_types(F.col("_text")), parse(TYPED_FIELDS)))
    if keep_data:
        parsed = parsed.withColumn("_data", parse(DATA_FIELD))

    def event(text: Column, i: Column) -> Column:
        return event_of(text, F.get("_typed", i), F.get("_data", i)["data"] if keep_data else None)

    state = (
        F.when(_is_blank(payload) | (F.size("_text") == 0), F.lit(EMPTY))
        .when(F.col("_text").isNull() | F.exists("_text", lambda e: e.isNull()), F.lit(SPOILT))
        .otherwise(F.lit(OK))
    )
    failed = (F.col("state") == F.lit(OK)) & F.exists("events", lambda e: e["failed"])
    return (
        parsed.withColumns({"events": F.transform("_text", event), "state": state})
        .withColumn("field_error", F.coalesce(failed, F.lit(False)))
        .drop("_text", "_typed", "_data")
    )


def scan_payloads(batches: DataFrame, keep: list[str] | None = None, keep_data: bool = True) -> DataFrame:
    """One row per array element of each ``(batch_key, payload)`` row.

    Columns: batch_key, application, timestamp, type, data, is_corrupt, then the ``keep``
    columns of the batch.  A spoilt payload gives one row with null fields and is_corrupt
    true; a blank payload or ``[]`` gives none.  Runs inside each partition: no shuffle.
    Without ``keep_data`` the data column is left out and not parsed.
    """
    keep = keep or []
    parsed = parse_payloads(batches.select("batch_key", "payload", *keep), keep_data)
    # A spoilt payload becomes a one-element array holding a null event.
    no_event = F.array(F.lit(None).cast(parsed.schema["events"].dataType.elementType))
    elements = F.when(F.col("state") == F.lit(SPOILT), no_event).otherwise(F.col("events"))
    corrupt = (F.col("state") == F.lit(SPOILT)) | F.col("field_error")
    fields = ["e.application", "e.timestamp", "e.type"] + (["e.data"] if keep_data else [])
    return parsed.select("batch_key", F.explode(elements).alias("e"), corrupt.alias("is_corrupt"), *keep).select(
        "batch_key", *fields, "is_corrupt", *keep
    )


def read_landing_area(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read folders of landing files, one JSON array per file, as scan_payloads does.

    Several folders are read in one scan (a bag union of their rows, duplicates kept).  The
    batch key is the file name.
    """
    return scan_payloads(whole_files(spark.read, path))


_FILE_DDL = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_COMPRESSED = r"\.(gz|bz2|deflate)$"


def _unpacked(name: str, content: bytes | None) -> bytes | None:
    if content is None:
        return None
    return {"gz": gzip.decompress, "bz2": bz2.decompress, "deflate": zlib.decompress}[name.rpartition(".")[2]](content)


def whole_files(reader, path: str | list[str]) -> DataFrame:
    """Each file of a batch or stream reader as one row (batch_key, payload).

    Files are read as bytes, because Spark's text reader takes milliseconds to open each one.
    Those named .gz, .bz2 or .deflate are unpacked.
    """
    files = reader.format("binaryFile").schema(_FILE_DDL).load(path)
    named = files.select(F.col("_metadata.file_name").alias("batch_key"), "content")
    packed = F.col("batch_key").rlike(_COMPRESSED)
    unpacked = F.udf(_unpacked, "binary", useArrow=False)("batch_key", F.when(packed, F.col("content")))
    return named.select("batch_key", F.when(packed, unpacked).otherwise(F.col("content")).cast("string").alias("payload"))


def landing_inventory(batches: DataFrame) -> DataFrame:
    """List every landing object with its UTF-8 byte size and write time: path, length, last_modified."""
    return batches.select(
        F.col("batch_key").alias("path"),
        F.octet_length("payload").cast("bigint").alias("length"),
        "last_modified",
    )


_LISTED_AT_ONCE = 10_000
_LISTED_DDL = "path string, length bigint, modified_ms bigint"


def _objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for root in batch.column("root").to_pylist():
            filesystem, base = open_filesystem(root)
            found = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
            for start in range(0, len(found), _LISTED_AT_ONCE):
                files = [f for f in found[start : start + _LISTED_AT_ONCE] if f.is_file and not f.base_name.startswith(("_", "."))]
                columns = [[f.base_name for f in files], [f.size for f in files], [f.mtime_ns // 1_000_000 for f in files]]
                arrays = [pa.array(column, kind) for column, kind in zip(columns, [pa.string(), pa.int64(), pa.int64()])]
                yield pa.RecordBatch.from_arrays(arrays, ["path", "length", "modified_ms"])


def list_landing_area(spark: SparkSession, path: str) -> DataFrame:
    """List the objects a landing folder holds now with their sizes and times, without reading them.

    Spark's file listings leave out zero-byte files, which are valid (empty) landing objects,
    so a task lists the folder through Arrow.  Names starting with '_' or '.' are skipped.
    """
    workspace(spark)
    folder = spark.createDataFrame([(qualified(spark, path),)], "root string")
    listed = folder.mapInArrow(_objects, _LISTED_DDL).repartition(4 * spark.sparkContext.defaultParallelism)
    return listed.select("path", "length", F.timestamp_millis("modified_ms").alias("last_modified")).checkpoint()
