"""Listing and reading the files of the partitioned event table in tasks.

Most application-days hold a few rows in one file.  Spark's reader takes milliseconds to open each
file, so a table that is read whole is read by tasks through Arrow, as it is written.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.partition_paths import folder_values
from eventlake.schemas import KEYS, OUTPUT_COLUMNS
from eventlake.session import qualified
from eventlake.sinks.landing import open_filesystem

# Ship this module's task functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEYS_DDL = "application string, timestamp_year int, timestamp_month int, timestamp_day int"
_ROWS_DDL = f"timestamp timestamp, type string, {_KEYS_DDL}"
_KEY_TYPES = [pa.string(), pa.int32(), pa.int32(), pa.int32()]
_STORED = pa.schema([("timestamp", pa.timestamp("us", "UTC")), ("type", pa.string())])
# The folder of an application whose name is stored in its files (see sinks.event_table).
_DIGEST = re.compile("application=~[0-9a-f]{64}")
_ROWS_AT_ONCE = 10_000


def _visible(files: list[pafs.FileInfo]) -> list[pafs.FileInfo]:
    return [file for file in files if file.is_file and not file.base_name.startswith((".", "_"))]


def _applications(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for root in batch.column("root").to_pylist():
            filesystem, base = open_filesystem(root)
            found = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
            names = [folder.base_name for folder in found if folder.base_name.startswith("application=")]
            yield pa.RecordBatch.from_pydict({"root": [root] * len(names), "name": names})


def _full_name(filesystem: pafs.FileSystem, files: list[pafs.FileInfo]) -> str | None:
    for file in files:
        with filesystem.open_input_file(file.path) as source:
            table = pq.ParquetFile(source).read(columns=["application_name"])
        for column in table.columns:
            if column.null_count < len(column):
                return column.drop_null()[0].as_py()
    return None


def _partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for root, name in zip(*(column.to_pylist() for column in batch.columns)):
            filesystem, base = open_filesystem(root)
            files = _visible(filesystem.get_file_info(pafs.FileSelector(f"{base}/{name}", recursive=True)))
            sizes: dict[str, list[int]] = {}
            for file in files:
                sizes.setdefault(root + file.path.rpartition("/")[0].removeprefix(base), []).append(file.size)
            full = _full_name(filesystem, files) if _DIGEST.fullmatch(name) else None
            columns = [list(sizes), map(len, sizes.values()), map(sum, sizes.values()), [full] * len(sizes)]
            types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["folder", "n_files", "n_bytes", "full_name"])


def _tasks(spark: SparkSession) -> int:
    return 4 * spark.sparkContext.defaultParallelism


def listed_folders(spark: SparkSession, roots: list[str]) -> DataFrame:
    """KEYS, folder, n_files and n_bytes of every partition under ``roots``, from a list of their files.

    Only files of applications whose names are too long for a folder are opened, one for each name.
    """
    tables = spark.createDataFrame([(qualified(spark, root).rstrip("/"),) for root in roots], "root string")
    applications = tables.mapInArrow(_applications, "root string, name string").repartition(_tasks(spark))
    found = applications.mapInArrow(_partitions, "folder string, n_files long, n_bytes long, full_name string")
    application, *days = folder_values(F.col("folder"))
    named = F.coalesce("full_name", application).alias("application")
    return found.select(named, *days, "folder", "n_files", "n_bytes")


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    # Only the table's own path may be read as a URI: the names below it hold escapes of their own.
    root, _, names = folder.rpartition("/application=")
    filesystem, base = open_filesystem(root)
    return filesystem, f"{base}/application={names}"


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, names = [], []
        for place, folder in enumerate(batch.column("folder").to_pylist()):
            filesystem, path = _open_folder(folder)
            for file in _visible(filesystem.get_file_info(pafs.FileSelector(path))):
                places.append(place)
                names.append(file.base_name)
        yield batch.take(pa.array(places, pa.int64())).append_column("file", pa.array(names, pa.string()))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for *keys, folder, name in zip(*(column.to_pylist() for column in batch.columns)):
            filesystem, path = _open_folder(folder)
            with filesystem.open_input_file(f"{path}/{name}") as source:
                file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
                for rows in file.iter_batches(columns=_STORED.names, use_threads=False):
                    stored = [rows.column(field.name).cast(field.type) for field in _STORED]
                    parts = [pa.repeat(pa.scalar(key, kind), len(rows)) for key, kind in zip(keys, _KEY_TYPES)]
                    held.append(pa.RecordBatch.from_arrays(stored + parts, [*_STORED.names, *KEYS]))
                    size += len(rows)
                    if size >= _ROWS_AT_ONCE:
                        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                        held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def read_folders(folders: DataFrame) -> DataFrame:
    """The rows of all files in the partition ``folders`` (KEYS, folder), in OUTPUT_COLUMNS.

    Files are dealt to tasks one by one, so a partition of many files is read by several.
    """
    tasks = _tasks(folders.sparkSession)
    listed = folders.select(*KEYS, "folder").repartition(tasks)
    files = listed.mapInArrow(_files, f"{_KEYS_DDL}, folder string, file string").repartition(tasks)
    return files.mapInArrow(_rows, _ROWS_DDL).select(*OUTPUT_COLUMNS)
