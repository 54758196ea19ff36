"""Writing and registering the partitioned Parquet event table.

Layout: ``<root>/application=A/timestamp_year=Y/timestamp_month=M/timestamp_day=D/*.parquet``.
Files hold timestamp and type (plus application_name, null except for application names too
long to be a directory name); the four partition values live in directory names.
Spark escapes special characters in names and files null or empty values under
``__HIVE_DEFAULT_PARTITION__`` (read back as null).
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.partition_paths import escape_partition_value, partition_dir
from eventlake.session import WRITE_TASKS_CONF, filesystem_of, qualified, run_dir, session_conf
from eventlake.schemas import KEYS, STORED_COLUMNS
from eventlake.sinks.landing import open_filesystem

# Ship this module's task functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_DDL = (
    "`timestamp` TIMESTAMP, `type` STRING, application_name STRING, application STRING, "
    "timestamp_year INT, timestamp_month INT, timestamp_day INT"
)


# Longest escaped application value that fits a directory name ("application=" + value)
# within the 255-byte name limit of local filesystems and HDFS.
MAX_DIR_VALUE_BYTES = 255 - len("application=")


def _directory_application(app):
    """The application value used in the directory name.

    A value whose escaped form is too long for a directory name is replaced by '~' and its
    SHA-256 digest; the full text is then stored in the files as ``application_name``.
    """
    escaped_len = F.octet_length(escape_partition_value(app))
    # Escaping at most triples the byte length, so short values skip the per-character check.
    too_long = F.when(F.octet_length(app) * 3 <= F.lit(MAX_DIR_VALUE_BYTES), F.lit(False)).otherwise(
        escaped_len > F.lit(MAX_DIR_VALUE_BYTES)
    )
    return F.when(too_long, F.concat(F.lit("~"), F.sha2(app, 256))).otherwise(app), too_long



# Rows a file holds at most, about: 128 MB at up to 16 bytes a stored row.
ROWS_PER_FILE = 8_000_000
BROADCAST_PARTITIONS = 100_000
# A task holds at most about this much of a file before it writes it.
ROW_GROUP_BYTES = 32 << 20


def write_event_table(
    rows: DataFrame,
    root: str,
    mode: str = "append",
    extra: tuple[str, ...] = (),
    rows_per_file: int = ROWS_PER_FILE,
    load: str | None = None,
) -> None:
    """Write event-table rows partitioned by application and UTC day.

    Each run adds one file to a partition of up to ``rows_per_file`` rows and splits a larger one
    (one busy application-day) over several tasks and files.  Files get their names once all are
    written, so a retried task adds no rows twice and a run that fails before adds none.  ``load``
    names the run: when the same rows are written again under it, the files present stay and
    only missing ones are added.  With ``mode="overwrite"`` only the partitions present in ``rows``
    are replaced (dynamic partition overwrite, set by ``eventlake.session.configure``).  ``extra``
    columns are stored in the files beside timestamp and type.
    """
    with session_conf(rows.sparkSession, WRITE_TASKS_CONF):
        dealt = _gather_files(_computed_once(storage_shape(rows, extra)), rows_per_file)
        if mode == "append":
            write_partition_files(dealt, root, load or uuid.uuid4().hex)
        else:
            dealt = dealt.drop("_slice")
            dealt.write.mode(mode).option("maxRecordsPerFile", rows_per_file).partitionBy(*KEYS).parquet(root)


def _computed_once(shaped: DataFrame) -> DataFrame:
    """The rows from files in the shared work area: they are read twice, and parsing them costs more."""
    path = f"{run_dir(shaped.sparkSession, 'new-rows')}/rows"
    shaped.write.parquet(path)
    return shaped.sparkSession.read.schema(shaped.schema).parquet(path)


def _write_runs(target: str, load: str):
    """Writes each run of rows with the same folder and slice to a hidden file of its own."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(target)
        current, writer, held, size = None, None, [], 0

        def flush() -> None:
            nonlocal held, size
            if held:
                writer.write_table(pa.Table.from_batches(held).combine_chunks())
            held, size = [], 0

        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch.column("_file"))
            rows = batch.drop_columns(["_file"])
            start, written = 0, []
            for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if file != current:
                    if writer:
                        flush()
                        writer.close()
                    folder, _, number = file.rpartition("/")
                    hidden = f"{folder}/.{uuid.uuid4().hex}"
                    filesystem.create_dir(f"{base}/{folder}", recursive=True)
                    writer, current = pq.ParquetWriter(f"{base}/{hidden}", rows.schema, filesystem=filesystem), file
                    written.append((hidden, f"{folder}/part-{load}-{number}.parquet"))
                held.append(rows.slice(start, end - start))
                # The slice keeps its part of the whole batch in memory, the long file names included.
                size += batch.slice(start, end - start).nbytes
                if size > ROW_GROUP_BYTES:
                    flush()
                start = end
            if written:
                yield pa.RecordBatch.from_arrays([pa.array(names) for names in zip(*written)], ["hidden", "name"])
        if writer:
            flush()
            writer.close()

    return write


def _show(target: str):
    """Gives hidden files their names; files that have theirs from an earlier try stay."""

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(target)
        for batch in batches:
            for hidden, name in zip(*(column.to_pylist() for column in batch.columns)):
                if filesystem.get_file_info(f"{base}/{name}").type.name == "NotFound":
                    filesystem.move(f"{base}/{hidden}", f"{base}/{name}")
            yield batch

    return show


def write_partition_files(shaped: DataFrame, root: str, load: str) -> None:
    """Add one file for each partition and ``_slice`` of rows in their stored shape.

    The rows of a file must lie in one task.  Tasks write through Arrow, with one file open at a
    time: most application-days are tiny, and Spark's own writer takes many times longer for each
    file where Hadoop sets permissions by a process of its own.
    """
    filesystem, path = filesystem_of(shaped.sparkSession, root)
    filesystem.mkdirs(path)
    target = qualified(shaped.sparkSession, root)
    file = F.concat(partition_dir(*[F.col(key) for key in KEYS]), F.lit("/"), F.col("_slice"))
    rows = shaped.sortWithinPartitions(*KEYS, "_slice").withColumn("_file", file).drop(*KEYS, "_slice")
    written = rows.mapInArrow(_write_runs(target, load), "hidden string, name string").checkpoint()
    written.mapInArrow(_show(target), written.schema).write.format("noop").mode("overwrite").save()


def _gather_files(shaped: DataFrame, rows_per_file: int) -> DataFrame:
    """The rows with the number of their ``_slice``, dealt to tasks so that each task holds whole files.

    A first pass counts the rows of every partition.  Only partitions above ``rows_per_file`` get
    a slice number, from a hash of the row, so a task that runs again deals its rows alike; slices
    differ in size, so they are a fifth smaller than a file on average.
    """
    sizes = shaped.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total, largest = sizes.agg(F.sum("n"), F.max("n")).first()
    files = [F.col(key) for key in KEYS]
    if (largest or 0) > rows_per_file:
        busy = sizes.where(F.col("n") > rows_per_file).select(
            F.ceil(F.col("n") * 1.25 / rows_per_file).alias("_slices"), *[F.col(key).alias(f"_{key}") for key in KEYS]
        )
        if total // rows_per_file <= BROADCAST_PARTITIONS:  # so the busiest rows need not be shuffled to be marked
            busy = F.broadcast(busy)
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in KEYS]
        values = [F.col(name) for name in shaped.columns if name not in KEYS]
        slice_of = F.pmod(F.xxhash64(*values), F.coalesce("_slices", F.lit(1)))
        shaped = shaped.join(busy, same, "left").select(*shaped.columns, slice_of.alias("_slice"))
        files.append(F.col("_slice"))
    else:
        shaped = shaped.withColumn("_slice", F.lit(0))
    tasks = (total or 0) // ROWS_PER_FILE
    default_tasks = int(shaped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shaped.repartition(tasks, *files) if tasks > default_tasks else shaped.repartition(*files)


def storage_shape(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows as stored: timestamp, type, application_name, extra columns, then the partition columns."""
    app_dir, too_long = _directory_application(F.col("application"))
    shaped = rows.withColumns({"application_name": F.when(too_long, F.col("application")), "application": F.nullif(app_dir, F.lit(""))})
    return shaped.select(*STORED_COLUMNS, "application_name", *extra, *KEYS)


def register_event_table(spark: SparkSession, name: str, root: str) -> str:
    """Register ``root`` as the external table ``name`` and discover all its partitions.

    Run it again after new partitions are added to make them visible.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; registering would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({TABLE_DDL}) USING parquet "
        f"PARTITIONED BY (application, timestamp_year, timestamp_month, timestamp_day) LOCATION '{root}'"
    )
    spark.catalog.recoverPartitions(name)
    return name


def partition_manifest(table: DataFrame) -> DataFrame:
    """Rows per stored partition, as a manifest of what a load wrote."""
    return table.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows"))
