"""The event table in the catalog: published for every session, changed one version at a time.

A version is an external table whose partitions each name their own folder.  Readers use two
views: ``<name>_all`` shows every row of the current version and ``<name>`` the projected
partitions.  A job that changes partitions writes them to new folders, registers a version that
takes all other partitions from where they are, and points ``<name>_all`` at it.  That one
catalog update is the switch: a reader sees the table before the change or after it.  Folders and
registrations of earlier versions stay, so readers that began earlier can finish;
``DROP TABLE`` removes such a registration without touching files.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.enrich import add_date_parts
from eventlake.operators.visibility import DEFAULT_PROJECTION, Projection
from eventlake.functions.partition_paths import folder_of, unescape
from eventlake.schemas import KEYS, OUTPUT_COLUMNS
from eventlake.sinks.event_table import write_event_table
from eventlake.sources.event_table import with_full_names
from eventlake.sources.partition_files import listed_folders, read_folders

FILE_BYTES = 128 << 20
# Names an older writer gave to events without an application.
MISSING_NAMES = ["None", "nan", ""]
VERSION_PROPERTY = "eventlake.version"
FOLDERS_PROPERTY = "eventlake.partition_folders"
_ADDED_AT_ONCE = 1_000
_THREADS = 8
_FOLDERS_DDL = "application STRING, timestamp_year INT, timestamp_month INT, timestamp_day INT, folder STRING"
_DDL = (
    "`timestamp` TIMESTAMP, `type` STRING, application STRING, "
    "timestamp_year INT, timestamp_month INT, timestamp_day INT"
)


def _literal(value: str | int | None) -> str:
    if value is None or isinstance(value, int):
        return "NULL" if value is None else str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _same_partition(left: str, right: str):
    return [F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in KEYS]


def partition_folders(table: DataFrame) -> DataFrame:
    """KEYS, folder, n_files and n_bytes of every partition that holds rows.

    ``table`` is a registered version.  Only partition values and file sizes are read, not the events,
    but every file is opened.
    """
    path = F.col("_metadata.file_path")
    names = ["application_name"] if "application_name" in table.columns else []
    files = with_full_names(table.select(*names, *KEYS, path.alias("path"), F.col("_metadata.file_size").alias("size")))
    return (
        files.groupBy(*KEYS, "path")
        .agg(F.first("size").alias("size"))
        .groupBy(*KEYS, unescape(folder_of(F.col("path"))).alias("folder"))
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes"))
    )


def _register(spark: SparkSession, database: str, name: str, folders: DataFrame) -> str:
    """Create an external table of the given partition ``folders``, under a new name."""
    version = f"`{database}`.`{name}_v{uuid.uuid4().hex[:12]}`"
    partitions = [
        f"PARTITION ({', '.join(f'{key}={_literal(row[key])}' for key in KEYS)}) LOCATION {_literal(row.folder)}"
        for row in folders.select(*KEYS, "folder").collect()
    ]
    # The table's own location holds no files; partitions may lie in any folder.
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {version} ({_DDL}) USING parquet PARTITIONED BY ({', '.join(KEYS)}) LOCATION {_literal(root)}")

    def add(start: int) -> None:
        spark.sql(f"ALTER TABLE {version} ADD {' '.join(partitions[start : start + _ADDED_AT_ONCE])}")

    # Most of the time goes into parsing the statements, which several threads can do at once.
    with ThreadPoolExecutor(_THREADS) as threads:
        list(threads.map(add, range(0, len(partitions), _ADDED_AT_ONCE)))
    return version


def _require_view(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(f"{name} is a table; publishing under its name would hide or delete its data")


def _switch(spark: SparkSession, database: str, name: str, folders: DataFrame) -> None:
    """Show a version made of the partition ``folders`` to all readers, by one update of the catalog.

    The list of folders is stored beside the version, so that later changes need not open its files.
    """
    listed = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{uuid.uuid4().hex}"
    folders.select(*KEYS, "folder").write.parquet(listed)
    version = _register(spark, database, name, spark.read.parquet(listed))
    properties = f"'{VERSION_PROPERTY}' = {_literal(version)}, '{FOLDERS_PROPERTY}' = {_literal(listed)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`{name}_all` TBLPROPERTIES ({properties}) "
        f"AS SELECT {', '.join(OUTPUT_COLUMNS)} FROM {version}"
    )


def publish_event_database(
    spark: SparkSession, root: str, database: str, name: str = "events", p: Projection = DEFAULT_PROJECTION
) -> None:
    """Publish the partitioned event table under ``root`` in a database, for any session.

    Creates the database if it is missing, registers all partitions found and creates the views
    ``<name>_all`` and ``<name>``.  Publishing again finds partitions added since.  A table that
    already has one of the names is an error, and its data stays.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for view in (f"{name}_all", name):
        _require_view(spark, f"`{database}`.`{view}`")
    _switch(spark, database, name, listed_folders(spark, [root]))
    ranges = {"timestamp_year": p.years, "timestamp_month": p.months, "timestamp_day": p.days}
    conditions = [f"application IN ({', '.join(map(_literal, p.applications))})"]
    conditions += [f"{column} BETWEEN {low} AND {high}" for column, (low, high) in ranges.items()]
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT timestamp, type, {', '.join(KEYS)} "
        f"FROM `{database}`.`{name}_all` WHERE {' AND '.join(conditions)}"
    )


def _properties(spark: SparkSession, database: str, name: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}_all`").collect()}


def current_version(spark: SparkSession, database: str, name: str = "events") -> DataFrame:
    """The registered table that readers of ``<name>_all`` see now."""
    return spark.table(_properties(spark, database, name)[VERSION_PROPERTY])


def _known_folders(spark: SparkSession, database: str, name: str) -> DataFrame:
    """KEYS and folder of the partitions that readers of ``<name>_all`` see now."""
    listed = _properties(spark, database, name).get(FOLDERS_PROPERTY)
    if listed:
        return spark.read.schema(_FOLDERS_DDL).parquet(listed)
    return partition_folders(current_version(spark, database, name)).select(*KEYS, "folder")


def current_folders(spark: SparkSession, database: str, name: str = "events") -> DataFrame:
    """KEYS, folder, n_files and n_bytes of the partitions that readers of ``<name>_all`` see now."""
    known = _known_folders(spark, database, name)
    roots = known.select(F.regexp_replace("folder", "(/[^/]*){4}$", "").alias("root")).distinct().collect()
    return known.join(listed_folders(spark, [r.root for r in roots]).drop(*KEYS), "folder")


def current_rows(spark: SparkSession, database: str, name: str = "events") -> DataFrame:
    """All rows that readers of ``<name>_all`` see now, from the files of the current version.

    The result stays the same when the table changes later.  It is made for reading the table whole;
    the views are the better way to a few partitions.
    """
    return read_folders(_known_folders(spark, database, name))


def published_partitions(spark: SparkSession, database: str, name: str = "events") -> DataFrame:
    """KEYS, n_rows in the table and n_visible in the view, for every published partition."""
    counted = [
        spark.table(f"`{database}`.`{view}`").groupBy(*KEYS).agg(F.count(F.lit(1)).alias(column)).alias(column)
        for view, column in ((f"{name}_all", "n_rows"), (name, "n_visible"))
    ]
    joined = counted[0].join(counted[1], _same_partition("n_rows", "n_visible"), "left")
    return joined.select(*[f"n_rows.{key}" for key in KEYS], "n_rows", F.coalesce("n_visible", F.lit(0).cast("long")).alias("n_visible"))


def replace_partitions(
    spark: SparkSession, database: str, name: str, gone: DataFrame, rows: DataFrame, folder: str
) -> None:
    """Replace the partitions in ``gone`` (KEYS) by ``rows``, written to the new ``folder``.

    All other partitions keep their files.  Readers see the change as a whole or not at all; a run
    that fails before the switch changes nothing for them.
    """
    write_event_table(rows, folder)
    before = _known_folders(spark, database, name).alias("before")
    kept = before.join(gone.alias("gone"), _same_partition("before", "gone"), "left_anti")
    _switch(spark, database, name, kept.unionByName(listed_folders(spark, [folder]).select(*KEYS, "folder")))


def compact_partitions(
    spark: SparkSession, database: str, name: str, folder: str, file_bytes: int = FILE_BYTES
) -> None:
    """Rewrite partitions that have more files than their size needs; all others stay as they are."""
    found = current_folders(spark, database, name)
    scattered = found.where(F.col("n_files") > F.ceil(F.col("n_bytes") / file_bytes)).checkpoint()
    if scattered.isEmpty():
        return
    replace_partitions(spark, database, name, scattered.select(*KEYS), read_folders(scattered), folder)


def repaired(rows: DataFrame) -> DataFrame:
    """Rows under the UTC day of their timestamp, with null for the names of missing applications."""
    application = F.when(~F.col("application").isin(MISSING_NAMES), F.col("application"))
    return add_date_parts(rows.withColumn("application", application))


def repair_partitions(spark: SparkSession, database: str, name: str, folder: str) -> None:
    """File every event under its UTC day and turn names written for missing applications into null.

    Only partitions that lose or gain a row are rewritten.
    """
    filed = repaired(current_rows(spark, database, name).select("timestamp", "application", F.struct(*KEYS).alias("stored")))
    moved = filed.select("stored", F.struct(*KEYS).alias("filed")).where("stored <> filed")
    touched = moved.select(F.explode(F.array("stored", "filed")).alias("k")).select("k.*").distinct().checkpoint()
    if touched.isEmpty():
        return
    folders = _known_folders(spark, database, name).alias("all")
    opened = folders.join(touched.alias("touched"), _same_partition("all", "touched"), "left_semi")
    replace_partitions(spark, database, name, touched, repaired(read_folders(opened)), folder)


def rebuild_partitions(spark: SparkSession, database: str, name: str, rows: DataFrame, folder: str) -> None:
    """Replace exactly the partitions that ``rows`` touch; a null and an empty application are one."""
    named = rows.withColumn("application", F.nullif("application", F.lit("")))
    replace_partitions(spark, database, name, named.select(*KEYS).distinct(), named, folder)
