"""Moving consumed landing files to an archive area once their rows are committed."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import path_exists, qualified
from eventlake.sinks.landing import open_filesystem
from eventlake.sources.landing import list_landing_area
from eventlake.streaming.jobs import ingest_landing_stream
from eventlake.streaming.sources import landing_stream

# Ship this module's task functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mover(landing_dir: str, archive_dir: str):
    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, src_base = open_filesystem(landing_dir)
        _, dst_base = open_filesystem(archive_dir)
        filesystem.create_dir(dst_base, recursive=True)
        for pdf in batches:
            for name in pdf["name"]:
                src, dst = f"{src_base}/{name}", f"{dst_base}/{name}"
                # A repeated move after a retry finds the file already archived.
                if filesystem.get_file_info(src).type.name != "NotFound":
                    filesystem.move(src, dst)
            yield pdf

    return move


def archive_files(names: DataFrame, landing_dir: str, archive_dir: str) -> None:
    """Move the named files from the landing folder into the archive folder, keeping their names.

    The moves run in tasks over the list of names; bytes are not read or rewritten.
    """
    folders = [qualified(names.sparkSession, path) for path in (landing_dir, archive_dir)]
    names.select("name").mapInPandas(_mover(*folders), "name string").write.format("noop").mode(
        "overwrite"
    ).save()


def ingest_and_archive(
    spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str, archive_dir: str
) -> DataFrame:
    """Ingest arrived landing files with the restartable stream, then archive what it consumed.

    The files present before the run are listed first; an available-now run consumes all of
    them and commits their rows, and only then are they moved.  A file that arrives during the
    run stays in place until a later run has committed it.
    """
    listed = list_landing_area(spark, landing_dir).select(F.col("path").alias("name"))
    ingest_landing_stream(spark, landing_stream(spark, landing_dir), table_root, checkpoint)
    archive_files(listed, landing_dir, archive_dir)
    return archive_status(spark, landing_dir, archive_dir)


def archive_status(spark: SparkSession, landing_dir: str, archive_dir: str) -> DataFrame:
    """Every landing file name with archived = true when it is in the archive and no longer landing."""

    def names(folder: str) -> DataFrame:
        if not path_exists(spark, folder):
            return spark.createDataFrame([], "name string")
        return list_landing_area(spark, folder).select(F.col("path").alias("name"))

    landing = names(landing_dir).withColumn("in_landing", F.lit(True))
    archived = names(archive_dir).withColumn("in_archive", F.lit(True))
    both = landing.join(archived, "name", "full_outer")
    return both.select(
        F.col("name").alias("batch_key"),
        (F.coalesce("in_archive", F.lit(False)) & ~F.coalesce("in_landing", F.lit(False))).alias("archived"),
    )
