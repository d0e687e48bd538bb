"""Where a job that reads files as they land keeps its progress.

A stream's checkpoint knows files by name only.  If a table is replaced under
the same name, going on from the checkpoint would return the old rows.  So each
job notes the state of the files that it reads, and starts afresh when one of
them has changed or gone.  Files that were added are simply read next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.session import dataset_path
from grantlens.sources.merge import table_exists

_NOTES = "run string, started timestamp, fixed boolean, path string, length long, modified timestamp"


def _files(spark: SparkSession, base: str, tables: tuple[str, ...], fixed: bool) -> DataFrame:
    """The data files of tables, or of several files or folders that begin with a table's name."""
    paths = [f"{base.rstrip('/')}/{name}{'' if fixed else '*'}.parquet" for name in tables]
    if not paths:
        return spark.createDataFrame([], _NOTES).select("fixed", "path", "length", "modified")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
            .select(F.lit(fixed).alias("fixed"), "path", "length", F.col("modificationTime").alias("modified")))


def progress_path(spark: SparkSession, base: str, job: str, growing: tuple[str, ...],
                  fixed: tuple[str, ...] = ()) -> str:
    """The folder for the output and checkpoint of ``job`` over the tables in ``base``.

    It stays the same while files are only added to the ``growing`` tables, so a
    stopped job goes on from there.  It is a new one if a file of theirs that an earlier run may have
    read has changed or gone, or if anything about the ``fixed`` tables differs.
    """
    home = dataset_path(spark, job, base)
    notes = f"{home}/files"
    now = _files(spark, base, growing, False).union(_files(spark, base, fixed, True))
    run = None
    if table_exists(spark, notes):
        noted = spark.read.schema(_NOTES).parquet(notes)
        run = noted.agg(F.max_by("run", "started")).first()[0]
        seen = noted.where(F.col("run") == run).select(now.columns).distinct()
        gone = seen.exceptAll(now)
        other = now.where("fixed").exceptAll(seen)
        if not gone.union(other).isEmpty():
            run = None
    run = run or uuid.uuid4().hex
    (now.select(F.lit(run).alias("run"), F.current_timestamp().alias("started"), "*")
     .write.mode("append").parquet(notes))
    return f"{home}/{run}"
