"""Idempotent merges of link-table batches into stored Parquet tables.

A batch is de-duplicated, anti-joined with the keys already stored and only
the new rows are appended, so merging the same batch twice (for instance
after a retry) leaves the stored table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table holds data at ``path``, with or without day folders.

    Data files count, not the success marker: a write may stop between the two.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, files)) for files in ("part-*", "*=*/part-*"))


def merge_into(spark: SparkSession, batch: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the batch rows whose keys are not stored yet; return the stored table."""
    rows = batch.select(*keys).dropDuplicates(keys)
    if table_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(*keys)
        new_rows = rows.join(stored, [rows[k].eqNullSafe(stored[k]) for k in keys], "left_anti")
        new_rows.write.mode("append").parquet(path)
    else:
        rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
