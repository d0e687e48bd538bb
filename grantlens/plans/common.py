"""Shared settings and helpers of the report jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators.spread import tasks_for
from grantlens.session import new_table_path

#: Review date of the reports: the end of the quarter whose activity is analysed.
REVIEW_AS_OF = datetime(2026, 1, 1)
#: Lookback of the quarterly usage review, in days.
REVIEW_LOOKBACK_DAYS = 30


def write_table(spark: SparkSession, df: DataFrame, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared folder and read it back.

    The returned DataFrame is exactly the rows written, with lineage cut at
    the written table.
    """
    path = new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def ordered_parts(spark: SparkSession, rows: DataFrame, by: list[str], name: str,
                  most_rows: int = 0) -> DataFrame:
    """Write ``rows`` with a column ``part``: in order of ``by``, each part ends before the next begins.

    Work that needs one order over all rows then runs inside the parts, with
    one row for each part to carry results from one to the next.  If ``rows`` can
    be many, ``most_rows`` says how many at most, and the parts stay small.
    """
    parts = tasks_for(most_rows)
    few = parts <= spark.sparkContext.defaultParallelism
    dealt = rows.repartitionByRange(*by) if few else rows.repartitionByRange(parts, *by)
    return write_table(spark, dealt.withColumn("part", F.spark_partition_id()), name)
