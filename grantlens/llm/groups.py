"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.plans.common import write_table


def connected_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id reachable from it.

    ``links`` holds undirected links (a, b); self-links, nulls and repeats are
    harmless.  Returns (node, component), one row per id that has a link.

    This is union-find spread over Spark: each pass points every id at the
    smallest id among its neighbours (large step, then small step) until all
    links point straight at a root.  The number of passes grows with the
    logarithm of the longest chain.  Each pass is written to the shared
    folder, so a lost executor costs one pass at most.
    """
    edges = write_table(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("root").alias("v")).distinct())
        root = large.groupBy("u").agg(F.min("v").alias("root"))
        small = (large.join(root, "u")
                 .select(F.when(F.col("v") == F.col("root"), F.col("u")).otherwise(F.col("v")).alias("u"),
                         F.col("root").alias("v"))
                 .where("u <> v").distinct())
        edges = write_table(spark, small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("v", "v"))
