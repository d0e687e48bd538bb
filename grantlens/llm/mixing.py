"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to a power: 1 keeps the natural
mix, 0 makes all sources equal.  The power is found by bisection, so that the
mix reaches a target entropy or repeats no source more than allowed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.llm.quality import words_of
from grantlens.plans.common import write_table

#: Blocks that a source is dealt into.
BLOCKS = 1024


def weights_at(tokens: dict[str, int], power: float) -> dict[str, float]:
    """Weights of the sources at a power of their token shares; they sum to 1."""
    top = max(tokens.values())
    raw = {s: (n / top) ** power for s, n in tokens.items()}
    return {s: x / sum(raw.values()) for s, x in raw.items()}


def entropy(weights: dict[str, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def repetition(tokens: dict[str, int], weights: dict[str, float]) -> float:
    """How often the most repeated source is read while each is read once at least."""
    rates = [weights[s] / n for s, n in tokens.items()]
    return max(rates) / min(rates)


def find_power(fits: Callable[[float], bool], steps: int = 60) -> float:
    """Smallest power in 0 to 1 that fits, if every power above it fits too."""
    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mix_sources(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", repetition_limit: float | None = 4.0,
                target_entropy: float | None = None, seed: int = 1) -> DataFrame:
    """How often to read each document so that sources reach their target weights.

    The mix is as even as ``repetition_limit`` allows or, if ``target_entropy`` (in
    nats) is given, has that entropy.  The token budget is the smallest that reads
    every document once: sources are repeated, never cut.

    A source's budget is whole passes and a rest.  The source is dealt into blocks
    in a random order fixed by ``seed``; the rest takes blocks, then documents of
    the last block, while they fit.

    Returns one row per document: the id, the source, ``n_tokens`` (words),
    ``weight`` of its source and ``copies`` (1 or more).  A null source is a source of
    its own.  Documents without words are read once.  Repeated rows and null ids
    count like other rows.  Other columns are ignored.
    """
    rows = write_table(spark, docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
        F.size(words_of(F.coalesce(F.col(text_column), F.lit("")))).cast("long").alias("n_tokens"),
        F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(BLOCKS)).cast("int").alias("block")), "tokens_by_source")
    rows = rows.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    blocks = rows.groupBy("name", "block").agg(F.sum("n_tokens").alias("tokens"))
    tokens = {r["name"]: r["tokens"] for r in blocks.groupBy("name").agg(
        F.sum("tokens").alias("tokens")).where("tokens > 0").collect()}
    targets = []
    if tokens:
        if target_entropy is not None:
            power = find_power(lambda p: entropy(weights_at(tokens, p)) <= target_entropy)
        else:
            power = find_power(lambda p: repetition(tokens, weights_at(tokens, p)) <= (repetition_limit or math.inf))
        weights = weights_at(tokens, power)
        budget = max(n / weights[s] for s, n in tokens.items())
        for name, n in tokens.items():
            passes = max(1.0, weights[name] * budget / n)
            targets.append((name, weights[name], int(passes), int((passes - int(passes)) * n)))
    target = spark.createDataFrame(targets, "name string, weight double, passes int, rest long")
    before = blocks.withColumn("before", F.coalesce(F.sum("tokens").over(
        Window.partitionBy("name").orderBy(F.xxhash64(F.lit(seed), "name", "block"), "block")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("name", "block", "before")
    upto = F.sum("n_tokens").over(Window.partitionBy("name", "block").orderBy(
        F.xxhash64(F.lit(seed + 1), "id"), "id").rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("upto", upto).join(before, ["name", "block"]).join(target, "name", "left")
            .select(F.col("id").alias(id_column), F.col("source").alias(source_column), "n_tokens",
                    F.coalesce("weight", F.lit(0.0)).alias("weight"),
                    F.when((F.col("n_tokens") > 0) & F.col("passes").isNotNull(), F.col("passes") + (
                        F.col("before") + F.col("upto") <= F.col("rest")).cast("int"))
                    .otherwise(1).alias("copies")))
