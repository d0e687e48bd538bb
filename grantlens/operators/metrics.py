"""Multi-label quality metrics over long (user_id, label) tables.

Truth and prediction are given as the sets of positive (user_id, label)
pairs; everything absent is a negative.  Counts come from one full outer
join of the two pair sets, so work grows with the positives, never with
accounts x labels.  Any 0/0 is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _safe_div(F.lit(2.0) * p * r, p + r)


def pair_outcomes(truth: DataFrame, predicted: DataFrame) -> DataFrame:
    """(user_id, label, tp, fp, fn) for every pair positive on either side."""
    t = truth.select("user_id", "label").distinct().withColumn("__t", F.lit(True))
    p = predicted.select("user_id", "label").distinct().withColumn("__p", F.lit(True))
    j = t.join(p, ["user_id", "label"], "full_outer")
    has_t, has_p = F.col("__t").isNotNull(), F.col("__p").isNotNull()
    return j.select("user_id", "label",
                    (has_t & has_p).cast("long").alias("tp"),
                    (~has_t & has_p).cast("long").alias("fp"),
                    (has_t & ~has_p).cast("long").alias("fn"))


def label_counts(outcomes: DataFrame, labels: list[str]) -> DataFrame:
    """tp, fp, fn per vocabulary label (zeros for labels with no positives)."""
    spark = outcomes.sparkSession
    vocab = spark.createDataFrame([(x,) for x in labels], "label string")
    counts = outcomes.groupBy("label").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
                                           F.sum("fn").alias("fn"))
    return (vocab.join(counts, "label", "left")
            .select("label", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("tp", "fp", "fn")]))


def label_report(counts: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support."""
    p = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return (counts.select("label", p.alias("precision"), r.alias("recall"),
                          (F.col("tp") + F.col("fn")).alias("support"))
            .select("label", "precision", "recall", _f1(F.col("precision"), F.col("recall")).alias("f1"),
                    "support"))


def average_metrics(counts: DataFrame, outcomes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Micro, macro, weighted and samples averages of precision, recall and F1.

    ``accounts`` lists every account (user_id) scored; accounts without any
    positive score 0 in the samples average.
    """
    report = label_report(counts)
    micro = counts.agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    mp = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    mr = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    micro = micro.select(F.lit("micro").alias("average"), mp.alias("precision"), mr.alias("recall"),
                         (F.col("tp") + F.col("fn")).alias("support"))
    micro = micro.select("average", "precision", "recall",
                         _f1(F.col("precision"), F.col("recall")).alias("f1"), "support")
    macro = report.agg(F.lit("macro").alias("average"), F.avg("precision").alias("precision"),
                       F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                       F.sum("support").alias("support"))
    w = F.col("support").cast("double")
    weighted = report.agg(
        F.lit("weighted").alias("average"),
        _safe_div(F.sum(F.col("precision") * w), F.sum(w)).alias("precision"),
        _safe_div(F.sum(F.col("recall") * w), F.sum(w)).alias("recall"),
        _safe_div(F.sum(F.col("f1") * w), F.sum(w)).alias("f1"),
        F.sum("support").alias("support"))
    per_user = outcomes.groupBy("user_id").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
                                               F.sum("fn").alias("fn"))
    users = accounts.select("user_id").distinct().join(per_user, "user_id", "left").fillna(
        0, subset=["tp", "fp", "fn"])
    sp = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    sr = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    samples = (users.select(sp.alias("p"), sr.alias("r"), (F.col("tp") + F.col("fn")).alias("s"))
               .select("p", "r", _f1(F.col("p"), F.col("r")).alias("f"), "s")
               .agg(F.lit("samples").alias("average"), F.avg("p").alias("precision"),
                    F.avg("r").alias("recall"), F.avg("f").alias("f1"),
                    F.sum("s").cast("long").alias("support")))
    return micro.unionByName(macro).unionByName(weighted).unionByName(samples)


def subset_accuracy(outcomes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts, accounts whose whole label set is right, and their share."""
    users = accounts.select("user_id").distinct()
    wrong = outcomes.where((F.col("fp") + F.col("fn")) > 0).select("user_id").distinct()
    marked = users.join(wrong.withColumn("__wrong", F.lit(True)), "user_id", "left")
    return (marked.agg(F.count(F.lit(1)).alias("accounts"),
                       F.count_if(F.col("__wrong").isNull()).alias("exact"))
            .withColumn("subset_accuracy", _safe_div(F.col("exact"), F.col("accounts"))))
