"""From permission scores to recommendations, rankings and transfer deltas.

Scores are long (key, label, score) tables.  Thresholds are applied to the
raw score before rounding; rounding is to 2 places, halves to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from grantlens.functions.expressions import round_half_even
from grantlens.operators.grants import MAX_CATALOG_ROWS
from grantlens.operators.lookup import bounded_broadcast

RECOMMEND_THRESHOLD = 0.6
PREDICT_THRESHOLD = 0.5
#: Suggested handling of each change of a job transfer.
TRANSFER_STRATEGY = {
    "added": "secondary assignment with expiry",
    "retained": "scoped or read-only",
    "removed": "revoke or downgrade",
}


def predict_labels(scores: DataFrame, score_col: str = "score") -> DataFrame:
    """Hard 0/1 prediction: strictly above 0.5 is 1 (exactly 0.5 gives 0)."""
    return scores.withColumn("predicted", (F.col(score_col) > PREDICT_THRESHOLD).cast("int"))


def recommend(scores: DataFrame, ids: DataFrame, keys: list[str], score_col: str = "score",
              threshold: float = RECOMMEND_THRESHOLD) -> DataFrame:
    """Labels scored at or above the threshold, with rounded confidence and catalogue id.

    ``ids`` maps label to permission_id (see ``permission_id_by_label``).
    Output: keys, permission, permission_id, confidence.
    """
    ids = bounded_broadcast(ids.withColumnRenamed("label", "permission"), MAX_CATALOG_ROWS)
    picked = scores.where(F.col(score_col) >= F.lit(threshold)).select(
        *keys, F.col("label").alias("permission"),
        round_half_even(F.col(score_col)).alias("confidence"))
    return picked.join(ids, "permission", "left").select(*keys, "permission", "permission_id",
                                                        "confidence")


def rank_permissions(recs: DataFrame, keys: list[str]) -> DataFrame:
    """Number each key's rows by confidence descending, then permission ascending.

    A key's rows are bounded by the number of labels, so the per-key sort is small.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc("confidence"), F.asc("permission"))
    return recs.withColumn("rank", F.row_number().over(w).cast("int"))


def permission_delta(old: DataFrame, new: DataFrame, key: str = "request_id") -> DataFrame:
    """Per key and permission: 'added' (new only), 'removed' (old only) or 'retained'.

    Inputs are (key, permission, confidence) rows; removed rows keep the old
    confidence, the others the new one.  One full outer join.
    """
    o = old.select(key, "permission", F.col("confidence").alias("__old"))
    n = new.select(key, "permission", F.col("confidence").alias("__new"))
    j = o.join(n, [key, "permission"], "full_outer")
    change = (F.when(F.col("__old").isNull(), F.lit("added"))
              .when(F.col("__new").isNull(), F.lit("removed")).otherwise(F.lit("retained")))
    strategy = F.create_map(*[F.lit(x) for kv in TRANSFER_STRATEGY.items() for x in kv])
    return (j.withColumn("change", change)
            .withColumn("confidence", F.when(F.col("change") == "removed", F.col("__old"))
                        .otherwise(F.col("__new")))
            .withColumn("strategy", strategy[F.col("change")])
            .drop("__old", "__new"))


def role_transfer_delta(transfers: DataFrame, role_labels: DataFrame) -> DataFrame:
    """Label changes implied by the old and new role of each transfer.

    ``transfers`` has request_id, old_role, new_role; ``role_labels`` has
    (role, label).  Unknown roles give empty sets.
    """
    rl = bounded_broadcast(role_labels.select("role", "label"), MAX_CATALOG_ROWS)
    old = (transfers.select("request_id", F.col("old_role").alias("role"))
           .join(rl, "role").select("request_id", "label", F.lit(1).alias("o"), F.lit(0).alias("n")))
    new = (transfers.select("request_id", F.col("new_role").alias("role"))
           .join(rl, "role").select("request_id", "label", F.lit(0).alias("o"), F.lit(1).alias("n")))
    both = old.unionByName(new).groupBy("request_id", "label").agg(
        F.max("o").alias("o"), F.max("n").alias("n"))
    change = (F.when(F.col("o") == 0, F.lit("added")).when(F.col("n") == 0, F.lit("removed"))
              .otherwise(F.lit("retained")))
    return both.select("request_id", F.col("label").alias("permission"), change.alias("change"))


def grant_drift(scores: DataFrame, threshold: float = RECOMMEND_THRESHOLD) -> DataFrame:
    """Where held labels and recommendations differ: 'surplus' is only held, 'missing' only recommended.

    ``scores`` has (user_id, labels, label, confidence) for every label; ``labels`` are
    those that the account holds (null: none).  Each row is judged by itself, so only
    the differences are shuffled, not a row per account and label.
    """
    holds = F.coalesce(F.array_contains("labels", F.col("label")), F.lit(False))
    return scores.where(holds != (F.col("confidence") >= threshold)).select(
        "user_id", "label", F.when(holds, "surplus").otherwise("missing").alias("change"),
        round_half_even("confidence").alias("confidence")).distinct()
