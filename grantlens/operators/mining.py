"""Role mining: group accounts with similar permission sets into candidate roles.

A k-modes style iteration with Jaccard similarity, written as joins and
aggregations:

1. Seeds are the ``k`` most common exact label sets.
2. Assign: each account's labels are joined (by label) to the candidate
   roles' labels, which gives the overlap with every candidate sharing a
   label; similarity is |A & C| / |A | C| and each account takes its most
   similar candidate (ties to the lowest candidate id).
3. Update: a candidate's labels become those held by at least half of its
   members.
4. Stop when no account changes candidate; it is an error if that takes more
   than ``max_iter`` rounds.

An account that shares no label with any candidate keeps a null candidate and
similarity 0.

Candidates are few (``k``) and each has at most one label per catalogue
entry, so Spark broadcasts the candidate side; assignments
are checkpointed each round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_CANDIDATES = 12
DEFAULT_MAX_ITER = 200
MAJORITY = 0.5


def _assign(held: DataFrame, sizes: DataFrame, centroids: DataFrame) -> DataFrame:
    c = centroids.select("candidate", "label")
    csize = centroids.groupBy("candidate").agg(F.count(F.lit(1)).alias("c_n"))
    overlap = (held.join(c, "label").groupBy("user_id", "candidate")
               .agg(F.count(F.lit(1)).alias("inter")))
    scored = (overlap.join(sizes, "user_id").join(F.broadcast(csize), "candidate")
              .withColumn("similarity", F.col("inter") / (F.col("n") + F.col("c_n") - F.col("inter"))))
    best = F.max(F.struct("similarity", (-F.col("candidate")).alias("neg")))
    found = scored.groupBy("user_id").agg(best.alias("b"))
    return (sizes.select("user_id").join(found, "user_id", "left")
            .select("user_id", (-F.col("b.neg")).alias("candidate"),
                    F.coalesce("b.similarity", F.lit(0.0)).alias("similarity")))


def _update(held: DataFrame, assignment: DataFrame) -> DataFrame:
    members = assignment.groupBy("candidate").agg(F.count(F.lit(1)).alias("m"))
    counts = (held.join(assignment.select("user_id", "candidate"), "user_id")
              .groupBy("candidate", "label").agg(F.count(F.lit(1)).alias("h")))
    return (counts.join(members, "candidate")
            .where(F.col("h") >= F.lit(MAJORITY) * F.col("m")).select("candidate", "label"))


def mine_roles(held: DataFrame, k: int = DEFAULT_CANDIDATES,
               max_iter: int = DEFAULT_MAX_ITER) -> DataFrame:
    """Candidate role of each account holding labels.

    ``held`` has distinct (user_id, label).  Output: user_id, candidate,
    similarity, members (accounts in the candidate) and labels (the
    candidate's label set).
    """
    held = held.select("user_id", "label").distinct()
    sizes = held.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    sets = held.groupBy("user_id").agg(F.array_sort(F.collect_list("label")).alias("s"))
    # Top-k by a per-partition partial sort; only the k seeds are numbered.
    top = (sets.groupBy("s").agg(F.count(F.lit(1)).alias("c"))
           .withColumn("key", F.col("s").cast("string"))
           .orderBy(F.desc("c"), F.asc("key")).limit(k))
    seeds = top.withColumn("candidate", F.row_number().over(
        Window.orderBy(F.desc("c"), F.asc("key"))))
    centroids = seeds.select("candidate", F.explode("s").alias("label")).checkpoint()
    assignment = _assign(held, sizes, centroids).checkpoint()
    for _ in range(max_iter):
        centroids = _update(held, assignment).checkpoint()
        new_assignment = _assign(held, sizes, centroids).checkpoint()
        moved = (new_assignment.alias("n").join(assignment.alias("o"), "user_id", "full_outer")
                 .where(~F.col("n.candidate").eqNullSafe(F.col("o.candidate"))).limit(1).count())
        assignment = new_assignment
        if moved == 0:
            break
    else:
        raise RuntimeError(f"groups still change after {max_iter} rounds")
    labels = centroids.groupBy("candidate").agg(F.array_sort(F.collect_list("label")).alias("labels"))
    members = assignment.groupBy("candidate").agg(F.count(F.lit(1)).alias("members"))
    return (assignment.join(members, "candidate", "left").join(labels, "candidate", "left")
            .select("user_id", F.col("candidate").cast("int").alias("candidate"), "similarity",
                    "members", "labels"))
