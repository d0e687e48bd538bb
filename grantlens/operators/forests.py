"""Random forests over categorical profiles, grown and applied by Spark tasks.

A profile is a row of feature numbers (``CODES``), one for each field: the
number of the yes/no feature that holds for it, or the number of features if
none does.  A forest answers one yes/no question.  Its trees are drawn and split
as usual: each tree sees a bootstrap sample of the accounts, and each node takes
the best of a square root of the features by Gini impurity, without a depth limit.

Trees are independent of each other, so tasks grow them apart and write their nodes to a
table; no tree passes through the driver.  If there are more distinct profiles than
one task should hold, the tops of the trees are split by joins and aggregates until
every branch is small enough for a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.session import new_table_path

#: Columns with a profile's feature numbers, one for each of its eight fields.
CODES = tuple(f"x{i}" for i in range(8))
#: One row per node.  Leaves have feature -1; others send profiles with the feature to ``yes``.
NODE_SCHEMA = ("forest int, part int, tree int, node long, feature int, no long, yes long, "
               "share double, gain double")
#: Trees that one task grows or applies at a time.
TREES_PER_PART = 25
#: Distinct profiles that one task holds at a time.
MAX_PROFILES = 200_000
#: Nodes are numbered within their branch; the branch number stands above these bits.
BRANCH_BITS = 32
#: Branches are numbered like a heap, so this bounds how deep the tops of trees go.
MAX_BRANCH = 2 ** 29
#: Shares are multiples of this, so that their sums are exact in any order.
SHARE_UNIT = 2.0 ** -40

_COUNTS = "held long, others long"
_CODE_COLUMNS = ", ".join(f"{c} int" for c in CODES)


def best_splits(have: np.ndarray, held: np.ndarray, all_have: np.ndarray, all_held: np.ndarray,
                rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Each node's best feature among a random few, and the impurity it removes (0: no split).

    Rows are nodes and columns features: how many accounts have the feature, and how
    many of them hold the label.  ``all_have`` and ``all_held`` count whole nodes.
    """
    nodes, features = have.shape
    few = math.ceil(math.sqrt(features))
    drawn = rng.random((nodes, features), np.float32).argpartition(few - 1, axis=1)[:, :few]
    n, k = np.take_along_axis(have, drawn, 1), np.take_along_axis(held, drawn, 1)
    total, positive = all_have[:, None], all_held[:, None]

    def impurity(k: np.ndarray, n: np.ndarray) -> np.ndarray:
        return 2 * k * (n - k) / np.maximum(n, 1)

    gain = impurity(positive, total) - impurity(k, n) - impurity(positive - k, total - n)
    best = gain.argmax(1)[:, None]
    gain = np.take_along_axis(gain, best, 1)[:, 0]
    return np.take_along_axis(drawn, best, 1)[:, 0], np.where(gain > 1e-9 * all_have, gain, 0)


def grow(codes: np.ndarray, held: np.ndarray, others: np.ndarray, features: int,
         rng: np.random.Generator) -> dict[str, np.ndarray]:
    """The nodes of one tree, level by level, for profiles with so many accounts that hold the label or don't."""
    seen = held + others > 0
    codes, held, size = codes[seen], held[seen].astype(float), (held + others)[seen].astype(float)
    at, nodes, first, levels = np.zeros(len(codes), np.int64), 1, 0, []
    while nodes:
        cells = (at[:, None] * (features + 1) + codes).ravel()

        def count(weights: np.ndarray) -> np.ndarray:
            table = np.bincount(cells, np.repeat(weights, codes.shape[1]), nodes * (features + 1))
            return table.reshape(nodes, features + 1)[:, :features]

        all_have, all_held = np.bincount(at, size, nodes), np.bincount(at, held, nodes)
        feature, gain = best_splits(count(size), count(held), all_have, all_held, rng)
        split = gain > 0
        child = 2 * (np.cumsum(split) - 1)
        no = np.where(split, first + nodes + child, -1)
        levels.append((np.where(split, feature, -1), no, np.where(split, no + 1, -1),
                       all_held / np.maximum(all_have, 1), gain))
        stay = split[at]
        codes, held, size, at = codes[stay], held[stay], size[stay], at[stay]
        at = child[at] + (codes == feature[at][:, None]).any(1)
        first, nodes = first + nodes, 2 * int(split.sum())
    columns = [np.concatenate(c) for c in zip(*levels)]
    return dict(zip(("feature", "no", "yes", "share", "gain"), columns), node=np.arange(first))


def _node_table(forest: int, tree: int, branch: int, nodes: dict[str, np.ndarray]) -> pa.Table:
    n, above = len(nodes["node"]), branch << BRANCH_BITS
    return pa.table({
        "forest": pa.array(np.full(n, forest, np.int32)),
        "part": pa.array(np.full(n, tree // TREES_PER_PART, np.int32)),
        "tree": pa.array(np.full(n, tree, np.int32)),
        "node": nodes["node"] + above, "feature": pa.array(nodes["feature"].astype(np.int32)),
        "no": np.where(nodes["no"] < 0, -1, nodes["no"] + above),
        "yes": np.where(nodes["yes"] < 0, -1, nodes["yes"] + above),
        "share": np.round(nodes["share"] / SHARE_UNIT) * SHARE_UNIT, "gain": nodes["gain"]})


def _columns(table: pa.Table, names: tuple[str, ...]) -> np.ndarray:
    return np.column_stack([table.column(c).to_numpy() for c in names])


def _ordered(table: pa.Table) -> pa.Table:
    """Rows in a fixed order, so that a seed gives the same trees in every run."""
    return table.sort_by([(c, "ascending") for c in CODES])


def _whole_trees(features: int, trees: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        group = _ordered(group)
        forest, part = group.column("forest")[0].as_py(), group.column("part")[0].as_py()
        codes, held, others = _columns(group, CODES), group.column("held").to_numpy(), group.column("others").to_numpy()
        grown = []
        for tree in range(part * TREES_PER_PART, min(trees, (part + 1) * TREES_PER_PART)):
            rng = np.random.default_rng([seed, forest, tree])
            grown.append(_node_table(forest, tree, 1, grow(codes, rng.poisson(held), rng.poisson(others), features, rng)))
        return pa.concat_tables(grown)
    return run


def _branches(features: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        group = _ordered(group)
        forest, tree, branch = (group.column(c)[0].as_py() for c in ("forest", "tree", "branch"))
        rng = np.random.default_rng([seed, forest, tree, branch])
        return _node_table(forest, tree, branch, grow(
            _columns(group, CODES), group.column("held").to_numpy(), group.column("others").to_numpy(), features, rng))
    return run


def _samples(trees: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = [batch.column(c)[0].as_py() for c in ("forest", *CODES)] if batch.num_rows else []
            for tree in range(trees if first else 0):
                rng = np.random.default_rng([seed, tree, *first])
                held, others = (rng.poisson(batch.column(c).to_numpy()) for c in ("held", "others"))
                n = batch.num_rows
                yield pa.RecordBatch.from_pydict({
                    "forest": batch.column("forest"), "tree": pa.array(np.full(n, tree, np.int32)),
                    "branch": np.ones(n, np.int64), **{c: batch.column(c) for c in CODES},
                    "held": held, "others": others}).filter(pa.array(held + others > 0))
    return run


def _top_node(features: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    """Split one large branch by its counts per feature; feature -1 counts the whole branch."""
    def run(group: pa.Table) -> pa.Table:
        forest, tree, branch = (group.column(c)[0].as_py() for c in ("forest", "tree", "branch"))
        have, held = np.zeros((1, features + 2)), np.zeros((1, features + 2))
        at = group.column("feature").to_numpy()
        have[0, at], held[0, at] = group.column("size").to_numpy(), group.column("held").to_numpy()
        rng = np.random.default_rng([seed, forest, tree, branch])
        feature, gain = best_splits(have[:, :features], held[:, :features], have[:, -1], held[:, -1], rng)
        split = gain > 0
        nodes = _node_table(forest, tree, branch, {
            "node": np.zeros(1, np.int64), "feature": np.where(split, feature, -1), "no": np.full(1, -1),
            "yes": np.full(1, -1), "share": held[:, -1] / have[:, -1], "gain": gain})
        if split[0]:
            for name, child in (("no", 2 * branch), ("yes", 2 * branch + 1)):
                nodes = nodes.set_column(nodes.schema.get_field_index(name), name, pa.array([child << BRANCH_BITS]))
        return nodes
    return run


def _grow_large(spark: SparkSession, rows: DataFrame, features: int, trees: int, seed: int,
                max_profiles: int) -> list[str]:
    """Grow one forest whose profiles are too many for a task: split large branches first.

    Returns the paths of the written nodes.
    """
    kept = new_table_path(spark, "forest_samples")
    key = ["forest", "tree", "branch"]
    rows.mapInArrow(_samples(trees, seed), f"forest int, tree int, branch long, {_CODE_COLUMNS}, {_COUNTS}").write.parquet(f"{kept}/0")
    step, paths, samples = 0, [], spark.read.parquet(f"{kept}/0")
    while True:
        large = samples.groupBy(*key).count().where((F.col("count") > max_profiles) & (F.col("branch") < MAX_BRANCH)).drop("count")
        if large.isEmpty():
            break
        counts = (samples.join(large, key).select(
                      *key, F.explode(F.array(F.lit(-1), *CODES)).alias("feature"), "held", (F.col("held") + F.col("others")).alias("size"))
                  .groupBy(*key, "feature").agg(F.sum("held").alias("held"), F.sum("size").alias("size")))
        paths.append(f"{kept}/tops{step}")
        counts.groupBy(*key).applyInArrow(_top_node(features, seed), NODE_SCHEMA).write.parquet(paths[-1])
        split = spark.read.parquet(paths[-1]).select("forest", "tree", F.shiftright("node", BRANCH_BITS).alias("branch"), "feature")
        step += 1
        (samples.join(split, key, "left").where("feature is null or feature >= 0")
         .withColumn("branch", F.when(F.col("feature").isNull(), F.col("branch")).otherwise(
             2 * F.col("branch") + F.array_contains(F.array(*CODES), F.col("feature")).cast("long")))
         .drop("feature").write.parquet(f"{kept}/{step}"))
        samples = spark.read.parquet(f"{kept}/{step}")
    paths.append(f"{kept}/branches")
    samples.groupBy(*key).applyInArrow(_branches(features, seed), NODE_SCHEMA).write.parquet(paths[-1])
    return paths


def _tasks(spark: SparkSession, groups: int) -> int:
    return max(1, min(groups, 8 * spark.sparkContext.defaultParallelism))


def grow_forests(profiles: DataFrame, n_profiles: int, forests: list[int], features: int, trees: int,
                 seed: int, parallelism: int = 4, max_profiles: int = MAX_PROFILES) -> DataFrame:
    """Grow the numbered forests; return their nodes, a written table.

    ``profiles`` has distinct ``CODES``, the accounts ``n`` and ``held``, an array that
    says for each forest how many of them hold its label.
    """
    spark = profiles.sparkSession
    if not forests:
        return spark.createDataFrame([], NODE_SCHEMA)
    rows = profiles.select(*CODES, "n", F.posexplode("held").alias("forest", "held")).select(
        "forest", *CODES, "held", (F.col("n") - F.col("held")).alias("others"))
    if n_profiles > max_profiles:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            paths = sum(pool.map(lambda forest: _grow_large(spark, rows.where(F.col("forest") == forest), features,
                                                            trees, seed, max_profiles), forests), [])
    else:
        parts = math.ceil(trees / TREES_PER_PART)
        dealt = rows.where(F.col("forest").isin(forests)).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        paths = [new_table_path(spark, "forest_nodes")]
        (dealt.repartition(_tasks(spark, parts * len(forests)), "forest", "part").groupBy("forest", "part")
         .applyInArrow(_whole_trees(features, trees, seed), NODE_SCHEMA).write.parquet(paths[0]))
    return spark.read.schema(NODE_SCHEMA).parquet(*paths)


def _votes(profiles: pa.Table, nodes: pa.Table) -> pa.Table:
    """The sum of the trees' shares for each profile."""
    codes = _columns(profiles, CODES)
    total = np.zeros(len(codes))
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    tree, node, feature, no, yes, share = (
        nodes.column(c).to_numpy() for c in ("tree", "node", "feature", "no", "yes", "share"))
    starts = np.flatnonzero(np.diff(tree, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(tree)]):
        ids, asked = node[start:end], feature[start:end]
        left, right = np.searchsorted(ids, no[start:end]), np.searchsorted(ids, yes[start:end])
        at = np.zeros(len(codes), np.int64)
        moving = np.arange(len(codes))
        while len(moving := moving[asked[at[moving]] >= 0]):
            here = at[moving]
            has = (codes[moving] == asked[here][:, None]).any(1)
            at[moving] = np.where(has, right[here], left[here])
        total += share[start:end][at]
    if not len(tree) or not len(codes):
        return pa.table({"forest": pa.array([], pa.int32()), **{c: pa.array([], pa.int32()) for c in CODES},
                         "votes": pa.array([], pa.float64())})
    return profiles.select(["forest", *CODES]).append_column("votes", pa.array(total))


def apply_forests(nodes: DataFrame, profiles: DataFrame, n_profiles: int, forests: list[int], trees: int) -> DataFrame:
    """(forest, CODES..., confidence): the mean share of each forest's trees for distinct ``profiles``."""
    parts, blocks = math.ceil(trees / TREES_PER_PART), n_profiles // MAX_PROFILES + 1
    key = ["forest", "part", "block"]
    numbers = [F.explode(F.array(*map(F.lit, forests)).cast("array<int>")).alias("forest")]
    asked = (profiles.select(*CODES, (F.pmod(F.xxhash64(*CODES), F.lit(blocks))).cast("int").alias("block"))
             .select("*", *numbers).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    known = nodes.drop("gain").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tasks = max(_tasks(nodes.sparkSession, parts * len(forests)), blocks)
    votes = asked.repartition(tasks, *key).groupBy(*key).cogroup(
        known.repartition(tasks, *key).groupBy(*key)).applyInArrow(_votes, f"forest int, {_CODE_COLUMNS}, votes double")
    return votes.groupBy("forest", *CODES).agg((F.sum("votes") / trees).alias("confidence"))


def importances(nodes: DataFrame) -> DataFrame:
    """(forest, feature, importance): each tree's removed impurity, made to sum to 1 for trees and forests."""
    gains = nodes.where("feature >= 0").groupBy("forest", "tree", "feature").agg(F.sum("gain").alias("gain"))
    trees = gains.groupBy("forest", "tree").agg(F.sum("gain").alias("total"))
    by_tree = gains.join(trees, ["forest", "tree"]).groupBy("forest", "feature").agg(
        F.sum(F.col("gain") / F.col("total")).alias("gain"))
    whole = by_tree.groupBy("forest").agg(F.sum("gain").alias("total"))
    return by_tree.join(whole, "forest").select("forest", "feature", (F.col("gain") / F.col("total")).alias("importance"))
