"""Approximate nearest neighbours on a graph built by NN-descent.

A neighbour of a neighbour is likely to be a neighbour.  The graph starts from
blocks of vectors on the same side of random planes.  Each round then joins
every vector's neighbour list with the vectors, compares the neighbours with
each other, and keeps the nearest.  A query walks the graph greedily from where
it stands: the few nearest vectors found so far are followed, until none in view is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.plans.common import write_table

#: Neighbours in the graph, and vectors that a query keeps in view.
DEGREE, VIEW = 32, 120
#: Random divisions into blocks, vectors in a block, and rounds of descent.
DIVISIONS, BLOCK, ROUNDS = 12, 2048, 3
#: Nodes in view that a query follows in one hop.
EXPANDED = 20


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _closest(ids: np.ndarray, vectors: np.ndarray, degree: int) -> tuple[np.ndarray, ...]:
    """Nearest others of each vector within groups; ids (g, n), vectors (g, n, d), -1 for no vector."""
    square = (vectors ** 2).sum(axis=2)
    far = square[:, :, None] + square[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    far[(ids[:, :, None] == ids[:, None, :]) | (ids[:, :, None] < 0) | (ids[:, None, :] < 0)] = np.inf
    many = min(degree, ids.shape[1] - 1)
    near = np.argpartition(far, many - 1, axis=2)[:, :, :many] if many > 0 else np.zeros((*ids.shape, 0), int)
    distance = np.take_along_axis(far, near, axis=2)
    a = np.broadcast_to(ids[:, :, None], near.shape)
    b = np.take_along_axis(np.broadcast_to(ids[:, None, :], far.shape), near, axis=2)
    real = np.isfinite(distance)
    return a[real], b[real], np.maximum(distance[real], 0)


def _edges(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["a", "b", "far"])


def _divided(planes: np.ndarray):
    """Number the cell between random planes that holds a vector, and its place along a line."""
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = _matrix(batch.column("v")) @ planes.T
                cell = (sides[:, 1:] > 0) @ (1 << np.arange(len(planes) - 1, dtype=np.int64))
                yield batch.append_column("cell", pa.array(cell.astype(np.int64))).append_column(
                    "at", pa.array(sides[:, 0]))
    return divide


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[int, np.ndarray]] = []
    for batch in batches:
        held += zip(batch.column("node").to_pylist(), _matrix(batch.column("v")), strict=True)
        while len(held) >= 2 * BLOCK:
            part, held = held[:BLOCK], held[BLOCK:]
            yield _edges(_closest(np.array([[i for i, _ in part]]), np.array([[v for _, v in part]]), DEGREE))
    if len(held) > 1:
        yield _edges(_closest(np.array([[i for i, _ in held]]), np.array([[v for _, v in held]]), DEGREE))


def _among_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for large in batches:
        for batch in (large.slice(i, 256) for i in range(0, large.num_rows, 256)):
            lists = batch.column("near")
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten()
            vectors = _matrix(flat.field("v"))
            ids = np.full((len(lists), sizes.max()), -1)
            held = np.zeros((*ids.shape, vectors.shape[1]))
            place = np.arange(ids.shape[1]) < sizes[:, None]
            ids[place], held[place] = flat.field("b").to_numpy(), vectors
            yield _edges(_closest(ids, held, 6))


def _nearest_rows(edges: DataFrame, by: str, keep: int) -> DataFrame:
    """The ``keep`` nearest rows of each ``by``; Spark limits groups before it shuffles them."""
    order = Window.partitionBy(by).orderBy("far", "b")
    return edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).drop("rank")


def neighbour_graph(spark: SparkSession, nodes: DataFrame, dimension: int) -> DataFrame:
    """Links (a, b, far) from each node (node, v) to its nearest found; far is the squared distance."""
    draw = np.random.default_rng(5)
    planes = max(0, int(np.log2(max(nodes.count(), 1) / BLOCK)))
    starts = []
    placed_type = f"node long, v {nodes.schema['v'].dataType.simpleString()}, cell long, at double"
    for _ in range(DIVISIONS):
        placed = nodes.mapInArrow(_divided(draw.normal(size=(planes + 1, dimension))), placed_type)
        starts.append(placed.repartitionByRange("cell", "at").sortWithinPartitions("cell", "at")
                      .select("node", "v").mapInArrow(_in_blocks, "a long, b long, far double"))
    found = starts[0]
    for more in starts[1:]:
        found = found.union(more)
    graph = write_table(spark, _nearest_rows(found.dropDuplicates(["a", "b"]), "a", DEGREE), "graph")
    for _ in range(ROUNDS):
        back = _nearest_rows(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "far"), "a", DEGREE)
        lists = (graph.select("a", "b").union(back.select("a", "b")).distinct()
                 .join(nodes.withColumnRenamed("node", "b"), "b")
                 .groupBy("a").agg(F.collect_list(F.struct("b", "v")).alias("near")))
        found = graph.union(lists.select("near").mapInArrow(_among_neighbours, "a long, b long, far double"))
        graph = write_table(spark, _nearest_rows(
            found.groupBy("a", "b").agg(F.min("far").alias("far")), "a", DEGREE), "graph")
    return graph


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            far = ((_matrix(batch.column("q")) - _matrix(batch.column("v"))) ** 2).sum(axis=1)
            yield batch.drop_columns(["q", "v"]).append_column("far", pa.array(far))


def walk(spark: SparkSession, starts: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Greedy search from each start (node, v): the nodes (a, b, far) that it ends with in view.

    Each hop follows the links of the few nearest nodes that are still open, and
    measures the nodes found there that the search has not met before.  It ends
    when no node in view is open.  What a search has met and has in view is one
    row, bounded by its own path.
    """
    state = write_table(spark, starts.select(
        F.col("node").alias("a"), F.col("v").alias("q"), F.array("node").alias("met"),
        F.array(F.struct(F.lit(0.0).alias("far"), F.col("node").alias("b"), F.lit(False).alias("done"))).alias("view")), "walk")
    still_open = F.exists("view", lambda n: ~n["done"])
    while not state.where(still_open).isEmpty():
        nearest = F.slice(F.transform(F.filter("view", lambda n: ~n["done"]), lambda n: n["b"]), 1, EXPANDED)
        moving = state.withColumn("followed", nearest)
        around = (moving.select("a", F.explode("followed").alias("node")).join(links, "node")
                  .groupBy("a").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("around")))
        moving = write_table(spark, moving.join(around, "a", "left").withColumn(
            "fresh", F.array_except(F.coalesce("around", F.array().cast("array<bigint>")), "met")).drop("around"), "walk")
        measured = (moving.select("a", "q", F.explode("fresh").alias("node")).join(nodes, "node")
                    .select("a", F.col("node").alias("b"), "q", "v").mapInArrow(_measured, "a long, b long, far double")
                    .groupBy("a").agg(F.collect_list(F.struct("far", "b", F.lit(False).alias("done"))).alias("new")))
        kept = F.transform("view", lambda n: n.withField("done", n["done"] | F.array_contains("followed", n["b"])))
        both = F.array_sort(F.concat(kept, F.coalesce("new", F.slice("view", 1, 0))))
        state = write_table(spark, moving.join(measured, "a", "left").select(
            "a", "q", F.concat("met", "fresh").alias("met"), F.slice(both, 1, VIEW).alias("view")), "walk")
    return state.select("a", F.inline("view")).select("a", "b", "far")


def nearest_vectors(spark: SparkSession, vectors: DataFrame, every: int = 100, k: int = 10,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each vector whose id is divisible by ``every``.

    Returns query_id, rank (from 1), the id and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id, and a query is not its own result.
    Vectors that are null, zero, of another length than most, or hold null or
    non-finite numbers take no part, nor do null ids.  Equal vectors are one node of
    the graph, so a large group of copies can't crowd out others.  An empty table
    gives no rows.  Other columns are ignored.
    """
    stored = vectors.schema[vector_column].dataType.simpleString()
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast(stored if stored == "array<float>" else "array<double>").alias("v")).where(
        F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    dimension = rows.agg(F.mode(F.size("v"))).first()[0] or 1
    rows = rows.where(F.size("v") == dimension)
    nodes = write_table(spark, rows.groupBy("v").agg(F.min("id").alias("node")).select("node", "v"), "nodes")
    members = write_table(spark, rows.join(nodes, "v").select("id", "node"), "members")
    graph = neighbour_graph(spark, nodes, dimension)
    links = write_table(spark, graph.select("a", "b").union(_nearest_rows(
        graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "far"), "a", 2 * DEGREE).select("a", "b"))
        .groupBy(F.col("a").alias("node")).agg(F.collect_set("b").alias("near")), "links")

    asked = members.where(F.col("id") % every == 0)
    view = walk(spark, nodes.join(asked.select("node").distinct(), "node"), nodes, links)
    first = members.withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(
        F.col("n") <= k + 1).drop("n")
    found = (asked.select(F.col("id").alias("query_id"), F.col("node").alias("a")).join(view, "a")
             .join(first.withColumnRenamed("node", "b"), "b").where("id <> query_id"))
    order = Window.partitionBy("query_id").orderBy("far", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), F.sqrt("far").alias("score"))
