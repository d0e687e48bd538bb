"""Ranked word search over all documents, by Block-Max MaxScore.

The index holds shards of documents.  Inside a shard, documents are numbered by
length, and the postings of each term are cut into compressed blocks that note
their highest term count and shortest document.  So the highest score that a
block can give is known, and close to the truth, before it is unpacked, whatever
the corpus looks like by then.

A query reads the lists with the highest possible scores in full.  Once the
others together can't lift an unseen document into the results, they only serve
the documents found so far, and only blocks that could still change the outcome
are unpacked.  The best documents of each shard are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from grantlens.llm.words import SLICE_BYTES, slices, split_words
from grantlens.plans.common import write_table

#: Text bytes and documents of a shard, and postings of a block.
SHARD_BYTES, SHARD_DOCUMENTS, BLOCK = 4 * SLICE_BYTES, 50_000, 64
#: Query terms that are sent to every task at once; larger query sets are asked in parts.
QUERY_TERMS = 1 << 19

#: Index rows handed over at once.
ROWS = 1 << 16

INDEX = ("shard long, term long, first int, count int, most long, shortest long, postings binary, "
         "ids array<bigint>, lengths array<bigint>")
_INDEX = pa.schema([
    ("shard", pa.int64()), ("term", pa.int64()), ("first", pa.int32()), ("count", pa.int32()), ("most", pa.int64()),
    ("shortest", pa.int64()), ("postings", pa.binary()), ("ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64()))])

# Letters, digits and everything beyond ASCII make up terms.
_BETWEEN = np.ones(256, bool)
_BETWEEN[128:] = False
for _range in (b"09", b"AZ", b"az"):
    _BETWEEN[_range[0]:_range[1] + 1] = False


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits each, the last one marked; and where each number starts."""
    size = np.ones(len(values), np.int64)
    for bits in range(7, 64, 7):
        size += values >= 1 << bits
    start = np.concatenate(([0], np.cumsum(size)))
    packed = np.zeros(start[-1], np.uint8)
    for k in range(int(size.max(initial=0))):
        long = size > k
        packed[start[:-1][long] + k] = (values[long] >> 7 * k) & 127
    packed[start[1:] - 1] |= 128
    return packed, start


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    """The numbers that :func:`pack_numbers` packed."""
    last = np.flatnonzero(packed >= 128)
    start = np.concatenate(([0], last + 1))[:-1]
    place = np.arange(len(packed)) - np.repeat(start, last - start + 1)
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, start) if len(start) else start


def _shard(number: int, ids: np.ndarray, terms: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index rows of one shard: its documents by length, then the blocks of every term."""
    order = np.argsort(lengths, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    yield pa.RecordBatch.from_arrays(
        [pa.array([v], field.type) for v, field in zip(
            (number, None, None, None, None, None, None, ids[order], lengths[order]), _INDEX, strict=True)],
        schema=_INDEX)

    names, code = np.unique(terms, return_inverse=True)
    key, tf = np.unique(code * len(ids) + np.repeat(place, lengths), return_counts=True)
    code, docs = np.divmod(key, len(ids))
    start = np.searchsorted(code, np.arange(len(names)))
    block = np.flatnonzero((np.arange(len(code)) - start[code]) % BLOCK == 0)
    gap = np.diff(docs, prepend=0)
    gap[block] = 0
    packed, at = pack_numbers(np.column_stack((gap, tf)).ravel())
    bounds = np.append(at[2 * block], len(packed)).astype(np.int32)
    count = np.diff(np.append(block, len(code)))
    most = np.maximum.reduceat(tf, block)
    for a in range(0, len(block), ROWS):
        part = slice(a, a + ROWS)
        first, many = block[part], len(block[part])
        offsets = bounds[a:a + many + 1]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(many, number)), pa.array(names[code[first]].view(np.int64)),
            pa.array(docs[first].astype(np.int32)), pa.array(count[part].astype(np.int32)),
            pa.array(most[part]), pa.array(lengths[order][docs[first]]),
            pa.Array.from_buffers(pa.binary(), many, [None, pa.py_buffer(offsets), pa.py_buffer(packed)]),
            pa.nulls(many, pa.list_(pa.int64())), pa.nulls(many, pa.list_(pa.int64()))], schema=_INDEX)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts (id, text) into shards and index each."""
    number = TaskContext.get().partitionId() << 32
    held: list[tuple[np.ndarray, ...]] = []
    size = documents = 0
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), lower=True, between=_BETWEEN)
        lengths = np.diff(words.first)
        some = lengths > 0
        held.append((batch.column("id").to_numpy()[some], words.hash, lengths[some]))
        size, documents = size + len(words.data), documents + int(some.sum())
        if size >= SHARD_BYTES or documents >= SHARD_DOCUMENTS:
            yield from _shard(number, *map(np.concatenate, zip(*held, strict=True)))
            number, held, size, documents = number + 1, [], 0, 0
    if documents:
        yield from _shard(number, *map(np.concatenate, zip(*held, strict=True)))


def build_index(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The search index of all documents, written to the shared folder.

    Null and empty texts hold no term and are not part of it, nor are rows with a null id.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return write_table(spark, rows.where("id is not null and text is not null").mapInArrow(_indexed, INDEX),
                       "search_index")


class _Postings:
    """The index rows of one shard, ready to be searched."""

    def __init__(self, rows: pa.Table, documents: int, total: int):
        header = pc.is_valid(rows.column("ids"))
        docs = rows.filter(header)
        self.ids = docs.column("ids").combine_chunks().flatten().to_numpy()
        lengths = docs.column("lengths").combine_chunks().flatten().to_numpy()
        self.damping = 12 * self._spread(lengths, documents, total)
        rows = rows.filter(pc.invert(header)).sort_by([("term", "ascending"), ("first", "ascending")]).combine_chunks()
        term, self.first, self.count, most, shortest = (
            rows.column(name).to_numpy() for name in ("term", "first", "count", "most", "shortest"))
        self.packed = rows.column("postings").to_pylist()
        self.bound = self._share(most, 12 * self._spread(shortest, documents, total))
        at = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1]))[:len(term)])
        self.blocks = {name: (a, b) for name, a, b in zip(
            term[at].tolist(), at.tolist(), np.append(at, len(term))[1:].tolist(), strict=True)}
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _spread(lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
        return 75 + 25 * lengths.astype(np.int64) * documents // total

    @staticmethod
    def _share(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + damping)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in the given blocks and how much a weight of one adds to each."""
        gap, tf = unpack_numbers(np.frombuffer(b"".join([self.packed[i] for i in blocks]), np.uint8)).reshape(-1, 2).T
        count = self.count[blocks]
        run = np.cumsum(gap)
        docs = run + np.repeat(self.first[blocks] - run[np.cumsum(count) - count], count)
        return docs, self._share(tf, self.damping[docs])

    def read_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.whole:
            self.whole[term] = self.read(np.arange(*self.blocks[term]))
        return self.whole[term]

    def best(self, weights: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, unordered; those of equal score all stay in the running."""
        lists = sorted(((w * int(self.bound[slice(*self.blocks[t])].max()), t, w)
                        for t, w in weights.items() if t in self.blocks), reverse=True)
        beyond = np.append(np.cumsum([bound for bound, _, _ in lists][::-1], dtype=np.int64)[::-1], 0)
        score = np.zeros(len(self.ids), np.int64)
        least = 1

        def kth() -> int:
            return max(least, int(np.partition(score, -k)[-k])) if len(score) >= k else least

        done = 0
        while done < len(lists) and beyond[done] >= least:
            _, term, weight = lists[done]
            docs, share = self.read_list(term)
            score[docs] += weight * share
            done, least = done + 1, kth()
        running = np.flatnonzero(score + beyond[done] >= least)
        for j in range(done, len(lists)):
            _, term, weight = lists[j]
            a, b = self.blocks[term]
            block = a + np.searchsorted(self.first[a:b], running, side="right") - 1
            most = score[running] + beyond[j + 1] + np.where(block >= a, weight * self.bound[block], 0)
            running, block = running[most >= least], block[most >= least]
            needed = np.unique(block[block >= a])
            if len(needed):
                docs, share = self.read(needed)
                score[docs] += weight * share
                least = kth()
            running = running[score[running] + beyond[j + 1] >= least]
        first = np.lexsort((self.ids[running], -score[running]))[:k]
        return self.ids[running[first]], score[running[first]]


def search(spark: SparkSession, index: DataFrame, items: DataFrame, k: int = 20,
           id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of an index for each item: (item, rank, doc_id, score).

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased.  A term that df of N documents hold weighs w = floor(1000 *
    ln((2N + 2) / (2df + 1))).  It adds w * (10**9 * tf div (1000 * tf + 12 * m)) each
    time the item has it, where tf is its count in the document, m = 75 + 25 * n * N
    div L, n the document's length in terms and L that of all documents.

    Documents of score 0 are left out; equal scores are ranked by ascending
    id.  Rows that repeat an item count once; items with a null id are left out, and those
    without a known term have no rows.  Other columns are ignored.
    """
    item_type = items.schema[id_column].dataType.simpleString()
    kind = to_arrow_type(items.schema[id_column].dataType)
    schema = f"item {item_type}, doc_id long, score long"

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True, between=_BETWEEN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(words.first)))),
                 pa.array(words.hash.view(np.int64))], names=["item", "term"])

    asked = write_table(spark, items.select(F.col(id_column).alias("item"), F.col(text_column).alias("text")).where(
        "item is not null and text is not null").distinct().mapInArrow(listed, f"item {item_type}, term long")
        .groupBy("item", "term").agg(F.count(F.lit(1)).alias("repeats")), "search_terms")
    documents, total = index.where("ids is not null").agg(
        F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    parts = asked.count() // QUERY_TERMS + 1
    found = spark.createDataFrame([], schema)
    for part in range(parts if documents else 0):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part)
        # No part has many more terms than the bound, so it fits every task.
        postings = index.join(F.broadcast(some.select("term").distinct()), "term", "left_semi")
        spread = postings.groupBy("term").agg(F.sum("count").alias("df"))
        queries: dict = {}
        for item, term, repeats, df in some.join(spread, "term").select("item", "term", "repeats", "df").collect():
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
            if weight:
                queries.setdefault(item, {})[term] = weight * repeats
        found = found.union(index.where("term is null").union(postings.select(index.columns))
                            .groupBy("shard").applyInArrow(_searched(queries, kind, documents, total, k), schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(id_column), "rank", "doc_id", "score"))


def _searched(queries: dict, kind: pa.DataType, documents: int, total: int, k: int):
    """Search one shard for all queries."""
    def run(rows: pa.Table) -> pa.Table:
        shard = _Postings(rows, documents, total)
        found = [(item, *shard.best(weights, k)) for item, weights in queries.items()]
        return pa.table({
            "item": pa.array([item for item, ids, _ in found for _ in range(len(ids))], kind),
            "doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(ids for _, ids, _ in found)])),
            "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(scores for *_, scores in found)]))})
    return run
