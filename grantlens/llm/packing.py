"""Packing of tokenised documents into sequences of fixed length.

Documents are only cut if they are longer than a sequence.  The choice of which
lengths share a sequence is a configuration linear program over the histogram
of piece lengths: each column is one way to fill a sequence.  It is solved by
multiplicative weights.  Lengths that are still short of cover weigh more, and a
knapsack dynamic program finds the filling of greatest weight.  The fractional
solution is rounded down, and the pieces left over are placed by best fit.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.llm.words import slices
from grantlens.plans.common import write_table

#: Words whose token ids a worker remembers.
REMEMBERED = 400_000
#: Groups of documents in which places are numbered apart; each has a bounded share of any length.
BLOCKS = 256
#: Passes of multiplicative weights, and how strongly cover lowers a weight.
ROUNDS = 400
STEP = 0.7

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_words: dict[str, dict[str, bytes]] = {}


class _Ids(dict):
    """Token ids of a space and a word, as little-endian bytes, made when first asked for."""

    def __init__(self, folder: str, name: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = np.array(self.encode(" " + word), "<u4").tobytes()
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a whole text.

        The tokenizer never merges across the start of a space and a word, so
        texts whose words are single-spaced are put together from their words.
        """
        if "  " in text or "<|" in text or text[:1] == " " or text[-1:] == " ":
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.array(self.encode(first), "<u4").tobytes() + b"".join(map(self.__getitem__, rest))


def _pieces(folder: str, name: str, capacity: int, end_id: int):
    """Tokenise each text, close it with the end id, cut it if it is too long."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _words.setdefault(f"{folder}/{name}", None) or _Ids(folder, name)
        _words[f"{folder}/{name}"] = ids
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text"):
            rows: list[tuple] = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                tokens = ids.of(text) + end
                n, at = len(tokens) // 4, 0
                length = n if n <= capacity else (n - 1) % capacity + 1
                piece = 0
                while at < n:
                    rows.append((doc, piece, at, length, zlib.crc32(tokens[4 * at:4 * (at + length)])))
                    at, length, piece = at + length, capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                names=["id", "piece", "start", "length", "ids_crc32"])
    return cut


def best_filling(weights: np.ndarray, capacity: int) -> Counter:
    """The lengths, with repeats, of greatest total weight that fit into a sequence.

    ``weights[k]`` is the weight of length k; lengths without pieces weigh 0.
    """
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = weights[1:room + 1] + best[room - 1::-1]
        at = int(values.argmax())
        if values[at] > best[room - 1]:
            best[room], choice[room] = values[at], at + 1
        else:
            best[room], choice[room] = best[room - 1], 0
    filling, room = Counter(), capacity
    while room > 0:
        if choice[room] and weights[choice[room]] > 0:
            filling[int(choice[room])] += 1
        room -= max(int(choice[room]), 1)
    return filling


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Ways to fill sequences, as (number of sequences, lengths in order).

    ``histogram`` counts the pieces of each length; every piece gets a place.
    The work depends on the number of lengths, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan: Counter = Counter({(capacity,): int(left[capacity])}) if left[capacity] else Counter()
    left[capacity] = 0
    need = left.copy()
    cover = np.zeros(capacity + 1)
    lengths = np.arange(capacity + 1)
    mass = max(1.0, float((need * lengths).sum()) / capacity)
    fractional: Counter = Counter()
    for _ in range(ROUNDS if need.any() else 0):
        weights = np.where(need > 0, lengths * np.exp(-STEP * cover / np.maximum(need, 1) * ROUNDS ** 0.5), 0.0)
        filling = best_filling(weights, capacity)
        share = min([mass / ROUNDS * 4, *(need[k] / m for k, m in filling.items())])
        fractional[tuple(sorted(filling.elements(), reverse=True))] += share
        for k, m in filling.items():
            cover[k] += share * m
    for lengths_of, share in fractional.most_common():
        used = Counter(lengths_of)
        times = min([int(share), *(int(left[k]) // m for k, m in used.items())])
        if times > 0:
            plan[lengths_of] += times
            for k, m in used.items():
                left[k] -= times * m
    for lengths_of, times in _best_fit(left, capacity):
        plan[lengths_of] += times
    return [(times, lengths_of) for lengths_of, times in plan.items()]


def _best_fit(left: np.ndarray, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Fill sequence after sequence, longest piece first, with the longest that still fit."""
    left = left.copy()
    while left.any():
        room, filling = capacity, Counter()
        while room > 0:
            fits = np.flatnonzero(left[:room + 1])
            if not len(fits):
                break
            length = int(fits[-1])
            many = min(room // length, int(left[length]))
            filling[length] += many
            left[length] -= many
            room -= many * length
        times = 1 + min(int(left[k]) // m for k, m in filling.items())
        for k, m in filling.items():
            left[k] -= (times - 1) * m
        yield tuple(sorted(filling.elements(), reverse=True)), times


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id",
                   text_column: str = "text", tokenizer: str = "byte_bpe_50k", capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``.  Longer ones are cut into full
    pieces; only their first piece may be shorter.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` (its place, without gaps).
    A null or empty text is the end id alone.  Repeated rows and null ids are
    packed like any other row.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    pieces = write_table(spark, texts.mapInArrow(
        _pieces(tokenizer_dir, tokenizer, capacity, end_id),
        "id long, piece long, start long, length long, ids_crc32 long").withColumn(
            "block", F.pmod(F.xxhash64("id", "piece"), F.lit(BLOCKS)).cast("int")), "pieces")
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = counts.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)))

    slots: dict[int, list] = {}
    taken: Counter = Counter()
    sequence = 0
    for times, filling in plan_sequences(histogram, capacity):
        offset = 0
        for length, many in sorted(Counter(filling).items(), reverse=True):
            slots.setdefault(length, []).append((taken[length], many, sequence, offset))
            taken[length] += many * times
            offset += many * length
        sequence += times
    schema = "length long, slots array<struct<first:long,many:long,sequence:long,offset:long>>"
    table = spark.createDataFrame([(k, v) for k, v in slots.items()], schema)

    rank = F.row_number().over(Window.partitionBy("length", "block").orderBy("id", "piece")) - 1
    placed = (pieces.withColumn("rank", rank)
              .join(before.select("length", "block", F.coalesce("before", F.lit(0)).alias("before")),
                    ["length", "block"])
              .withColumn("rank", F.col("rank") + F.col("before")).join(F.broadcast(table), "length")
              .withColumn("slot", F.array_max(F.filter("slots", lambda s: s["first"] <= F.col("rank")))))
    within = F.col("rank") - F.col("slot.first")
    return placed.select(
        F.col("id").alias(id_column), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
        (F.col("slot.sequence") + F.floor(within / F.col("slot.many"))).cast("long").alias("sequence_id"),
        (F.col("slot.offset") + within % F.col("slot.many") * F.col("length")).cast("long").alias("offset"))
