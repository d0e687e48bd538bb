"""A log-bilinear language model, trained by noise-contrastive estimation.

The two words before a token, their vectors added up, predict the class of the
token and then the word inside its class.  Frequent words have vectors of their
own; there are more of them the larger the corpus.  Other words share a vector
with words of the same ending and are told apart by their counts.  So each word,
also an unseen one, has a normalised probability.

Texts are read once.  Each slice of texts becomes a row with its distinct words
and its texts as numbers into them.  Training goes over all slices in parallel
tasks, each from the same vectors, and averages what they learned a few times.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.words import slices, split_words
from grantlens.plans.common import write_table

#: Length of the vectors, and examples in a step.
WIDTH, EXAMPLES = 16, 1024
#: Noise words for each example, and noise classes for all examples of a step.
NOISE, CLASS_NOISE = 3, 32
#: Tokens scored in one matrix product.
CHUNK = 1 << 11
#: How often tasks average their vectors, and the least steps on a slice in between; short slices are repeated.
ROUNDS, LEAST_STEPS = 3, 400
#: Most classes of frequent words, each of as many words: bounds the vectors every task holds.
MOST_CLASSES = 256
#: Slices that one task learns from.
SLICES_A_TASK = 5
#: Text bytes in a slice.
SLICE = 12 << 20
#: Stands for the end of a text among the word hashes.
END = np.uint64(0xE5D)

_SLICE_SCHEMA = "ids array<long>, sizes array<int>, tokens binary, words array<long>, endings array<int>, counts array<int>"
_LEARNED_SCHEMA = "weight binary, change binary"
_SCORE_SCHEMA = ("id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                 "base_score double, score double")


def held_out(doc_id: int) -> bool:
    """Whether a document is kept from training: a fifth of all, by its id."""
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for large in slices(batches, "text", SLICE):
        hashes, endings, sizes = [], [], []
        for batch in slices(iter([large]), "text"):
            words = split_words(batch.column("text"), lower=True)
            data = np.where((words.data > 64) & (words.data < 91), words.data + 32, words.data)
            last = data[words.end - 1].astype(np.int32)
            before = np.where(words.end - words.start > 1, data[words.end - 2], 0)
            at = words.first[1:]
            hashes.append(np.insert(words.hash, at, END))
            endings.append(np.insert(before.astype(np.int32) * 256 + last, at, 0))
            sizes.append(np.diff(words.first) + 1)
        tokens, ending, size = (np.concatenate(x) for x in (hashes, endings, sizes))
        ids = large.column("id").to_pylist()
        words, first, number = np.unique(tokens, return_index=True, return_inverse=True)
        train = np.repeat([not held_out(i) for i in ids], size)
        counts = np.bincount(number[train], minlength=len(words))
        row = {"ids": ([ids], pa.list_(pa.int64())), "sizes": ([size], pa.list_(pa.int32())),
               "tokens": ([pa.compress(number.astype("<u4").tobytes(), "zstd", asbytes=True)], pa.binary()),
               "words": ([words.view(np.int64)], pa.list_(pa.int64())),
               "endings": ([ending[first]], pa.list_(pa.int32())), "counts": ([counts], pa.list_(pa.int32()))}
        yield pa.RecordBatch.from_arrays([pa.array(*x) for x in row.values()], names=list(row))


def _find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value among the sorted known ones, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


@dataclass
class Vocabulary:
    """Units that have vectors: ``side`` classes of ``side`` frequent words each, then ``side`` groups of other words.

    ``counts`` and ``kinds`` hold the training tokens and distinct words of each unit.
    """

    side: int
    words: np.ndarray
    places: np.ndarray
    endings: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray

    @property
    def frequent(self) -> int:
        return self.side ** 2

    def units(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        word, group = _find(self.words, words), _find(self.endings, endings)
        other = self.frequent + np.where(group < 0, self.side - 1, group)
        return np.where(word < 0, other, self.places[word] if len(self.places) else 0)

    def classes(self, units: np.ndarray) -> np.ndarray:
        return np.where(units < self.frequent, units // self.side, units - self.frequent + self.side)

    def class_counts(self) -> np.ndarray:
        """Training tokens of each class; groups of other words have half a token more, for unseen words."""
        return np.concatenate((self.counts[:self.frequent].reshape(self.side, -1).sum(axis=1),
                               self.counts[self.frequent:] + 0.5))


def vocabulary(seen: DataFrame, total: int) -> Vocabulary:
    """Choose the units from the words (word, ending, n) seen in training; their number grows with the tokens."""
    side = min(MOST_CLASSES, max(4, 2 ** round(math.log2(2 * math.sqrt(max(total, 1))) / 2)))
    top = seen.orderBy(F.desc("n"), "word").limit(side ** 2).toPandas()
    last = top.iloc[-1] if len(top) else {"n": 0, "word": 0}
    n, word = int(last["n"]), int(last["word"])
    rest = seen.where((F.col("n") < n) | ((F.col("n") == n) & (F.col("word") > word))).groupBy("ending").agg(
        F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas().sort_values(["n", "ending"], ascending=False)
    named = rest[:side - 1].sort_values("ending")
    others = rest[side - 1:]
    counts, kinds = np.zeros(side ** 2 + side), np.zeros(side ** 2 + side)
    for values, column in ((counts, "n"), (kinds, "kinds")):
        values[side ** 2:side ** 2 + len(named)] = named[column]
        values[-1] = others[column].sum()
    top = top.sort_values(["ending", "word"])
    counts[:len(top)] = top["n"]
    order = np.argsort(top["word"].to_numpy())
    return Vocabulary(side, top["word"].to_numpy()[order], order, named["ending"].to_numpy(), counts, kinds)


class Model:
    """Vectors of the words before (two sets), of the classes and of the frequent words, as rows of one matrix.

    The first entry of a class or word vector is its bias, as that of each context is 1.
    """

    def __init__(self, known: Vocabulary, seed: int = 7):
        self.known = known
        self.start = len(known.counts)
        self.class_row = 2 * (self.start + 1)
        self.word_row = self.class_row + 2 * known.side
        shape = self.word_row + known.frequent, WIDTH
        self.vectors = np.random.default_rng(seed).normal(0, 0.1, shape).astype(np.float32)
        self.vectors[:self.class_row, 0] = 0
        self.class_share = known.class_counts() / known.class_counts().sum()
        inside = known.counts[:known.frequent].reshape(known.side, -1)
        self.word_share = (inside / np.maximum(inside.sum(axis=1, keepdims=True), 1)).ravel()
        with np.errstate(divide="ignore"):
            self.vectors[self.class_row:, 0] = np.maximum(
                np.log(np.concatenate((self.class_share, self.word_share))), -1e4)

    def contexts(self, units: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the vectors of the word before last and the last word, for each token."""
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        one = np.concatenate(([self.start], units[:-1]))
        one[starts] = self.start
        two = np.concatenate(([self.start], one[:-1]))
        two[starts] = self.start
        return two, one + self.start + 1

    def predicted(self, two: np.ndarray, one: np.ndarray) -> np.ndarray:
        found = self.vectors[two] + self.vectors[one]
        found[:, 0] = 1
        return found

    def learn(self, two: np.ndarray, one: np.ndarray, units: np.ndarray, squares: np.ndarray,
              weight: np.ndarray, draw: np.random.Generator, rate: float) -> None:
        """One step: tell the tokens' true classes and words from ones drawn by frequency.

        All examples share the drawn classes; words are drawn for each, from its own class.
        """
        known, context = self.known, self.predicted(two, one)
        own = known.classes(units) + self.class_row
        drawn = np.searchsorted(self.class_total, draw.random(CLASS_NOISE), "right") + self.class_row
        true, false = self.vectors[own], self.vectors[drawn]
        missed = 1 - _chance(np.einsum("nd,nd->n", context, true) - self.expected[own - self.class_row])
        fooled = -_chance(context @ false.T - self.expected[drawn - self.class_row])
        back = missed[:, None] * true + fooled @ false

        frequent = np.flatnonzero(units < known.frequent)
        words, inside = units[frequent], context[frequent]
        first = words // known.side * known.side
        low, high = self.word_total[first], self.word_total[first + known.side]
        noise = np.searchsorted(self.word_total, low + draw.random((NOISE, len(words))) * (high - low), "right") - 1
        rows = np.concatenate((words[None], np.clip(noise, first, first + known.side - 1))) + self.word_row
        chosen = self.vectors[rows]
        error = -_chance(np.einsum("knd,nd->kn", chosen, inside) - self.expected[rows - self.class_row])
        error[0] += 1
        back[frequent] += np.einsum("kn,knd->nd", error, chosen)
        back[:, 0] = 0

        at = np.concatenate((two, one, own, drawn, rows.ravel()))
        steps = np.concatenate((back, back, missed[:, None] * context, fooled.T @ context,
                                (error[:, :, None] * inside).reshape(-1, WIDTH)))
        at, place, met = np.unique(at, return_inverse=True, return_counts=True)
        cells = place[:, None] * WIDTH + np.arange(WIDTH)
        step = np.bincount(cells.ravel(), steps.ravel()).reshape(-1, WIDTH).astype(np.float32)
        seen = squares.take(at, axis=0) + step * step
        squares[at] = seen
        self.vectors[at] += np.float32(rate) * step / np.sqrt(seen)
        weight[at] += met

    def prepare(self) -> None:
        """Tables to draw classes and words from, and how often noise is expected to hit each."""
        self.class_total = np.cumsum(self.class_share)[:-1]
        self.word_total = np.concatenate(([0], np.cumsum(self.known.counts[:self.known.frequent])))
        self.expected = np.log(np.concatenate((CLASS_NOISE * self.class_share, NOISE * self.word_share)) + 1e-30).astype(
            np.float32)

    def log_probabilities(self, two: np.ndarray, one: np.ndarray, units: np.ndarray) -> np.ndarray:
        """log10 P(unit | two words before), by matrix products over whole classes."""
        known, found = self.known, np.zeros(len(units))
        own = known.classes(units)
        order = np.argsort(own, kind="stable")
        bounds = np.searchsorted(own[order], np.arange(2 * known.side + 1))
        classes, words = self.vectors[self.class_row:self.word_row], self.vectors[self.word_row:]
        for kind in range(2 * known.side):
            for a in range(bounds[kind], bounds[kind + 1], CHUNK):
                at = order[a:min(a + CHUNK, bounds[kind + 1])]
                context = self.predicted(two[at], one[at])
                found[at] = _log_share(context @ classes.T, np.full(len(at), kind))
                if kind < known.side:
                    inside = words[kind * known.side:(kind + 1) * known.side]
                    found[at] += _log_share(context @ inside.T, units[at] - kind * known.side)
        return found / math.log(10)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _log_share(logits: np.ndarray, at: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    own = logits[np.arange(len(at)), at]
    return own - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype))


def _values(batch: pa.RecordBatch | pa.Table, column: str, row: int) -> np.ndarray:
    return batch.column(column)[row].values.to_numpy(zero_copy_only=False)


def _tokens(batch: pa.RecordBatch | pa.Table, row: int, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(batch.column("tokens")[row].as_buffer(), 4 * n, "zstd", asbytes=True), "<u4")


def _learned(weight: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weight.astype("<f4").tobytes()], pa.binary()),
                                       pa.array([change.astype("<f2").tobytes()], pa.binary())],
                                      names=["weight", "change"])


def _trained(model: Model, part: int):
    """Learn from one of ``ROUNDS`` parts of the tokens in each slice; gives the change of each vector."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = model.vectors.copy()
        model.prepare()
        squares = np.full(before.shape, 1.0, np.float32)
        weight = np.zeros(len(before))
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes = _values(batch, "ids", row), _values(batch, "sizes", row)
                kinds = model.known.units(_values(batch, "words", row), _values(batch, "endings", row))
                units = kinds[_tokens(batch, row, int(sizes.sum()))]
                two, one = model.contexts(units, sizes)
                draw = np.random.default_rng(int(ids[0]) % (1 << 32))
                mine = draw.permutation(np.flatnonzero(np.repeat([not held_out(i) for i in ids.tolist()], sizes)))[part::ROUNDS]
                steps = -(-len(mine) // EXAMPLES)
                for _ in range(-(-LEAST_STEPS // steps) if steps else 0):
                    for at in np.array_split(mine, steps):
                        model.learn(two[at], one[at], units[at], squares, weight, draw, 0.1 / (part + 1))
        if weight.any():
            yield _learned(weight, model.vectors - before)
    return train


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average changes, each vector's by how often a task met it, with one sum in memory."""
    weight = total = None
    for batch in batches:
        for row in range(batch.num_rows):
            n = np.frombuffer(batch.column("weight")[row].as_buffer(), "<f4").astype(np.float64)
            change = np.frombuffer(batch.column("change")[row].as_buffer(), "<f2").reshape(-1, WIDTH) * n[:, None]
            weight, total = (n, change) if weight is None else (weight + n, total + change)
    if weight is not None:
        yield _learned(weight, total / np.maximum(weight, 1)[:, None])


def train(numbered: DataFrame, known: Vocabulary) -> Model:
    """Fit the model to all training texts; each token is an example at least once."""
    model = Model(known)
    tasks = -(-numbered.count() // SLICES_A_TASK)
    for part in range(ROUNDS if tasks else 0):
        learned = numbered.select("ids", "sizes", "tokens", "words", "endings").coalesce(tasks).mapInArrow(
            _trained(model, part), _LEARNED_SCHEMA)
        halfway = learned.repartition(math.isqrt(tasks)).mapInArrow(_merged, _LEARNED_SCHEMA)
        change = halfway.coalesce(1).mapInArrow(_merged, _LEARNED_SCHEMA).first()
        if change:
            model.vectors += np.frombuffer(change["change"], "<f2").reshape(-1, WIDTH)
    return model


def _scored(model: Model, total: int, kinds: int):
    """Score the texts of a slice once the counts of its words have arrived."""
    known = model.known

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        ids, sizes = _values(texts, "ids", 0), _values(texts, "sizes", 0)
        words = _values(texts, "words", 0)
        count = np.zeros(len(words))
        count[replies.column("at").to_numpy()] = replies.column("n").to_numpy()
        unit = known.units(words, _values(texts, "endings", 0))
        share = np.where(unit < known.frequent, 0.0, np.log10(
            (count + 0.5) / (known.counts[unit] + 0.5 * (known.kinds[unit] + 1))))
        tokens = _tokens(texts, 0, int(sizes.sum()))
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        units = unit[tokens]
        base = np.log10((count + 0.5) / (total + 0.5 * (kinds + 1)))
        sums = [np.add.reduceat(x, starts) for x in (
            (count > 0)[tokens].astype(np.int64), base[tokens],
            model.log_probabilities(*model.contexts(units, sizes), units) + share[tokens])]
        return pa.table({"id": ids, "held_out": [held_out(i) for i in ids.tolist()], "n_tokens": sizes.astype(np.int64),
                         "n_known": sums[0], "train_tokens": np.full(len(ids), total), "base_score": sums[1],
                         "score": sums[2]})
    return score


def score_documents(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Train on four fifths of the documents and score every document.

    Tokens are words without white space, with A-Z lower-cased, then one end.
    Documents whose CRC-32 of the id is 1 modulo 5 are held out from training.

    Returns one row per document: the id, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    from smoothed word counts alone) and ``score`` (from the model).  Null texts
    count as empty: an end alone.  Rows with a null id are left out.  Repeated
    rows are scored each.  If nothing is left to train on, all words count as
    unseen.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("id is not null")
    numbered = write_table(spark, texts.mapInArrow(_numbered, _SLICE_SCHEMA).withColumn(
        "slice", F.monotonically_increasing_id()), "numbered_texts")
    listed = numbered.select("slice", F.posexplode(F.arrays_zip("words", "endings", "counts")).alias("at", "w")).select(
        "slice", "at", F.col("w.words").alias("word"), F.col("w.endings").alias("ending"), F.col("w.counts").alias("n"))
    counts = write_table(spark, listed.groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n")), "word_counts")
    seen = counts.where("n > 0")
    total, kinds = (int(x or 0) for x in seen.agg(F.sum("n"), F.count("*")).first())
    model = train(numbered, vocabulary(seen, total))
    replies = listed.select(F.col("slice").alias("asked"), "at", "word").join(seen.select("word", "n"), "word").drop("word")
    asked = numbered.select("slice", "ids", "sizes", "tokens", "words", "endings")
    return asked.groupBy("slice").cogroup(replies.groupBy("asked")).applyInArrow(
        _scored(model, total, kinds), _SCORE_SCHEMA).withColumnRenamed("id", id_column)
