"""Removal of passages that also occur in an earlier document.

Every window of consecutive words is hashed (Rabin-Karp).  Equal windows of all
documents meet in one shard, where all but those of the smallest document id
are marked; marked neighbours merge into removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.words import mix, slices, split_words, window_hashes, window_starts

#: Text bytes hashed at once.  Windows that repeat inside such a slice are
#: settled there, so a passage in a third of all documents is sent once a slice.
SLICE = 4 << 20
#: Shards for each shuffle partition; a task holds one shard at a time.
SHARDS_PER_PARTITION = 8
#: Words of the run whose smallest hash chooses a window's shard.
ANCHOR_WORDS = 5


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the smallest owner of its hash, and whether it is smaller."""
    if not len(hashes):
        return owner, np.zeros(0, bool)
    order = np.argsort(hashes)
    found = hashes[order]
    new = np.concatenate(([True], found[1:] != found[:-1]))
    least = np.minimum.reduceat(owner[order], np.flatnonzero(new))
    smallest = np.empty_like(owner)
    smallest[order] = least[np.cumsum(new) - 1]
    return smallest, owner > smallest


def _intervals(doc: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge marked windows, in order of document and position, into intervals."""
    if not len(doc):
        return doc, at, at
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (at[1:] - at[:-1] > size) | (at[1:] < at[:-1])))
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(doc)])) - 1
    return doc[first], at[first], at[last] + size


def _anchors(words: np.ndarray, size: int) -> np.ndarray:
    """Smallest hash of the short runs inside each window; neighbours mostly share it."""
    run = min(ANCHOR_WORDS, size)
    least = window_hashes(words, run)
    reach, need = 1, size - run + 1
    while reach < need:
        step = min(reach, need - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _sent(size: int, shards: int):
    """Hash all windows of a slice; send each shard its windows as packed columns."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            batch = batch.take(pc.sort_indices(batch.column("id")))
            words = split_words(batch.column("text"))
            if len(words.hash) < size:
                continue
            ids = batch.column("id").to_numpy()
            owner = np.repeat(np.arange(len(ids)), np.diff(words.first))
            place = np.flatnonzero(window_starts(words.first, size))
            hashes = window_hashes(words.hash, size)[place]
            shard = (mix(_anchors(words.hash, size)[place]) % np.uint64(shards)).astype(np.int32)
            doc = ids[owner[place]]
            at = place - words.first[owner[place]]
            _, settled = _repeats(hashes, doc)
            rows = [_intervals(doc[settled], at[settled], size)]
            keys = [int(ids[0]) % shards]
            open_ = np.flatnonzero(~settled)
            open_ = open_[np.argsort(shard[open_], kind="stable")]
            cuts = np.flatnonzero(np.diff(shard[open_])) + 1
            for part in np.split(open_, cuts):
                if len(part):
                    keys.append(int(shard[part[0]]))
                    rows.append((hashes[part].view(np.int64), doc[part], at[part]))
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int32()), pa.array([i > 0 for i in range(len(rows))]),
                pa.array([len(r[0]) for r in rows], pa.int32()),
                pa.array([r[0].tobytes() for r in rows], pa.binary()),
                *(pa.array([_pack(r[c]) for r in rows], pa.binary()) for c in (1, 2))],
                names=["shard", "open", "n", "a", "b", "c"])
    return send


def _pack(values: np.ndarray) -> bytes:
    """Differences of neighbours, compressed: runs of one document take few bytes."""
    return pa.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.int64))


def _settled(size: int):
    """Mark a shard's windows that a smaller document holds too."""
    def settle(table: pa.Table) -> pa.Table:
        parts: dict[bool, list] = {True: [], False: []}
        for row in table.to_pylist():
            n = row["n"]
            parts[row["open"]].append((np.frombuffer(row["a"], np.int64), _unpack(row["b"], n),
                                       _unpack(row["c"], n)))
        none = (np.zeros(0, np.int64),) * 3
        hashes, doc, at = (np.concatenate(x) for x in zip(none, *parts[True], strict=True))
        _, marked = _repeats(hashes, doc)
        found = [none, *parts[False], _intervals(doc[marked], at[marked], size)]
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["id", "start", "stop"])
    return settle


def _trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the intervals out of each text; kept words are joined by one space."""
    for batch in slices(batches, "text"):
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.large_binary()).to_pylist(),
                               batch.column("spans").to_pylist(), strict=True):
            words = text.split()
            total.append(len(words))
            if spans:
                rest, at = [], 0
                for span in sorted((s["start"], s["stop"]) for s in spans):
                    rest += words[at:span[0]]
                    at = max(at, span[1])
                words = rest + words[at:]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string())],
            names=["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", window: int = 13) -> DataFrame:
    """Remove every word covered by a window that an earlier document also holds.

    A window is ``window`` consecutive words of one document; it is removed if
    the same word sequence starts in a document with a smaller id.  All windows
    are judged on the texts as given.  Words are runs without white space and
    are compared unchanged.

    Returns one row per document: the id, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by one space.  Null texts count
    as empty; shorter texts than a window stay whole.  Rows with a null id are left
    out; repeated rows count as one document and both return the same result.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("id is not null")
    shards = SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = texts.mapInArrow(_sent(window, shards),
                            "shard int, open boolean, n int, a binary, b binary, c binary")
    found = sent.groupBy("shard").applyInArrow(_settled(window), "id long, start long, stop long")
    spans = found.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return (texts.join(spans, "id", "left").select("id", "text", "spans")
            .mapInArrow(_trimmed, "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_column))
