"""Near-duplicate documents by SuperMinHash signatures.

Each document is the set of its word shingles.  A SuperMinHash signature gives
every shingle a permutation of the signature's places instead of independent
hashes, so shingles spread evenly over the places: estimates vary less, and a
document is finished as soon as no later step can lower any place.

Signatures are cut into bands.  Documents that agree in a band are candidates;
candidates are confirmed on their full shingle sets, and confirmed links are
joined into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.groups import connected_groups
from grantlens.llm.words import mix, shingle_sets, slices, split_words
from grantlens.plans.common import write_table

#: Signature places in a band.  Many places keep documents that merely share a
#: common passage out of each other's buckets.
BAND_ROWS = 8
#: Counters that tell common shingles from rare ones.  Shingles may share one: that
#: changes the order in which shingles are tried, never the links found.
SLOTS = 1 << 18
#: Text bytes sketched at once; short texts need a permutation for each shingle.
SLICE = 1 << 19
#: Highest chance that a pair right at the similarity bound shares no band.
MISS_CHANCE = 1e-6

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LEVEL = np.uint64(48)


def band_count(similarity: float) -> int:
    """Bands needed to keep the chance of missing a pair under ``MISS_CHANCE``."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - min(similarity, 0.999) ** BAND_ROWS))


def super_min_hash(sets: list[np.ndarray], places: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``places`` values for each set.

    A value's top 16 bits are the step at which it was drawn, the rest a random
    fraction, so values of earlier steps are always smaller.
    """
    signature = np.full(len(sets) * places, _EMPTY)
    if not sets:
        return signature.reshape(0, places)
    seed = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None
    for step in range(places):
        draw = mix(seed + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        pick = step + (mix(draw) % np.uint64(places - step)).astype(np.int64)
        value = (np.uint64(step) << _LEVEL) | (draw >> np.uint64(16))
        if order is None:
            place = pick
        else:
            rows = np.arange(len(seed))
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(signature, owner * places + place, value)
        top = signature.reshape(-1, places).max(axis=1)
        keep = (top >= (np.uint64(step + 1) << _LEVEL))[owner]
        if not keep.any():
            break
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint16), (int(keep.sum()), 1))
            rows = np.arange(len(order))
            order[rows, pick[keep]] = 0
        else:
            order = order[keep]
        seed, owner = seed[keep], owner[keep]
    return signature.reshape(-1, places)


def _sketches(shingle: int, bands: int):
    """Per document: size of its set, a 128-bit identity of the set, band keys."""
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])
    salt = np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            sets = shingle_sets(split_words(batch.column("text"), lower=True), shingle)
            sizes = np.array([len(s) for s in sets])
            places = super_min_hash(sets, bands * BAND_ROWS).reshape(-1, bands, BAND_ROWS)
            keys = mix((mix(places + salt) * salt).sum(axis=2, dtype=np.uint64)).view(np.int64)
            identity = [np.array([mix(s ^ k).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                        for k in salt[:2]]
            offsets = np.arange(0, bands * len(sets) + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), *map(pa.array, identity),
                 pa.ListArray.from_arrays(offsets, keys.ravel())], schema=schema)

    return sketch


def _confirmed(shingle: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            left, right = (shingle_sets(split_words(batch.column(c), lower=True), shingle)
                           for c in ("text_a", "text_b"))
            linked = []
            for a, b in zip(left, right, strict=True):
                both = np.sort(np.concatenate((a, b)))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared) and shared > 0)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _slot_counts(shingle: int):
    """Documents that hold a shingle of each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in slices(batches, "text"):
            for found in shingle_sets(split_words(batch.column("text"), lower=True), shingle):
                np.add.at(total, (found % np.uint64(SLOTS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    return count


def _rarest(shingle: int, percent: int, common: np.ndarray):
    """Each document's rarest shingles: so many that the others alone can't make a link.

    A link needs ``percent`` of either set to be shared, so the first shared
    shingle, in an order that holds for all documents, is among these in both.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(split_words(batch.column("text"), lower=True), shingle)
            keys = [found[np.lexsort((found, common[(found % np.uint64(SLOTS)).astype(np.int64)]))]
                    [:len(found) + 1 - -(-percent * len(found) // 100)] for found in sets]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            places = np.concatenate([np.arange(len(k)) for k in keys])
            yield batch.select(["id", "n_shingles", "part"]).take(pa.array(rows)).append_column(
                "place", pa.array(places)).append_column("key", pa.array(np.concatenate(keys).view(np.int64)))

    return pick


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", shingle: int = 5,
                          percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Words are runs without white space, with A-Z lower-cased.  A document's
    set holds its distinct shingles of ``shingle`` words; a shorter document
    is one shingle; without words the set is empty and links with nothing.
    Two documents are linked if 100 * intersection >= percent * union.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (true for
    that smallest id).  Null texts count as empty.  Rows with a null id cannot
    be named in a group and are left out.  Repeated ids count as one document if
    their texts agree.  Other columns are ignored.

    Documents with equal sets are first folded into one.  In each band bucket
    all members are compared with the smallest id only.  Members of buckets that
    this leaves with several groups meet again by their rarest shingles: two sets
    that overlap enough share one of those, while documents that merely hold the
    same common passage don't.  So no candidate link between groups is lost, and
    neither copies nor common passages expand into all their pairs.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("id is not null")
    bands = band_count(percent / 100)
    sketches = write_table(spark, texts.mapInArrow(
        _sketches(shingle, bands),
        "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0")
    copies = (filled.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    copy_links = write_table(spark, filled.join(copies, ["set_a", "set_b"])
                             .where("id <> first").select("id", "first").distinct(), "copies")
    singles = filled.join(copy_links, "id", "left_anti")
    keyed = singles.select("id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    leaders = keyed.groupBy("band", "key").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z")
    members = write_table(spark, keyed.join(leaders.drop("z"), ["band", "key"])
                          .select("band", "key", "a", "id", "n_shingles"), "buckets")

    pairs = members.where("a <> id").select("a", F.col("id").alias("b")).distinct()
    candidates = members.select("id").distinct()
    wanted = write_table(spark, texts.join(candidates, "id", "left_semi"), "candidate_texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        return (pairs.join(wanted.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(wanted.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .mapInArrow(_confirmed(shingle, percent), "a long, b long"))

    links = write_table(spark, confirm(pairs), "confirmed")
    groups = connected_groups(spark, links)
    placed = members.join(groups, members.id == groups.node, "left").select(
        "band", "key", "id", "n_shingles", F.coalesce("component", "id").alias("part"))
    mixed = placed.groupBy("band", "key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    unsettled = write_table(spark, placed.join(mixed, ["band", "key"], "left_semi")
                            .select("id", "n_shingles", "part").distinct(), "unsettled")
    open_texts = wanted.join(unsettled, "id")
    counted = (open_texts.select("text").mapInArrow(_slot_counts(shingle), "slot long, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    common = np.zeros(SLOTS, np.int64)
    common[counted["slot"]] = counted["n"]
    rare = write_table(spark, open_texts.mapInArrow(
        _rarest(shingle, percent, common), "id long, n_shingles long, part long, place long, key long"), "rare_shingles")
    sizes = rare.groupBy("key", "part").count()
    shared = (sizes.groupBy("key").agg(F.max_by("part", F.struct("count", "part")).alias("main"),
                                       F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    meeting = write_table(spark, rare.join(shared, "key"), "meeting")
    outside = meeting.where("part <> main").select("key", F.col("id").alias("x"), F.col("n_shingles").alias("x_size"),
                                                   F.col("part").alias("x_part"), F.col("place").alias("x_place"))
    # Where two sets share their first shingle, only those from there on can be shared.
    left = F.least(F.col("n_shingles") - F.col("place"), F.col("x_size") - F.col("x_place"))
    near = (F.col("part") != F.col("x_part")) & (
        (100 + percent) * left >= percent * (F.col("n_shingles") + F.col("x_size")))
    rest = (outside.join(meeting, "key").where(near)
            .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()
            .join(pairs, ["a", "b"], "left_anti"))
    more = write_table(spark, confirm(rest), "confirmed")
    final = connected_groups(spark, links.union(more).union(copy_links))
    return (sketches.join(final, sketches.id == final.node, "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
