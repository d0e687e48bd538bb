"""Personal data, and the terms that would give it away.

Addresses and numbers are found by pattern.  Hiding them is not enough if a
term that stays behind, such as a name, leads back to one of them.  So the words
that stand beside a value are followed through the whole corpus: a term
discloses a value by the share of the term's documents in which it stands
beside that value.  Above one threshold the term is generalised wherever it
occurs, above a higher one it is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.words import Words, slices, split_words
from grantlens.plans.common import write_table

KINDS = ("email", "ip", "card", "phone")
#: Words on each side of a value that count as standing next to it.
NEIGHBOURS = 4
#: Disclosure above which a term is generalised, and from which it is removed.  One
#: document without the value is added to each term's own, so a single meeting is
#: no evidence; two documents can generalise a term, and four can remove it.
GENERALISE, REMOVE = 0.5, 0.8
#: Bits of the filter that holds back words which can't be terms; 8 MB at any size of the corpus.
FILTER_BITS = 1 << 26

_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in value.split("."))
    digits = re.sub("[^0-9]", "", value)
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def find_values(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, stop) of personal values, by kind and then by start."""
    kinds = ("email",) * ("@" in text) + KINDS[1:] * bool(_DIGIT.search(text))
    return [(kind, m.start(), m.end()) for kind in kinds for m in _PATTERNS[kind].finditer(text)
            if _valid(kind, m[0])]


def _beside(text: str, start: int, stop: int) -> list[tuple[int, int]]:
    """The nearest whole words on each side of a value."""
    reach = 64
    while True:
        at = max(0, start - reach)
        left = [m.span() for m in _WORD.finditer(text, at, start)]
        if len(left) > NEIGHBOURS + 1 or not at:
            break
        reach *= 4
    if left and left[-1][1] == start:
        left.pop()
    right = []
    for m in _WORD.finditer(text, stop):
        if m.start() > stop:
            right.append(m.span())
        if len(right) == NEIGHBOURS:
            break
    return left[-NEIGHBOURS:] + right


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values of each text, and the distinct pairs of a value and a term beside it."""
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
    near_type = pa.list_(pa.struct([("value", pa.int64()), ("term", pa.int64())]))
    for batch in slices(batches, "text"):
        spans, pairs, strings = [], [], []
        for text in batch.column("text").to_pylist():
            found = find_values(text)
            spans.append([{"kind": k, "start": a, "stop": b} for k, a, b in found])
            inside = {i for _, a, b in found for i in range(a, b)}
            near = sorted({(text[a:b].replace(" ", "_"), text[x:y]) for _, a, b in found
                           for x, y in _beside(text, a, b) if inside.isdisjoint(range(x, y))})
            pairs.append(len(near))
            strings += [s for pair in near for s in pair]
        code = split_words(pa.array(strings, pa.string()), lower=True).hash.view("int64").reshape(-1, 2).tolist()
        rest = iter(code)
        near = [sorted({tuple(next(rest)) for _ in range(n)}) for n in pairs]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("key"), pa.array(spans, span_type),
             pa.array([[{"value": v, "term": t} for v, t in rows] for rows in near], near_type)],
            names=["id", "key", "spans", "near"])


def term_filter(terms: DataFrame) -> np.ndarray:
    """A bit for each possible remainder of a term's hash.

    Words whose bit is not set are no terms.  The others are compared exactly
    afterwards, so a full filter costs time but changes nothing.
    """
    bit = F.pmod(F.col("term"), F.lit(FILTER_BITS)) + 1
    parts = terms.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        at = (row["part"] - 1) * len(bits)
        found[at:at + len(bits)] = bits
    return found


def _candidates(words: Words, bits: np.ndarray) -> np.ndarray:
    place = words.hash.view(np.int64) % FILTER_BITS
    return np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)


def _text_counts(bits: np.ndarray):
    """Count the texts of a slice that hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            at = _candidates(words, bits)
            text = np.searchsorted(words.first, at, "right")
            order = np.lexsort((text, words.hash[at]))
            term, text = words.hash[at][order], text[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            term, n = np.unique(term[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], names=["term", "n"])
    return count


def _places(bits: np.ndarray):
    """Every place of a term in the texts, in code points."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            at = _candidates(words, bits)
            if not len(at):
                continue
            text = np.searchsorted(words.first, at, "right") - 1
            sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
            begins = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))[text]
            points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), batch.column("key").take(pa.array(text)),
                 pa.array(words.hash[at].view(np.int64)),
                 pa.array((points[words.start[at]] - points[begins]).astype(np.int32)),
                 pa.array((points[words.end[at]] - points[begins]).astype(np.int32))],
                names=["id", "key", "term", "start", "stop"])
    return place


def possible_terms(found: DataFrame) -> DataFrame:
    """Terms that can give a value away, with the most documents in which they stand beside one.

    ``found`` has ``near``, the distinct pairs (value, term) of each document.  At
    least the documents in which a term stands beside any value hold it, so most
    words are ruled out here, before the documents that hold a term are counted.
    """
    met = (found.select(F.explode("near").alias("n")).groupBy("n.value", "n.term").count()
           .groupBy("term").agg(F.max("count").alias("together")))
    beside = found.select(F.explode(F.array_distinct("near.term")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("beside"))
    return met.join(beside, "term").where(F.col("together") / (F.col("beside") + 1) > GENERALISE).select(
        "term", "together")


def disclosing_terms(texts: DataFrame, possible: DataFrame) -> DataFrame:
    """Those of the ``possible`` terms that give a value away, each with its strongest disclosure."""
    counts = texts.select("text").mapInArrow(_text_counts(term_filter(possible)), "term long, n long").groupBy(
        "term").agg(F.sum("n").alias("n"))
    return possible.join(counts, "term").select(
        "term", (F.col("together") / (F.col("n") + 1)).alias("disclosure")).where(F.col("disclosure") > GENERALISE)


def _texts(id_column: Column, text_column: Column) -> list[Column]:
    text = F.coalesce(text_column, F.lit(""))
    return [id_column.cast("long").alias("id"), F.xxhash64(text).alias("key"), text.alias("text")]


def _all_spans(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Values and terms of each text (id, key, text); id and key tell different texts apart."""
    found = write_table(spark, texts.mapInArrow(
        _found, "id long, key long, spans array<struct<kind:string,start:int,stop:int>>, "
                "near array<struct<value:long,term:long>>"), "personal_values")
    possible = write_table(spark, possible_terms(found), "possible_terms")
    terms = write_table(spark, disclosing_terms(texts, possible), "disclosing_terms")
    marks = (texts.mapInArrow(_places(term_filter(terms)), "id long, key long, term long, start int, stop int")
             .join(terms, "term").groupBy("id", "key", "start", "stop").agg(F.max("disclosure").alias("d"))
             .groupBy("id", "key").agg(F.sort_array(F.collect_list(F.struct(
                 F.when(F.col("d") >= REMOVE, "remove").otherwise("general").alias("kind"), "start", "stop")))
                 .alias("terms")).withColumnsRenamed({"id": "marked_id", "key": "marked_key"}))
    same = F.col("id").eqNullSafe(F.col("marked_id")) & (F.col("key") == F.col("marked_key"))
    return found.join(marks, same, "left").select(
        "id", "key", F.col("spans").alias("base_spans"),
        F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms")).alias("spans"))


def find_personal_data(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Find personal values and disclosing terms in every document.

    Returns one row per document: the id, ``base_spans`` (values: e-mail and IP
    addresses, card and phone numbers) and ``spans`` (these and the terms of kind
    ``general`` or ``remove``), each an array of (kind, start, stop) in code points,
    stop exclusive.  A term is judged by all documents that hold it, and marked
    wherever it occurs, also in documents without the value.  Null texts count as
    empty.  Rows with a null id are left out; repeated rows are answered each and
    count as documents of their own.  Other columns are ignored.
    """
    texts = docs.select(*_texts(F.col(id_column), F.col(text_column))).where("id is not null")
    return _all_spans(spark, texts).drop("key").withColumnRenamed("id", id_column)


def _hidden(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            parts, at = [], 0
            for start, stop, kind in sorted((s["start"], s["stop"], s["kind"]) for s in spans or ()):
                if start >= at:
                    parts += [text[at:start], "" if kind == "remove" else f"[{kind}]"]
                at = max(at, stop)
            texts.append("".join([*parts, text[at:]]) if parts else text)
        yield batch.drop_columns(["text", "spans"]).append_column("text", pa.array(texts, pa.string()))


def hide_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Replace personal values and general terms by their kind; remove the worst terms.

    ``docs`` has ``doc_id`` and ``text``; all rows and columns are kept, those with
    a null id too.  Null texts stay null.
    """
    spans = _all_spans(spark, docs.select(*_texts(F.col("doc_id"), F.col("text")))).where(
        F.size("spans") > 0).select("id", "key", "spans").dropDuplicates(["id", "key"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(spans, F.col("row.doc_id").cast("long").eqNullSafe(F.col("id"))
                       & (F.xxhash64("row.text") == F.col("key")), "left")
    none = joined.where("key is null").select("row.*")
    some = joined.where("key is not null").select("row", F.col("row.text").alias("text"), "spans").mapInArrow(
        _hidden, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return none.unionByName(some.select(*[
        F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]))
