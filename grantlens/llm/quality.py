"""Quality rules: how far a document's make-up lies from that of its language.

Two histograms describe a document: its characters by class, and its words by
common word of a language.  Both are compared with the same histograms of each
language by Jensen-Shannon distance (0: equal, 1: nothing in common).

All work is done by Spark's own column functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grantlens.plans.common import write_table

#: Common function words of the supported languages.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "on", "was"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por"],
}
#: Documents with fewer words are not judged.
LEAST_WORDS = 50
#: Largest accepted distance of the character classes, and of both histograms together,
#: once what chance adds in a text of that length is taken off.
CHARACTER_BOUND = 0.25
TOTAL_BOUND = 0.32

_SPACES = " \t\n\x0b\x0c\r"
#: Character classes: white space, capitals, digits, sentence marks, other marks.
_CLASSES = [_SPACES, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"()?!-", "#*$%&|<>=+/\\@_~^{}[]`"]
_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})


def words_of(text: Column) -> Column:
    """Runs of characters other than space and the controls 9 to 13."""
    spaced = F.translate(text, _SPACES[1:], " " * (len(_SPACES) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(starts: Column) -> Column:
    """Words covered by 3-word windows that occur more than once (``starts``: their places)."""
    return F.aggregate(
        F.sort_array(starts), F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n")),
        lambda done: done["n"])


def document_features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts that the rules use: lengths, repeats, character classes, common words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col("lang"), text.alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text")))
    rows = rows.withColumn("grams", F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"),
                           i.alias("at")))))
    rows = rows.withColumn("grams", F.sort_array("grams"))
    rows = rows.withColumn("again", F.transform(F.filter("grams", lambda g, k: F.coalesce(
        g["h"] == F.get("grams", k - 1)["h"], F.lit(False)) | F.coalesce(
        g["h"] == F.get("grams", k + 1)["h"], F.lit(False))), lambda g: g["at"]))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, _SPACES, "")) > 0)
    rows = rows.withColumn("lines", lines).withColumn(
        "common", F.filter("words", lambda w: w.isin(*_WORDS)))
    solid = F.length(F.translate("text", _SPACES, ""))
    classes = [_count(F.col("text"), c) for c in _CLASSES]
    counts = [F.size("common") - F.size(F.array_remove("common", w)) for w in _WORDS]
    return rows.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"), solid.cast("long").alias("word_chars"),
        _count(F.col("text"), "#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("again")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*classes).alias("classes"), F.array(*counts).alias("common"))


def _shares(counts: Column, total: Column) -> Column:
    """A histogram as shares of ``total``; what no class covers comes last."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(F.transform(counts, lambda c: c.cast("long")), F.array(rest)),
                       lambda c: c / F.greatest(total, F.lit(1)))


def _distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, with logarithms to base 2."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    pairs = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b) / 2))


def _beyond_chance(distance: str, free: int) -> Column:
    """Distance without what chance adds: n words drawn from a language with ``free``
    free shares lie at a squared distance of about free / (8 n ln 2) from it."""
    by_chance = F.lit(free / (8 * math.log(2))) / F.greatest(F.col("n_words"), F.lit(1))
    return F.sqrt(F.greatest(F.lit(0.0), F.col(distance) * F.col(distance) - by_chance))


def _references(features: DataFrame) -> list[Row]:
    """Mean histograms of each supported language over all documents that pass the basic rules."""
    width = len(_CLASSES) + 1, len(_WORDS) + 1
    return (features.where(~F.col("base_failed") & F.col("lang").isin(*COMMON_WORDS)).groupBy("lang")
            .agg(F.array(*(F.avg(F.col("class_shares")[i]) for i in range(width[0]))).alias("classes"),
                 F.array(*(F.avg(F.col("word_shares")[i]) for i in range(width[1]))).alias("common"))
            .collect())


def quality_verdicts(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Judge every document by basic counts and by its distance from each language.

    Returns one row per document: the id, ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in 3-word windows that occur more than once),
    ``class_distance`` and ``word_distance`` (to the nearest language),
    ``base_failed`` (under 50 words, or over half of them repeated) and ``kept``.

    Null texts count as empty and fail.  A document of unknown or null language
    is compared with all languages like any other.  If no document passes the
    basic rules there is no reference, and the basic rules alone decide.  Repeated
    rows and null ids are judged row by row.  Columns other than the id, the text
    and ``lang`` are ignored.
    """
    counted = write_table(spark, document_features(docs, id_column, text_column), "document_features")
    n = F.col("n_words")
    length = F.col("word_chars") + F.col("classes")[0]
    judged = counted.withColumns({
        "base_failed": (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * n),
        "class_shares": _shares(F.col("classes"), length), "word_shares": _shares(F.col("common"), n)})
    references = _references(judged)

    def nearest(shares: str, name: str) -> Column:
        found = [_distance(F.col(shares), r[name]) for r in references]
        return reduce(F.least, found) if found else F.lit(0.0)

    judged = judged.withColumns({"class_distance": nearest("class_shares", "classes"),
                                 "word_distance": nearest("word_shares", "common")})
    characters = _beyond_chance("class_distance", len(_CLASSES))
    total = characters + _beyond_chance("word_distance", len(COMMON_WORDS["en"]))
    return judged.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "class_distance", "word_distance", "base_failed",
        (~F.col("base_failed") & (characters <= CHARACTER_BOUND) & (total <= TOTAL_BOUND)).alias("kept"))
