"""Jobs over the document tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.language_model import score_documents
from grantlens.llm.lexical_search import build_index, search
from grantlens.llm.mixing import mix_sources
from grantlens.llm.near_duplicates import near_duplicate_groups
from grantlens.llm.nearest import nearest_vectors
from grantlens.llm.packing import pack_documents
from grantlens.llm.page_text import extract_page_text
from grantlens.llm.personal_data import KINDS, find_personal_data
from grantlens.llm.quality import quality_verdicts
from grantlens.llm.repeated_passages import remove_repeated_passages
from grantlens.llm.secret_scan import BASE_RULES, find_secrets
from grantlens.llm.web_archives import archive_folder, read_archives, write_archives
from grantlens.llm.whitening import whitened_components
from grantlens.plans.common import write_table
from grantlens.session import dataset_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _listed(spans: str | Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _counts(spans: str, kinds: Iterable[str]) -> list[Column]:
    """Number of spans of each kind, as columns n_<kind>."""
    found = F.transform(spans, lambda s: s["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, 85% overlap."""
    return near_duplicate_groups(spark, _table(spark, base, "documents"), shingle=3, percent=85)


def repeated_passage_report(spark: SparkSession, base: str) -> DataFrame:
    """Words kept of every document once 13-word passages of earlier ones are removed."""
    return remove_repeated_passages(spark, _table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Basic counts, distances from the languages and verdict of every document."""
    return quality_verdicts(spark, _table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(spark, _table(spark, base, "documents"), os.environ["TOKENIZER_DIR"])


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a model trained on four fifths of them."""
    return score_documents(spark, _table(spark, base, "documents"))


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Personal values of every document, and the terms that would disclose them."""
    return find_personal_data(spark, _table(spark, base, "documents")).select(
        "doc_id", *_counts("base_spans", KINDS), F.sha2(_listed("base_spans"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Copies of every document in a mix that repeats no source more than four times."""
    return mix_sources(spark, _table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as read back from the web archives that hold it."""
    paths = write_table(spark, write_archives(
        spark, _table(spark, base, "pages"), archive_folder(spark)), "archive_paths")
    return read_archives(spark, paths).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vector_report(spark: SparkSession, base: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector."""
    return nearest_vectors(spark, _table(spark, base, "embeddings"))


def page_text_report(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return extract_page_text(spark, _table(spark, base, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def whitened_vector_report(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen whitened components of every vector, on a grid of 64 steps a unit."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    on_grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    return whitened_components(spark, _table(spark, base, "embeddings").where(finite).select(
        "vec_id", on_grid.alias("x")))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document; texts that an earlier run scanned are not read again."""
    basic = F.filter("spans", lambda s: s["place"] <= len(BASE_RULES))
    return find_secrets(spark, _table(spark, base, "documents"), dataset_path(spark, "secret_ledger", base)).select(
        "doc_id", *_counts("spans", [rule.kind for rule in BASE_RULES]),
        F.sha2(_listed(basic), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that best match each benchmark item."""
    return search(spark, build_index(spark, _table(spark, base, "documents")), _table(spark, base, "benchmark"))
