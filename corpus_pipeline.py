"""Training corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, folder of tables) and returns the next stage's
documents; the last returns the packing plan.  ``run`` applies them all and
writes every stage to the shared folder, so a stopped run loses one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.mixing import mix_sources
from grantlens.llm.near_duplicates import near_duplicate_groups
from grantlens.llm.packing import pack_documents
from grantlens.llm.personal_data import hide_personal_data
from grantlens.llm.quality import quality_verdicts
from grantlens.plans.common import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject: null and empty texts, and those without an id, go too."""
    return docs.join(quality_verdicts(spark, docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Null and empty texts are alike to nothing and stay; documents without an id go.
    """
    return docs.join(near_duplicate_groups(spark, docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def hide_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts; a column ``n_chars`` is brought up to date if there is one.

    Null and empty texts and repeated rows stay; other columns are kept as they are.
    """
    hidden = hide_personal_data(spark, docs)
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources; every document stays at least once.

    Null texts and sources are kept, and other columns may have any names.
    """
    copies = mix_sources(spark, docs).where("copies > 1").groupBy(F.col("doc_id").alias("mixed_id")).agg(
        F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(copies, F.col("row.doc_id") == F.col("mixed_id"), "left").select(
        "row", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens."""
    return pack_documents(spark, docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_people),
    ("source mixture", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
