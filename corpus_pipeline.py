"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the location
of the tables, and returns a DataFrame.  All stages but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import leaks, near_copies, packing, personal_data, quality
from ledgerlens.llm.texts import read, stored
from ledgerlens.llm.tokenizing import read_vocabulary


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = quality.quality_score(quality.fit(docs, read(spark, sf_dir, "labels")))
    return docs.where(score(F.col("text")) >= quality.ACCEPT_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share both id and text count as one document.
    """
    groups = near_copies.near_copy_groups(docs)
    first = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select("doc_id").distinct().alias("first")
    return docs.alias("docs").join(first, F.col("docs.doc_id").eqNullSafe(F.col("first.doc_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return leaks.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    classifier = personal_data.fit(docs.select(personal_data.candidates(F.col("text")).alias("candidates")))
    docs = docs.withColumn("text", personal_data.redactor(classifier)(F.col("text")))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents to tokens and pack them into training sequences."""
    return packing.pack_documents(docs, read_vocabulary("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("leaks", drop_leaks),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, writing each one's result for the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
