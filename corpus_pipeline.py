"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it left, and the
tables folder. All but the last return documents with the same columns. A stage's
result is written to the shared folder and read back, so the loss of an executor
never reaches further than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules
from nearrepeat.llm.jobs import table
from nearrepeat.operators.components import stored
from nearrepeat.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of like lines; documents that lose all their text go."""
    left = line_dedup.without_lines(docs, line_dedup.repeated_lines(spark, docs))
    return left.where(F.col("text").isNull() | F.col("text").rlike(r"[^ \t-\r]") | (F.col("n_chars") == 0)).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    others = near_duplicates.near_duplicates(spark, docs).where("not kept").select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return decontamination.keep_clean(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences, one row per piece."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for n, (_, stage) in enumerate(STAGES):
        docs = stored(spark, stage(spark, docs, sf_dir), f"{folder}/{n}")
    return docs
