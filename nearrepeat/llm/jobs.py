"""The corpus jobs: each takes a session and a tables folder and returns its whole result.

Where a result is a text or a list of spans, the job returns its counts and
digests, which are small and can be compared between runs.
"""

from __future__ import annotations

import os

import nearrepeat
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.llm import (bpe, decontamination, html_wrappers, line_dedup, near_duplicates, packing, phrases, pii, quality_rules,
                            repeated_passages, web_archive, whitening)
from nearrepeat.session import new_run_dir, read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table; Python workers on this machine are told where this package lies."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(nearrepeat.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", package)
    return read_table(spark, folder, name)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, distances from the language's usual shares, and a verdict per document."""
    return quality_rules.quality(table(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document; one document of a group is kept."""
    return near_duplicates.near_duplicates(spark, table(spark, folder, "documents"))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are benchmark text, and a digest of the items found."""
    found = decontamination.occurrences(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the text without them."""
    left = repeated_passages.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def identifiers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in each document: counts of plain ones, their digest, and all spans."""
    found = pii.identifiers(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    told = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])))
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.KINDS),
        F.sha2(told(plain), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    pieces = packing.pack(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "padded_length")


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back, and tell what each page's record holds."""
    paths = web_archive.write_archives(spark, table(spark, folder, "pages"), new_run_dir(spark, "web-archive"))
    records = web_archive.read_archives(paths)
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats another one of the documents, with the line that stays for it."""
    return line_dedup.repeated_lines(spark, table(spark, folder, "documents"))


def main_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    return html_wrappers.main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def word_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, with digests of their ids and of the text decoded from them."""
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents")))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than apart."""
    return phrases.collocations(spark, table(spark, folder, "documents"))


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened values along the strongest principal components."""
    return whitening.whitened(table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
