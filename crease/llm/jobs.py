"""Corpus jobs over a folder of tables (``documents``, ``labels``, ``pages``, ``embeddings``).

Each takes ``(spark, tables)`` and returns a DataFrame with the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import archive, infill, language, mixture, nearest, overlap_join, packing, quality, substring_dedup, toxicity, url_filter, vector_dedup
from crease.llm.storage import table
from crease.session import scratch_folder

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
CAPTURED_AT = "2024-01-01T00:00:00Z"


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a mix of the sources by weight 5, 2, 1 takes."""
    mix = mixture.mix_sources(table(spark, tables, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "first_slot")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the URL rules block or allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, tables, "pages"), rules)


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages as web archives and reads every record back, in URL order."""
    folder = scratch_folder(spark, "archives")
    archive.write_archives(table(spark, tables, "pages"), folder, CAPTURED_AT)
    found = archive.capture_histories(spark, folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def shingle_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles."""
    return overlap_join.overlap_groups(table(spark, tables, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words left of every document without the 13-word windows that earlier documents have."""
    return substring_dedup.remove_repeated(table(spark, tables, "documents"), size=13).drop("kept_text")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest.nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, best=5)


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.98 or more."""
    return vector_dedup.near_duplicates(table(spark, tables, "embeddings"), least=0.98)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    found = packing.pack_documents(table(spark, tables, "documents"))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(table(spark, tables, "documents"), table(spark, tables, "labels"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return toxicity.score_toxicity(table(spark, tables, "documents"), table(spark, tables, "labels"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language that every document's n-grams are ranked like."""
    return language.identify_languages(table(spark, tables, "documents"))


def infilled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the output and of the restored text."""
    return infill.infill_report(infill.infill_pieces(table(spark, tables, "documents")))
