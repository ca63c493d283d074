"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rechargescope.llm import (
    embedding_links, exact_copies, fm_index, mixing, packing, quality, shingle_links, suffix_arrays, toxicity, url_rules, warc,
)
from rechargescope.llm.shared import read_table

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a stream that mixes sources by their damped sizes."""
    return mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies.mark_copies(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def padded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length bucket and batch."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(docs.select("doc_id", packing.byte_tokens().alias("length")), packing.F.col("length")).drop("length")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embedding_links.link_embeddings(read_table(spark, folder, "embeddings"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their 5-word shingles."""
    return shingle_links.jaccard_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 20-word windows that occur earlier."""
    return fm_index.remove_repeated_words(read_table(spark, folder, "documents")).drop("kept")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur elsewhere."""
    return suffix_arrays.remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
