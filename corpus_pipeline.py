"""From raw documents to padded training batches, in five stages that each hand a stored table to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rechargescope.llm import exact_copies, mixing, packing, quality, shingle_links
from rechargescope.llm.shared import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the folder's labels."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group that shares most of its 5-word shingles."""
    surplus = shingle_links.jaccard_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(stored(surplus, "near_copies"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of a stream that mixes sources to their target weights, numbered by mix_order."""
    return mixing.mixed_stream(docs, order="mix_order")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their length bucket and batch. Batches fill in mixed order."""
    return packing.pack(docs, order="mix_order")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_exact_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed ones."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
