"""From raw documents to training sequences.

Each stage takes the documents that the one before kept, with their columns,
and its result is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import contamination, near_duplicates, packing, personal_data, quality
from aerolake.llm.tokens import tokenizer_source
from aerolake.session import drop_work, staged, work_root
from aerolake.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_content(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    leaks = contamination.benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak_id"))
    return docs.join(leaks, docs["doc_id"] == leaks["leak_id"], "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kinds."""
    return personal_data.redact(docs, personal_data.train(spark), "n_chars")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces, with the place of each in its training sequence."""
    return packing.pack(docs, tokenizer_source("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality rules", good_texts),
    ("near-duplicates", distinct_texts),
    ("benchmark decontamination", clean_of_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the last stage's."""
    docs, folder = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        before, folder = folder, work_root(spark, "pipeline")
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"), folder)
        if before:
            drop_work(before)
    return docs
