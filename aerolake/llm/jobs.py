"""Corpus jobs over the landed tables ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (
    contamination,
    licenses,
    near_duplicates,
    packing,
    periodic,
    personal_data,
    quality,
    repeats,
    token_counts,
    token_files,
    url_filter,
    web_archive,
)
from aerolake.llm.tokens import tokenizer_source
from aerolake.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document, from labels that a fitted line model gives its lines."""
    docs = read_table(spark, source_dir, "documents")
    field = quality.train(docs, read_table(spark, source_dir, "labels"))
    return quality.score_texts(docs, field)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to, and the one document kept of each."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str, size: int = 1024) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, source_dir, "documents")
    return packing.pack(docs, tokenizer_source("byte_bpe_50k.json"), end_id=2, size=size).drop("ids")


def token_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files and report what the files hold of each."""
    docs = read_table(spark, source_dir, "documents")
    files = token_files.write_corpus(docs, tokenizer_source("word_bpe_49k.json"), end_id=1)
    return token_files.read_documents(files)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return contamination.benchmark_overlaps(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by rule, a digest of the rules' spans, and all selected spans."""
    found = personal_data.report(read_table(spark, source_dir, "documents"), personal_data.train(spark))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and by the standing of its host."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that are a known licence text or have known licence notices as lines."""
    return licenses.find_licenses(read_table(spark, source_dir, "documents"), licenses.known_licenses(spark))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then report what the archives hold of each."""
    return web_archive.archive_round_trip(read_table(spark, source_dir, "pages"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed from every document as a repeat, with a digest of what remains."""
    found = repeats.remove_repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_totals(spark: SparkSession, source_dir: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they are more than ``limit``."""
    docs = read_table(spark, source_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_source("word_bpe_49k.json")).withColumn("over_limit", F.col("n_tokens") > limit)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text."""
    found = periodic.periodic_runs(docs)
    # The first run comes first among equals, as later ones have to repeat more often.
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
