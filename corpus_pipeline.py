"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept, as a table, and
returns documents of the same columns; the last returns pieces of sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, language_id, line_spread, near_duplicates, packing
from ledgerlens.llm.tables import read, saved

LEAST_LANGUAGE_SCORE = 0.5  # below, no language is more likely than all others together


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids of ``rejected``; rows without a doc_id stay."""
    gone = rejected.select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["rejected_id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters that are in one of the labelled languages.

    Null and empty texts go; each of repeated rows is judged alike.
    """
    found = language_id.predict_language(docs, language_id.train_network(docs))
    return without(docs, found.filter((F.col("lang_pred") == language_id.UNKNOWN)
                                      | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, freed of lines that ten or more sources carry; null texts stay null."""
    cleaned = line_spread.remove_widespread_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, and one of repeated rows."""
    groups = near_duplicates.near_duplicate_groups(docs, size=5, percent=80)
    kept = without(docs, groups.filter("doc_id <> component_id"))
    repeated = kept.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    # Only the repeated rows are shuffled with their texts.
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no item of the benchmark; null and empty texts repeat none."""
    return without(docs, decontamination.benchmark_matches(docs, read(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
