"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept, written as a table in between:

1. documents that look like junk or toxic text go;
2. one document of each group of near-duplicates stays;
3. long passages that an earlier document has are cut out;
4. documents with passages of a benchmark go;
5. sources are mixed to their target weights, in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebanista.llm import decontamination, mixing, near_dedup, quality_classifier, substring_dedup
from ebanista.llm.queries import source_schedules, table, word_count
from ebanista.llm.scratch import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    judged = quality_classifier.classify(docs, table(spark, root, "labels"))
    return judged.where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A document of which nothing is left goes; n_chars follows the text."""
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.mark_leaks(docs, table(spark, root, "benchmark")).where("items is null").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A row each time that training reads a document: its position, and the words to read from it."""
    mixed = mixing.mix_sources(docs.withColumn("size", word_count("text")), source_schedules(docs))
    reads = mixed.select(*docs.columns, "size", "taken", F.posexplode("positions").alias("reading", "position"))
    words = F.least("size", F.col("taken") - F.col("reading") * F.col("size"))
    return reads.select(*docs.columns, "position", words.alias("words")).orderBy("position", "doc_id")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
