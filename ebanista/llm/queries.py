"""The operators of this subpackage applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebanista.llm import (
    alignment, decontamination, html_extraction, mixing, near_dedup, packing, quality_classifier, quality_rules,
    substring_dedup, suffix_dedup, token_counts, url_filters)
from ebanista.llm.quality_rules import WORD


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_schedules(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for the sources in order, null last.

    Sources of weight 5 fade out during training and those of weight 1 come
    in; each schedule's mean is its weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    def line(first: float, last: float) -> Column:
        return F.array(*[F.struct(F.lit(at).alias("at"), F.lit(weight).alias("weight"))
                         for at, weight in ((0.0, first), (1.0, last))])
    return docs.select("source").distinct().select("source", F.when(number == 1, line(7.0, 3.0)).when(
        number == 2, line(2.0, 2.0)).otherwise(line(0.5, 1.5)).alias("knots"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a training mix takes from each document, in training order."""
    docs = table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mixing.mix_sources(docs, source_schedules(docs))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken",
                         F.get("positions", F.lit(0)).alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words removed as passages of an earlier document, and the rest's SHA-256."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    left = F.concat_ws(" ", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes removed as repeated strings, and the rest: its SHA-256, and as text without halves of characters."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["size"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def trusted_text_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts per document and the verdict of the base rules and the n-gram score."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality_rules.judge(docs, table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside passages of benchmark items, and those items."""
    docs, items = table(spark, root, "documents"), table(spark, root, "benchmark")
    leaks = decontamination.find_leaks(docs, items)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    counts = leaks.select(
        F.col("doc_id").alias("__id"), "version", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"))
    none = F.lit(0).cast("long")
    words = F.coalesce(F.regexp_count("text", F.lit(decontamination.WORD)), none).cast("long")
    return (docs.select("doc_id", words.alias("n_words"), F.xxhash64("text").alias("__text"))
            .join(counts, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("version")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"),
                    F.coalesce("n_items", none).alias("n_items"),
                    F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
                    (F.coalesce("n_hit", none) > 0).alias("contaminated")))


# Host, start of the path, and verdict for every url below them.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Host and outcome (bad or not) of every page whose article is a labelled document.

    A page and a document are the same text when they agree in all characters
    but white space.
    """
    article = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?s)<article[^>]*>(?:<h1>.*?</h1>)?(.*)</article>", 1)
    for pattern, character in ((r"<[^>]*>", ""), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                               ("&#(39|x27);", "'"), ("&amp;", "&")):
        article = F.regexp_replace(article, pattern, character)

    def key(text: Column) -> Column:
        return F.xxhash64(F.regexp_replace(text, r"\s+", ""))

    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    known = (docs.where("text is not null").select("doc_id", key(F.col("text")).alias("key"))
             .join(labels.select("doc_id", bad.alias("bad")), "doc_id").groupBy("key").agg(F.max("bad").alias("bad")))
    return (pages.select(url_filters.host_of("url").alias("host"), key(article).alias("key"))
            .join(known, "key").select("host", "bad"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page's url by rule, else by its host's share of bad pages."""
    pages = table(spark, root, "pages")
    outcomes = page_outcomes(pages, table(spark, root, "documents"), table(spark, root, "labels"))
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filters.judge_urls(pages, rules, outcomes).withColumnRenamed("url", "__url")
    return (pages.select("page_id", "url").join(judged, F.col("url").eqNullSafe(F.col("__url")))
            .select("page_id", "host", "path", "rule", "verdict", "bad_rate"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document under the 32,000-piece tokenizer in the folder that TOKENIZER_DIR names."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(docs, vocabulary).select("doc_id", "n_tokens")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract_text(table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds of junk and of toxic text for every document, and whether it is kept."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality_classifier.classify(docs, table(spark, root, "labels")).drop("text")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of each document, named by its smallest doc_id."""
    return near_dedup.near_duplicates(table(spark, root, "documents")).select("doc_id", "class_id")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer in the folder TOKENIZER_DIR fit together, per document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(
        docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of 4,096-token training sequences that each have the corpus's mix of sources."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(table(spark, root, "documents"), tokenizer, end=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
