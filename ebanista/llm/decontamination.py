"""Find documents that contain passages of a benchmark.

Winnowing: of the hashes of all runs of ``GRAM`` words, the smallest in each
window is a fingerprint.  Two texts that share a whole window choose the same
fingerprint in it, so joining the fingerprints of documents and benchmark items
misses no shared window.  Each hit is then extended word by word to both
sides, which discards chance matches and gives the exact extent.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebanista.llm.scratch import stored

# Letters and digits of ASCII, and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Consecutive words behind one fingerprint.
GRAM = 5
# Low bits of a fingerprint that carry its position in the text.
_PLACE_BITS = 28
_PLACE = (1 << _PLACE_BITS) - 1


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _packed(value: Column, at: Column) -> Column:
    return value.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(at.cast("long"))


def fingerprints(hashes: Column, window: int, short: list[int]) -> Column:
    """Fingerprints of a text, each a hash with its position in the low bits.

    ``hashes`` are those of the words.  Texts of at least ``window`` words get
    the smallest gram hash of each window; in addition, every run of n words
    is one for each n in ``short``.
    """
    def runs(n: int) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: _packed(
            F.xxhash64(F.lit(n), h, *[F.get(hashes, i + k) for k in range(1, n)]), i))

    def smallest(grams: Column) -> Column:
        span = window - GRAM + 1
        starts = F.slice(grams, 1, F.greatest(F.size(grams) - (span - 1), F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda g, i: F.least(
            g, *[F.get(grams, i + k) for k in range(1, span)])))

    # One-element transform: names the array of grams, so that it is made once.
    winnowed = F.flatten(F.transform(F.array(runs(GRAM)), smallest))
    return F.concat(winnowed, *[runs(n) for n in short]) if short else winnowed


def _around(words: str, at: str, window: int) -> Column:
    """The words that a window with a gram at ``at`` can reach, in lower case; null beyond the text."""
    reach = window - GRAM
    return F.transform(F.sequence(F.col(at) - reach, F.col(at) + window - 1),
                       lambda i: F.translate(F.get(F.col(words), i), UPPER, LOWER))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Documents with passages of ``items``: doc_id, ``version``, ``hits`` and ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A passage is
    ``window`` consecutive words of an item, or the whole of a shorter item;
    words are compared without the case of A-Z.  ``hits`` are the positions of
    all words inside a passage, ``items`` the item_ids that the passages come from.
    ``version`` is the hash of the text, since one doc_id may have several.
    Null and empty texts hold no passage.
    """
    assert window > GRAM
    lengths = F.size(words_of("text"))
    short = sorted(r[0] for r in items.select(lengths).where((lengths > 0) & (lengths < window)).distinct().collect())
    hashes = F.transform("words", lambda w: F.xxhash64(F.lower(w)))

    def marks(df: DataFrame, sizes: list[int]) -> DataFrame:
        return (df.withColumn("words", words_of("text")).withColumn("hashes", hashes)
                .withColumn("mark", F.explode(fingerprints(F.col("hashes"), window, sizes)))
                .withColumn("key", F.shiftrightunsigned("mark", _PLACE_BITS))
                .withColumn("at", F.col("mark").bitwiseAND(F.lit(_PLACE)).cast("int")))

    # A short item is one run; only items of that length have such keys.
    items = items.select("item_id", "text", lengths.alias("n"))
    wanted = marks(items.where(F.col("n") >= window), [])
    for n in short:
        wanted = wanted.unionAll(marks(items.where(F.col("n") == n), [n]))
    wanted = stored(wanted.select(
        "key", "item_id", F.least("n", F.lit(window)).alias("n"),
        _around("words", "at", window).alias("item_words")).distinct(), "benchmark-fingerprints")
    keys = stored(wanted.select("key").distinct(), "benchmark-keys")

    version = F.xxhash64("text").alias("version")
    found = marks(docs.select("doc_id", "text", version), short).select("doc_id", "version", "key", "at")
    found = stored(found.join(keys, "key", "left_semi").groupBy("doc_id", "version")
                   .agg(F.collect_set(F.struct("key", "at")).alias("marks")), "shared-fingerprints")

    # Few documents share a fingerprint.  Their ids alone are a small table, which picks their texts
    # before any are shuffled, and repeated rows are removed among those only.
    shared = stored(found.select(F.col("doc_id").alias("__shared"), F.col("version").alias("__as")), "shared-documents")
    near = (docs.select(F.col("doc_id").alias("__id"), "text", version.alias("__version"))
            .join(shared, F.col("__id").eqNullSafe(F.col("__shared")) & (F.col("__version") == F.col("__as")), "left_semi")
            .join(found, F.col("__id").eqNullSafe(F.col("doc_id")) & (F.col("__version") == F.col("version")))
            .dropDuplicates(["doc_id", "version"]).withColumn("words", words_of("text")).select("doc_id", "version", "words", F.inline("marks"))
            .select("doc_id", "version", "key", "at", _around("words", "at", window).alias("doc_words")))
    reach = window - GRAM
    alike = F.array_join(F.zip_with("doc_words", "item_words", lambda a, b: F.when(a == b, "1").otherwise("0")), "")
    left = F.length(F.regexp_extract(F.substring("alike", 1, reach), "1*$", 0))
    right = F.length(F.regexp_extract(F.substring("alike", reach + 1, window), "^1*", 0))
    whole = F.col("n") == window
    hits = (near.join(wanted, "key").withColumn("alike", alike)
            .withColumn("begin", F.when(whole, left).otherwise(0))
            .withColumn("end", F.when(whole, right).otherwise(F.least(right, F.col("n"))))
            .where(F.col("begin") + F.col("end") >= F.col("n"))
            .where(~whole | (F.col("end") >= GRAM)))
    return hits.groupBy("doc_id", "version").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence(
            F.col("at") - F.col("begin"), F.col("at") + F.col("end") - 1)))).alias("hits"),
        F.collect_set("item_id").alias("items"))


def mark_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``hits`` and ``items`` as ``find_leaks`` gives them, null where nothing leaked.

    Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("hits", "items")
    leaks = find_leaks(docs, items, window).select(
        F.col("doc_id").alias("__id"), F.col("version").alias("__version"), "hits", "items")
    return (docs.withColumn("__text", F.xxhash64("text"))
            .join(leaks, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__version")), "left")
            .drop("__id", "__version", "__text"))
