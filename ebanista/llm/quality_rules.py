"""Keep documents that resemble trusted text, by counting rules and n-gram statistics.

Words and word pairs are hashed into a fixed number of buckets.  Two
multinomials over the buckets are estimated: one from all documents, one from
trusted ones.  A document's score is the mean, over its n-grams, of the log
of the ratio of their probabilities, so long and short texts compare.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebanista.llm.scratch import stored

# A word: a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# N-grams added to both sides of a ratio, so that rare ones say little.
PRIOR = 10.0
# Low bits of a sorted n-gram hash that carry its position in the text.
_PLACE = (1 << 28) - 1


def word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))


def repeated_words(hashes: Column) -> Column:
    """Words in runs of three that occur twice or more, from the hashes of all such runs."""
    packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long"))))

    def repeats(ordered: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            full = [F.get(hashes, x.bitwiseAND(F.lit(_PLACE)).cast("int")) for x in (a, b)]
            return F.coalesce(a.bitwiseXOR(b).between(0, _PLACE) & (full[0] == full[1]), F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))

    # One-element transform: names the sorted array, so that it is sorted once.
    runs = F.flatten(F.transform(F.array(packed), repeats))
    places = F.flatten(F.transform(runs, lambda x: F.transform(
        F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: x.bitwiseAND(F.lit(_PLACE)) + k)))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        F.size(F.array_distinct(places))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of the base rules and ``grams``, hashes of its words and word pairs."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = (docs.withColumn("__words", word_hashes(text))
            .withColumn("n_words", F.size("__words").cast("long"))
            .withColumn("word_chars", F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
            .withColumn("__lines", lines)
            .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
            .drop("__lines"))
    word = F.col("__words")
    pairs = F.transform(word, lambda h, i: F.xxhash64(h, F.get(word, i + 1)))
    triples = F.transform(F.slice(word, 1, F.greatest(F.size(word) - 2, F.lit(0))),
                          lambda h, i: F.xxhash64(h, F.get(word, i + 1), F.get(word, i + 2)))
    return (docs.withColumn("__triples", triples)
            .withColumn("n_repeat_words", repeated_words(F.col("__triples")))
            .withColumn("__grams", F.concat(word, pairs)).drop("__words", "__triples"))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """Log-probability ratio, trusted over all documents, of each bucket that occurs (bucket, ratio)."""
    text = F.coalesce("text", F.lit(""))
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select(F.col("doc_id").alias("__id"), F.lit(1).alias("trusted"))),
        F.col("doc_id") == F.col("__id"), "left").select("trusted", word_hashes(text).alias("words"))
    word = F.col("words")
    grams = F.concat(word, F.transform(word, lambda h, i: F.xxhash64(h, F.get(word, i + 1))))
    counts = (marked.select("trusted", F.explode(grams).alias("gram"))
              .groupBy(F.pmod("gram", F.lit(buckets)).cast("int").alias("bucket"))
              .agg(F.count("*").alias("n"), F.count("trusted").alias("good")))
    counts = stored(counts, "ngram-counts")
    total = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()

    # Trusted n-grams to expect in a bucket if trusted text were like the rest.
    expected = F.col("n") * F.lit((total.good or 0) / (total.n or 1))
    return counts.select("bucket", F.log((F.col("good") + PRIOR) / (expected + PRIOR)).alias("ratio"))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = -0.1, buckets: int = 1 << 16,
          trusted_rows: int = 5000) -> DataFrame:
    """``docs`` (doc_id, text, ...) with counts, ``score``, ``base_failed`` and ``kept``.

    Trusted documents are those that ``labels`` (doc_id, quality, toxic) calls
    good and not toxic; at most ``trusted_rows`` of them, chosen by a hash of
    their ids, are used.  The other multinomial counts every document.

    A document fails the base rules with under 50 words, or when over half of
    its words lie in runs of three that occur twice or more in it.  Others
    are kept when their score is at least ``threshold``.  A null text has no
    words and fails.  Without trusted documents all scores are alike, and the
    base rules decide.  Added columns replace columns of the same names.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = docs.drop(*added, "score", "base_failed", "kept")
    trusted = (labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows))
    # The table of ratios has at most `buckets` rows.
    ratios = F.broadcast(bucket_ratios(docs, trusted, buckets).withColumnsRenamed({"bucket": "__bucket", "ratio": "__ratio"}))
    columns = [c for c in docs.columns if c != "text"]
    rows = measure(docs.withColumn("__row", F.monotonically_increasing_id())).select(
        "__row", *columns, *added, F.explode_outer("__grams").alias("__gram"))
    scored = (rows.withColumn("__bucket", F.pmod("__gram", F.lit(buckets)).cast("int"))
              .join(ratios, "__bucket", "left").groupBy("__row")
              .agg(*[F.first(c).alias(c) for c in columns + added], F.avg("__ratio").alias("score")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (scored.drop("__row").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(0.0)) >= threshold))
            .select(*columns, *added, "base_failed", "kept", "score"))
