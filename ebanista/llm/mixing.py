"""Mixing sources to target weights that change during training.

Each source has a weight schedule: straight lines between points of training
progress from 0 to 1.  The integral of a schedule is the source's share of the
mix, and its running integral is the cumulative demand for the source's words.
A document stands at some offset in the stream of its source's words, so the
inverse of the demand curve at that offset is the moment at which training
reaches the document: its position.  Sorting by position gives the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebanista.llm.scratch import stored

# Documents whose sizes are summed in one window; larger sources get more windows.
BUCKET_ROWS = 10_000


def source_targets(sizes: DataFrame, schedules: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Words to take from each source: rows of source, source_size, target and the schedule's segments.

    The mix has ``share`` times the words of all sources, split by the mean of
    each schedule.  No target exceeds ``most_repeats`` times its source; what
    is cut off goes to the other sources by weight.  ``sizes`` has one row per
    source (source, source_size, documents).
    """
    i = F.col("knots")
    segments = F.transform(F.sequence(F.lit(0), F.size("knots") - 2), lambda k: F.struct(
        i[k]["at"].alias("start"), (i[k + 1]["at"] - i[k]["at"]).alias("width"),
        i[k]["weight"].alias("low"), i[k + 1]["weight"].alias("high")))

    def area(s: Column) -> Column:
        return s["width"] * (s["low"] + s["high"]) / 2

    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0.0), lambda a, s: a + area(s))

    table = (sizes.join(schedules.select(F.col("source").alias("__source"), "knots"),
                        F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
             .withColumn("segments", segments).withColumn("weight", total(F.col("segments")))
             .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats))))
    # Sources in the order in which they reach their limits: `level` is the mix per
    # unit of weight when all before are at theirs.  It is greatest where filling stops.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    words = F.sum("source_size").over(whole) * F.lit(float(share))
    filled = F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit")
    return (table.withColumn("level", (words - filled) / F.sum("weight").over(ahead))
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(whole)))
            .withColumn("segments", F.transform("segments", lambda s, k: s.withField(
                "before", total(F.slice("segments", 1, k)))))
            .select("source", "source_size", "documents", "target", "weight", "segments"))


def _moment(demand: Column) -> Column:
    """Training progress at which the running integral of the schedule reaches ``demand``."""
    inside = F.filter("__segments", lambda s: s["before"] <= demand)
    s = F.element_at(inside, -1)
    rest = demand - s["before"]
    slope = (s["high"] - s["low"]) / s["width"]
    root = s["low"] + F.sqrt(F.greatest(s["low"] * s["low"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(s["start"] + F.when(root > 0, 2 * rest / root).otherwise(F.lit(0.0)), F.lit(1.0))


def mix_sources(docs: DataFrame, schedules: DataFrame, share: float = 1.5,
                most_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how many words the mix takes from each document, and when.

    ``docs`` has doc_id, source and size (words; null counts as 0) and any
    other columns; ``schedules`` has source and knots, an array of structs of
    ``at`` (0 first, 1 last, ascending) and ``weight`` (positive in places).
    A null source is a source of its own; one without a schedule is left out.

    Adds source_size, target (of the source), taken (words taken from the
    document, repeats counted) and positions (the moment of each time it is
    taken, ascending; empty if never).  Columns of these names are replaced.
    Documents follow each other in an order fixed by doc_id and ``seed``; a
    source is read from the start again until its target is reached, and the
    last document is cut there, so taken words differ from the target by less
    than one.  Repeated rows are separate documents.
    """
    docs = docs.drop("source_size", "target", "taken", "positions").withColumn(
        "size", F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # Small tables are written so that Spark knows their size when it plans the joins.
    sources = stored(source_targets(sizes, schedules, share, most_repeats), "source-targets").select(
        F.col("source").alias("__source"), "source_size", "target",
        F.col("documents").alias("__documents"), F.col("weight").alias("__weight"),
        F.col("segments").alias("__segments"))
    place = F.xxhash64(F.lit(seed), "doc_id").cast("double") / F.lit(2.0 ** 64) + 0.5
    buckets = F.ceil(F.col("__documents") / F.lit(float(BUCKET_ROWS)))
    placed = (docs.join(sources, docs["source"].eqNullSafe(F.col("__source")))
              .withColumn("__place", place)
              .withColumn("__bucket", F.least(F.floor(F.col("__place") * buckets), buckets - 1)))
    earlier = Window.partitionBy("source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(
        placed.groupBy("source", "__bucket").agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("__source_of"), F.col("__bucket").alias("__bucket_of"),
                F.coalesce(F.sum("words").over(earlier), F.lit(0).cast("long")).alias("__begin")), "source-offsets")
    inside = (Window.partitionBy("source", "__bucket").orderBy("__place", "doc_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.join(begins, F.col("source").eqNullSafe(F.col("__source_of"))
                         & (F.col("__bucket") == F.col("__bucket_of")))
    offset = F.col("__begin") + F.sum("size").over(inside) - F.col("size")
    words = F.round("target").cast("long")
    passes = F.transform(F.sequence(F.lit(0), F.ceil(F.lit(float(most_repeats))).cast("int")),
                         lambda k: F.col("__offset") + k * F.col("source_size"))
    starts = F.filter(passes, lambda at: (at < words) & (F.col("size") > 0))
    taken = F.aggregate(starts, F.lit(0).cast("long"), lambda n, at: n + F.least(F.col("size"), words - at))
    return (placed.withColumn("__offset", offset).withColumn("taken", taken)
            .withColumn("positions", F.transform(
                starts, lambda at: _moment(at / F.col("target") * F.col("__weight"))))
            .select(*docs.columns, "source_size", "target", "taken", "positions"))
