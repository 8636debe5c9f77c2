"""Group near-duplicate documents by their runs of five words.

A document is a weighted set of shingles: term frequency times a damped inverse
document frequency.  Improved consistent weighted sampling draws one shingle
per hash function, so that two documents draw the same one with a probability
equal to their weighted Jaccard similarity.  Documents that agree in a whole
band of draws are candidates, and the exact similarity decides.

Copies of one text are represented by one of them throughout.  In a large band, all
texts are first compared with one centre, and those still in another class with a second,
which puts most copies of one text into one class and links them about once.  Many noisy copies can share a band though few of them are alike, so all texts of
the band that are in different classes by then are compared too, block by block: a block's
texts are sent once for many comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebanista.llm import fingerprints as fp
from ebanista.llm.scratch import python_steps, stored

SHINGLE = 5
BANDS, ROWS = 9, 3
# Texts of one band that are compared with each other at once, without centres.
SMALL_GROUP = 8
# Texts in one block of a larger band.
BLOCK = 128
# Cells of the table of document frequencies; a cell counts all shingles hashed to it.
CELLS = 1 << 18
# Extra weight of the rarest shingles.  Small, so that copies do not part because
# there are many of them and what they share is therefore frequent.
RARE = 0.25
# Tables of 2^16 equally likely values: Gamma(2, 1), and the log of another.
_GRID = (np.arange(1 << 16) + 0.5) / (1 << 16)


def _gamma_quantiles() -> np.ndarray:
    x = np.linspace(0, 30, 600_001)
    return np.interp(_GRID, 1 - (1 + x) * np.exp(-x), x)


def shingles(t: fp.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of some documents: document, 32-bit hash and frequency, in order.

    A text of fewer words has one shingle, of all its words; an empty text has none.
    """
    words = fp.split_words(t)
    hashes = fp.Hashes(fp.word_values(t, words))
    sizes = np.diff(words.offsets)
    first = words.offsets[:-1]
    at, doc = fp.ranges(first, first + np.maximum(sizes - SHINGLE, np.where(sizes > 0, 0, -1)))
    values = hashes.spans(at, np.minimum(at + SHINGLE, words.offsets[doc + 1])) >> np.uint64(32)
    keys, counts = np.unique(doc.astype(np.uint64) << np.uint64(32) | values, return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF), counts


def _cell(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(32 - 18)).astype(np.int64)


def rarity(docs: DataFrame) -> np.ndarray:
    """Weight of a shingle by its cell, from the documents of the corpus that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(CELLS, dtype=np.int64), 0
        for batch in batches:
            total += batch.num_rows
            for t in fp.texts(batch, None, 0):
                counts += np.bincount(_cell(shingles(t)[1]), minlength=CELLS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1).astype(np.int32)), pa.array(np.append(counts[used], total))],
            names=["cell", "n"])

    rows = docs.select("text").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells, n = rows["cell"].to_numpy(), rows["n"].to_numpy()
    total = max(int(n[cells < 0].sum()), 2)
    counts = np.zeros(CELLS)
    counts[cells[cells >= 0]] = n[cells >= 0]
    share = np.log(total / np.clip(counts, 1, total)) / np.log(total)
    return (1 + RARE * share).astype(np.float32)


def signatures(doc: np.ndarray, values: np.ndarray, weights: np.ndarray, docs: int) -> np.ndarray:
    """Band hashes of each document (0 for one without shingles)."""
    result = np.zeros((docs, BANDS), dtype=np.uint64)
    if not len(doc):
        return result
    begin = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    sizes = np.diff(np.append(begin, len(doc)))
    gamma = _gamma_quantiles().astype(np.float32)
    log_gamma = np.log(gamma)
    uniform = _GRID.astype(np.float32)
    log_weight = np.log(weights).astype(np.float32)
    seeds = fp.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    low = np.uint64(0xFFFF)
    spread = fp.mix(values + np.uint64(1))
    for k, seed in enumerate(seeds):
        x = spread * seed
        r, c = gamma[x >> np.uint64(48)], log_gamma[x >> np.uint64(32) & low]
        beta = uniform[x >> np.uint64(16) & low]
        step = np.floor(log_weight / r + beta)
        rank = c - r * (step - beta + 1)
        least = np.minimum.reduceat(rank, begin)
        chosen = np.flatnonzero(rank == np.repeat(least, sizes))
        chosen = chosen[np.append(True, doc[chosen[1:]] != doc[chosen[:-1]])]
        drawn = fp.mix(values[chosen] * np.uint64(0x9E3779B97F4A7C15) + step[chosen].astype(np.int64).view(np.uint64))
        band = result[doc[begin], k // ROWS]
        result[doc[begin], k // ROWS] = fp.mix(band * np.uint64(31) + drawn + np.uint64(k))
    return result


def _draw(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for t in fp.texts(batch, None, 2):
                doc, values, counts = shingles(t)
                bands = signatures(doc, values, counts * weights[_cell(values)], len(t.ids))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(row, len(t.ids)) for k in (0, 1)] + [lists.cast(pa.list_(pa.int64()))],
                    names=["text_id", "version", "bands"])
                row += len(t.ids)
    return run


def _keep_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as sorted 32-bit numbers, repeated by frequency."""
    for batch in batches:
        row = 0
        for t in fp.texts(batch, None, 1):
            doc, values, counts = shingles(t)
            flat = np.repeat(values.astype(np.uint32), counts)
            ends = np.cumsum(np.bincount(doc, counts, minlength=len(t.ids))).astype(np.int64)
            sets = [flat[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(t.ids)), pa.array(sets, pa.binary())], names=["text_id", "shingles"])
            row += len(t.ids)


def similarity(a: bytes, b: bytes, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets of shingles."""
    (x, n), (y, m) = (np.unique(np.frombuffer(s, np.uint32), return_counts=True) for s in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = (np.minimum(n[i], m[j]) * weights[x[i] >> np.uint32(14)]).sum()
    total = (n * weights[x >> np.uint32(14)]).sum() + (m * weights[y >> np.uint32(14)]).sum() - shared
    return float(shared / total) if total else 1.0


def _compare(weights: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [similarity(a.as_py(), b.as_py(), weights) >= least
                     for a, b in zip(batch.column("shingles"), batch.column("centre_shingles"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_id"), batch.column("centre"), pa.array(alike, pa.bool_())],
                names=["text_id", "centre", "alike"])
    return run


def _join_classes(weights: np.ndarray, least: float):
    """Links between the classes of some texts, from all pairs of texts in different classes.

    Each class is linked to the smallest one that it is connected with.
    """
    def run(rows: pa.Table) -> pa.Table:
        classes = rows["class_id"].to_numpy()
        _, kind, members = np.unique(classes, return_inverse=True, return_counts=True)
        # The largest class comes last, where it has nothing left to meet.
        order = np.lexsort((kind, members[kind]))
        classes, sets = classes[order], rows["shingles"].take(order)
        sets = [np.unique(np.frombuffer(s.as_buffer(), np.uint32), return_counts=True) for s in sets]
        begin = np.append(0, np.cumsum([len(values) for values, _ in sets]))
        values, at = np.unique(np.concatenate([values for values, _ in sets]), return_inverse=True)
        counts = np.concatenate([n for _, n in sets])
        each = weights[_cell(values.astype(np.uint64))].astype(np.float64)[at]
        sizes = np.add.reduceat(counts * each, begin[:-1])
        held, joined = np.zeros(len(values), dtype=np.int64), classes.copy()
        for i in range(len(sets) - 1):
            if (joined[i + 1:] == joined[i]).all():
                continue
            own, rest = slice(begin[i], begin[i + 1]), slice(begin[i + 1], None)
            held[at[own]] = counts[own]
            shared = np.add.reduceat(np.minimum(held[at[rest]], counts[rest]) * each[rest], begin[i + 1:-1] - begin[i + 1])
            held[at[own]] = 0
            alike = i + 1 + np.flatnonzero(shared >= least * (sizes[i] + sizes[i + 1:] - shared))
            for j in alike:
                if joined[j] != joined[i]:
                    joined[(joined == joined[i]) | (joined == joined[j])] = min(joined[i], joined[j])
        pairs = np.unique(np.stack([classes, joined], axis=1)[classes != joined], axis=0)
        return pa.table({"text_id": pairs[:, 0], "centre": pairs[:, 1]})
    return run


def _blocks(members: DataFrame) -> DataFrame:
    """``members`` (band, text_id, class_id), once for each pair of blocks in which a text meets others.

    The largest class of a band has blocks of its own, which do not meet each other.
    Bands of one class are left out.
    """
    bands = (members.groupBy("band", "class_id").agg(F.count("*").alias("n")).groupBy("band")
             .agg(F.max_by("class_id", F.struct("n", "class_id")).alias("main"),
                  F.ceil(F.max("n") / BLOCK).alias("first"), F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("others"))
             .where("others > 0"))
    main, draw = F.col("class_id") == F.col("main"), F.xxhash64("text_id")
    block = F.when(main, F.pmod(draw, "first")).otherwise(F.col("first") + F.pmod(draw, "others"))
    met = F.sequence(F.when(main, F.col("first")).otherwise(F.lit(0)), F.col("first") + F.col("others") - 1)
    return (members.join(bands, "band").withColumn("block", block).withColumn("other", F.explode(met))
            .where("block <> other").select(
                "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "text_id", "class_id"))


def similar_texts(docs: DataFrame, copies: DataFrame, least: float) -> DataFrame:
    """Links (text_id, centre) between different texts of at least ``least`` similarity.

    They connect all texts that share a band and are so similar, directly or through others.
    ``copies`` names the document that stands for each text of ``docs`` (doc_id,
    version, text): text_id and version.
    """
    weights = rarity(docs)
    docs = docs.select(F.col("doc_id").alias("text_id"), "version", "text")
    drawn = docs.mapInArrow(_draw(weights), "text_id long, version long, bands array<long>")
    drawn = drawn.join(copies, ["text_id", "version"], "left_semi")
    members = stored(drawn.select("text_id", F.explode("bands").alias("band")).where("band <> 0"), "bands")
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(crowded, "band"), "shared-bands")
    wanted = copies.join(members.select("text_id").distinct(), "text_id")
    sets = docs.join(wanted, ["text_id", "version"]).select("text_id", "text")
    sets = stored(sets.mapInArrow(_keep_shingles, "text_id long, shingles binary"), "shingles")

    few, many = members.where(F.col("n") <= SMALL_GROUP), members.where(F.col("n") > SMALL_GROUP)
    pairs = few.alias("a").join(few.alias("b"), (F.col("a.band") == F.col("b.band"))
                                & (F.col("a.text_id") > F.col("b.text_id"))).select(
        "a.text_id", F.col("b.text_id").alias("centre"))
    # The first centre is the text with the most company in all its bands: among noisy copies, the cleanest.
    company = members.groupBy("text_id").agg(F.sum("n").alias("company"))
    clean = many.join(company, "text_id").groupBy("band").agg(
        F.max_by("text_id", F.struct("company", F.xxhash64("text_id"))).alias("centre"))
    links = _alike(pairs.unionAll(many.join(clean, "band").select("text_id", "centre")), sets, weights, least)
    if many.isEmpty():
        return links
    # The second differs from band to band, so that a text that is still in another class meets several of its group.
    known = stored(_with_classes(many, links), "open-bands")
    drawn = known.groupBy("band").agg(F.min_by(F.struct(F.col("text_id").alias("centre"), F.col("class_id").alias("of")),
                                               F.xxhash64("text_id", "band")).alias("drawn"))
    pairs = known.join(drawn, "band").where("class_id <> drawn.of").select("text_id", "drawn.centre")
    links = links.unionAll(_alike(pairs, sets, weights, least))
    met = _blocks(stored(_with_classes(many, links), "open-bands")).join(sets, "text_id")
    further = met.groupBy("band", "low", "high").applyInArrow(_join_classes(weights, least), "text_id long, centre long")
    return links.unionAll(stored(further, "further-links"))


def _alike(pairs: DataFrame, sets: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Those of ``pairs`` (text_id, centre) whose shingles, in ``sets``, are at least ``least`` similar."""
    pairs = pairs.where("text_id <> centre").distinct().join(sets, "text_id").join(
        sets.select(F.col("text_id").alias("centre"), F.col("shingles").alias("centre_shingles")), "centre")
    judged = stored(pairs.mapInArrow(_compare(weights, least), "text_id long, centre long, alike boolean"), "links")
    return judged.where("alike").select("text_id", "centre")


def _with_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """Band, text_id and class_id of ``members``, with the classes that ``links`` make."""
    return members.join(connect(links), "text_id", "left").select(
        "band", "text_id", F.coalesce("class_id", "text_id").alias("class_id"))


def connect(links: DataFrame) -> DataFrame:
    """Connected components of links (text_id, centre): text_id and class_id, the smallest id in its component."""
    edges = stored(links.unionAll(links.select("centre", "text_id")).distinct(), "edges")
    labels = stored(edges.groupBy("text_id").agg(F.min("centre").alias("other"))
                    .select("text_id", F.least("text_id", "other").alias("class_id")), "classes")
    while True:
        # The smallest label next to each text, then the label of the text it names.
        near = (edges.join(labels.select(F.col("text_id").alias("centre"), "class_id"), "centre")
                .groupBy("text_id").agg(F.min("class_id").alias("near")))
        moved = labels.join(near, "text_id").select("text_id", F.col("class_id").alias("old"),
                                                    F.least("class_id", "near").alias("named"))
        names = labels.select(F.col("text_id").alias("named"), F.col("class_id").alias("further"))
        labels = stored(moved.join(names, "named").select(
            "text_id", F.least("named", "further").alias("class_id"), "old"), "classes")
        if labels.where("class_id <> old").isEmpty():
            return labels.select("text_id", "class_id")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Class of each document of ``docs`` (doc_id, text): doc_id, ``version`` and class_id.

    Documents are linked when the weighted Jaccard similarity of their
    shingles is at least ``least``, and linked documents share a class, named
    by its smallest doc_id.  ``version`` is the hash of the text.  A text of under
    five words is one shingle.  Rows without doc_id are left out, and null and empty
    texts are alone in their classes.
    """
    python_steps(docs)
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    full = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    # One row per different text, with the smallest doc_id that has it.
    copies = stored(full.groupBy("version").agg(F.min("doc_id").alias("text_id")), "versions")
    classes = connect(similar_texts(full, copies, least))
    known = copies.join(classes, "text_id", "left").select("version", F.coalesce("class_id", "text_id").alias("class_id"))
    return docs.select("doc_id", "version").join(known, "version", "left").select(
        "doc_id", "version", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one document of each class of near-duplicates.

    The one with the smallest doc_id stays, once if its row is repeated.  Rows without
    doc_id stay.
    """
    classes = stored(near_duplicates(docs, least), "near-duplicates")
    gone = classes.where("doc_id <> class_id").select(
        F.col("doc_id").alias("__id"), F.col("version").alias("__version")).distinct()
    marked = docs.withColumn("__text", F.xxhash64("text"))
    kept = marked.join(gone, (F.col("doc_id") == F.col("__id")) & (F.col("__text") == F.col("__version")), "left_anti")
    if not classes.groupBy("doc_id", "version").count().where("count > 1").isEmpty():
        named = F.col("doc_id").isNotNull()
        kept = kept.where(named).dropDuplicates(["doc_id", "__text"]).unionAll(kept.where(~named))
    return kept.drop("__text")
