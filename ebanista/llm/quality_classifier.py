"""Classify documents as clean, junk or toxic without a hand-labelled corpus.

Several simple labellers vote on every document.  They overlap and err, each
in its own way, so expectation-maximisation estimates how often each one
fires on documents of its own kind and on others, from the counts of all
combinations of votes.  That gives every document a probability for each kind.
A linear scorer over hashed words and shapes is then trained on these
probabilities, and judges all documents by everything it has learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebanista.llm import fingerprints as fp
from ebanista.llm.scratch import python_steps

# Buckets for hashed words; shapes take the numbers after them.
BUCKETS = 1 << 17
# Steps by which a measure of shape becomes a feature.
LEVELS = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7])
# Labellers of junk: measure and least value.
JUNK_VOTES = ((0, 0.15), (1, 0.2), (2, 0.6), (3, 0.3), (4, 0.3))
KINDS = ("clean", "junk", "toxic")
# A feature counts when it is this much likelier (log) among junk or toxic documents,
# with PRIOR expected documents added to both sides, and when its count is this many
# standard deviations above what clean documents let expect.
LEAST_WEIGHT, PRIOR, DEVIATIONS = 2.0, 0.5, 5.0
# Different terms of toxic text that make a labeller fire: one alone can be chance.
LEAST_TERMS = 2


def _flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(characters)] = True
    return flags


_UPPER, _LETTERS = _flags(bytes(range(65, 91))), _flags(bytes(range(65, 91)) + bytes(range(97, 123)))
_SYMBOLS, _SHOUTS = _flags(b"#*$%&|<>{}[]=~^\\@+_"), _flags(b"!?")
_NOT_TERMS = ~(_LETTERS | (np.arange(256) >= 128))
_LOWER = np.arange(256, dtype=np.uint8) + 32 * _UPPER.astype(np.uint8)


def _distinct(keys: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Number of distinct keys of each document."""
    own = np.unique(fp.mix(keys + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return np.bincount(doc[own], minlength=docs)


def features(t: fp.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of shape per document, and its features: document and bucket of each, without repeats."""
    docs = len(t.ids)

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[t.data])])
        return sums[t.offsets[1:]] - sums[t.offsets[:-1]]

    words = fp.split_words(t)
    n = np.maximum(np.diff(words.offsets), 1)
    marks = np.concatenate([[0], np.cumsum(_SYMBOLS[t.data])])
    owner = np.repeat(np.arange(docs), np.diff(words.offsets))
    marked = np.bincount(owner[marks[words.last] > marks[words.first]], minlength=docs)

    lower = t._replace(data=_LOWER[t.data])
    terms = fp.split_words(lower, _NOT_TERMS)
    values = fp.word_values(lower, terms)
    doc = np.repeat(np.arange(docs), np.diff(terms.offsets))
    triples = fp.Hashes(values).grams(3)
    inside = doc[:len(triples)] == doc[2:2 + len(triples)]
    of = doc[:len(triples)][inside]
    total = np.bincount(of, minlength=docs)
    repeated = 1 - _distinct(triples[inside], of, docs) / np.maximum(total, 1)
    repeated[total < 10] = 0
    shape = np.stack([
        count(_SYMBOLS) / n / 3, marked / n, count(_UPPER) / np.maximum(count(_LETTERS), 1) * (n >= 10),
        count(_SHOUTS) / n, repeated], axis=1)
    bucket = (values >> np.uint64(64 - 17)).astype(np.int64)
    pairs = np.unique(doc * BUCKETS + bucket)
    steps = np.searchsorted(LEVELS, shape) + np.arange(shape.shape[1]) * (len(LEVELS) + 1) + BUCKETS
    return shape, np.concatenate([pairs // BUCKETS, np.repeat(np.arange(docs), shape.shape[1])]), \
        np.concatenate([pairs % BUCKETS, steps.ravel()])


SIZE = BUCKETS + 5 * (len(LEVELS) + 1)


def votes(shape: np.ndarray, doc: np.ndarray, bucket: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Votes of all labellers on each document as the bits of a number.

    ``terms`` has a column of flags per bucket for each labeller of toxic text,
    which fires on a document with LEAST_TERMS of its terms.
    """
    result = np.zeros(len(shape), dtype=np.int64)
    for bit, (measure, least) in enumerate(JUNK_VOTES):
        result |= (shape[:, measure] >= least).astype(np.int64) << bit
    for k in range(terms.shape[1]):
        hits = np.bincount(doc[terms[bucket, k]], minlength=len(shape)) >= LEAST_TERMS
        result |= hits.astype(np.int64) << (len(JUNK_VOTES) + k)
    return result


def estimate_kinds(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of each kind for each combination of votes, by expectation-maximisation.

    A labeller has one firing rate on its own kind and another on the rest.
    """
    own = np.array([1] * len(JUNK_VOTES) + [2] * 2)
    fired = (patterns[:, None] >> np.arange(len(own))) & 1
    prior = np.array([0.8, 0.1, 0.1])
    hit, miss = np.full(len(own), 0.5), np.full(len(own), 0.01)
    for _ in range(rounds):
        rate = np.where(np.arange(3)[:, None] == own, hit, miss)
        log = fired @ np.log(rate).T + (1 - fired) @ np.log(1 - rate).T + np.log(prior)
        share = np.exp(log - log.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        weight = share * counts[:, None]
        total = weight.sum(axis=0)
        prior = (total + 1) / (total.sum() + 3)
        firing = weight.T @ fired
        of_own = firing[own, np.arange(len(own))]
        hit = np.clip((of_own + 1) / (total[own] + 2), 0.05, 0.99)
        # Labellers are better than chance: they fire on few documents of other kinds.
        miss = np.clip((firing.sum(axis=0) - of_own + 0.01) / (total.sum() - total[own] + 1), 1e-6, 0.05)
    return share


def _counts(df: DataFrame, function, names: str) -> np.ndarray:
    """Sum of the count columns per bucket; the table has a fixed size."""
    columns = names.split()
    out = df.mapInArrow(function, "bucket int, " + ", ".join(f"{c} double" for c in columns))
    rows = out.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    table = np.zeros((SIZE, len(columns)))
    table[rows["bucket"].to_numpy()] = rows[columns].to_numpy()
    return table


def _emit(table: np.ndarray, columns: list[str]) -> pa.RecordBatch:
    used = np.flatnonzero(table.any(axis=1))
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32))] + [pa.array(table[used, k]) for k in range(len(columns))],
        names=["bucket", *columns])


def _weights(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Log of found over expected documents with each feature; 0 where the excess may be chance."""
    weights = np.log((found + PRIOR) / (expected + PRIOR))
    sure = found - expected >= DEVIATIONS * np.sqrt(expected + 1)
    return np.where(sure & (weights >= LEAST_WEIGHT), weights, 0.0)


def toxic_terms(docs: DataFrame, labels: DataFrame, labelled_rows: int) -> np.ndarray:
    """Terms typical of toxic documents, learned twice, from separate halves of the labelled ones.

    At most ``labelled_rows`` labels, chosen by a hash of doc_id, are used.
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy(F.col("doc_id").alias("__id")).agg(F.max("toxic").alias("__toxic"))
             .orderBy(F.xxhash64("__id"), "__id").limit(labelled_rows))
    known = docs.join(F.broadcast(known), docs["doc_id"] == F.col("__id")).select(
        F.pmod(F.xxhash64("text"), F.lit(2)).cast("long").alias("half"), "text", F.col("__toxic").cast("int"))
    known = known.dropDuplicates(["text"])
    columns = ["clean0", "clean1", "toxic0", "toxic1"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((SIZE, 4))
        for batch in batches:
            toxic, row = batch.column(2).to_numpy(), 0
            for t in fp.texts(batch):
                _, doc, bucket = features(t)
                side = t.ids + 2 * (toxic[row:row + len(t.ids)] > 0)
                row += len(t.ids)
                np.add.at(table, (bucket, side[doc]), 1)
        yield _emit(table, columns)

    table = _counts(known, run, " ".join(columns))
    # Every document has exactly one level of the first shape.
    sums = table[BUCKETS:BUCKETS + len(LEVELS) + 1].sum(axis=0)
    terms = np.zeros((SIZE, 2), dtype=bool)
    for half in (0, 1):
        clean, toxic = table[:BUCKETS, half], table[:BUCKETS, 2 + half]
        terms[:BUCKETS, half] = _weights(toxic, clean * sums[2 + half] / max(sums[half], 1)) > 0
    return terms


def learn(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features for junk and toxic text, and the log-odds to start from.

    The counts behind them cover all documents.
    """
    python_steps(docs)
    texts = docs.select("text")
    terms = toxic_terms(docs, labels, labelled_rows)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((SIZE, 1))
        for batch in batches:
            for t in fp.texts(batch, None, 0):
                np.add.at(table, (votes(*features(t), terms), 0), 1)
        yield _emit(table, ["n"])

    seen = _counts(texts, vote, "n")[:, 0]
    patterns = np.flatnonzero(seen)
    kinds = np.zeros((1 << (len(JUNK_VOTES) + 2), 3))
    kinds[patterns] = estimate_kinds(patterns, seen[patterns])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((SIZE, 3))
        for batch in batches:
            for t in fp.texts(batch, None, 0):
                shape, doc, bucket = features(t)
                share = kinds[votes(shape, doc, bucket, terms)]
                for k in range(3):
                    table[:, k] += np.bincount(bucket, share[doc, k], minlength=SIZE)
        yield _emit(table, list(KINDS))

    table = _counts(texts, count, " ".join(KINDS))
    total = table[BUCKETS:BUCKETS + len(LEVELS) + 1].sum(axis=0) + 1
    expected = table[:, :1] * (total[1:] / total[0])
    return _weights(table[:, 1:], expected), np.log(total[1:] / total[0])


def classify(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000,
             most_junk: float = 0.0, most_toxic: float = 4.0) -> DataFrame:
    """``docs`` (doc_id, text, ...) with junk, toxic (log-odds against clean) and kept.

    A document is kept when neither log-odds is above its limit.  ``labels`` (doc_id,
    toxic) only teaches the words of toxic text; at most ``labelled_rows`` of
    them are read.  Null and empty texts show no sign of either and are kept.
    Columns of the added names are replaced.
    """
    docs = docs.drop("junk", "toxic", "kept")
    weights, start = learn(docs, labels, labelled_rows)
    limits = np.array([most_junk, most_toxic])
    text_at = docs.columns.index("text")
    names = [*docs.columns, "junk", "toxic", "kept"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, 2))]
            for t in fp.texts(batch, None, text_at):
                _, doc, bucket = features(t)
                parts.append(start + np.stack(
                    [np.bincount(doc, weights[bucket, k], minlength=len(t.ids)) for k in (0, 1)], axis=1))
            odds = np.concatenate(parts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(odds[:, 0]), pa.array(odds[:, 1]), pa.array((odds <= limits).all(axis=1))],
                names=names)

    schema = docs.withColumns({"junk": F.lit(0.0), "toxic": F.lit(0.0), "kept": F.lit(True)}).schema
    return docs.mapInArrow(score, schema)
