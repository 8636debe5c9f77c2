"""Pack documents into token sequences that all have the same mix of sources.

The sources take turns as in deficit round-robin.  In each round a source is
credited with its part of one sequence, and it sends its next piece as soon as its
credit covers it; what is left is carried to the next round.  A queue's credit after
r rounds is r times its part, and what it has sent by then is a running total
of its tokens.  So the round in which a piece is sent follows from its place in
its queue alone, wherever the piece is stored, and deficits pass from sequence to
sequence and from partition to partition without any machine going through
them in order.  The pieces in the order sent are one stream of tokens, and each
``length`` tokens of it are a sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebanista.llm.scratch import python_steps, stored
from ebanista.llm.vocabularies import WordIds

# Documents, and rounds, whose tokens are added up in one window.
DOCUMENTS, ROUNDS = 10_000, 4_096
_encoders: dict[str, WordIds] = {}


def encode(docs: DataFrame, spec: str, end: int) -> DataFrame:
    """Token ids of ``docs`` (doc_id, source, text), ``end`` last: doc_id, source, n, ids and their width in bytes."""
    kinds = dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if spec not in _encoders:
            _encoders[spec] = WordIds(spec)
        encoder = _encoders[spec]
        last = end.to_bytes(encoder.width, "little")
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                ids = [found + last for found in encoder.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"),
                     pa.array([len(x) // encoder.width for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([encoder.width] * len(ids), pa.int32())], names=["doc_id", "source", "n", "ids", "width"])

    return docs.select("doc_id", "source", "text").mapInArrow(
        run, f"doc_id {kinds['doc_id']}, source {kinds['source']}, n long, ids binary, width int")


def with_total_before(rows: DataFrame, size: str, keys: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with column ``name``: the sum of ``size`` over all rows ahead of each, among those with its ``keys``.

    Rows are ordered by ``bucket`` and then by ``order``.  Only the totals of
    buckets are added up in one window; rows are, bucket by bucket.
    """
    rows = rows.withColumn("__bucket", bucket)
    ahead = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "__bucket").agg(F.sum(size).alias("__total"))
    totals = stored(totals.select(
        *[F.col(key).alias(f"__{key}") for key in keys], F.col("__bucket").alias("__of"),
        F.coalesce(F.sum("__total").over(ahead), F.lit(0).cast("long")).alias("__ahead")), "bucket-totals")
    same = F.col("__bucket") == F.col("__of")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"__{key}"))
    inside = Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(totals, same).withColumn(name, F.col("__ahead") + F.sum(size).over(inside) - F.col(size))
            .drop("__bucket", "__of", "__ahead", *[f"__{key}" for key in keys]))


def schedule(encoded: DataFrame, weights: DataFrame | None, length: int, turn: int) -> DataFrame:
    """Place in the stream of every piece: row, source, start, size and at (tokens of the stream before it).

    ``encoded`` has row (unique), doc_id, source and n, the tokens of each document.
    """
    sizes = encoded.groupBy("source").agg(F.sum("n").alias("tokens"), F.count("*").alias("documents"))
    share = F.col("tokens") / F.sum("tokens").over(Window.partitionBy())
    if weights is not None:
        given = weights.select(F.col("source").alias("__source"), F.col("weight").cast("double").alias("__weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("__source")), "left")
        share = F.when(F.col("__weight") > 0, F.col("__weight")).otherwise(share)
    queues = stored(sizes.select("source", "documents", share.alias("weight")), "queues")
    part = F.lit(length) * F.col("weight") / F.sum("weight").over(Window.partitionBy())
    queues = queues.select(F.col("source").alias("__queue"), "documents", part.alias("part"))

    # Documents stand in their source's queue in the order of a hash.
    place = F.xxhash64("doc_id").cast("double") / F.lit(2.0 ** 64) + 0.5
    queued = (encoded.select("row", "doc_id", "source", "n")
              .join(queues, F.col("source").eqNullSafe(F.col("__queue"))).withColumn("place", place))
    queued = with_total_before(queued, "n", ["source"], F.floor(F.col("place") * F.ceil(F.col("documents") / DOCUMENTS)),
                               ["place", "doc_id", "row"], "before")
    queued = queued.withColumn("turn", F.greatest(F.ceil("part"), F.lit(turn)).cast("long"))
    turns = queued.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.col("turn"))))
    size = F.least("turn", F.col("n") - F.col("start"))
    sent = turns.select("row", "source", "start", size.alias("size"), (F.col("before") + F.col("start")).alias("queued"),
                        F.ceil((F.col("before") + F.col("start") + size) / F.col("part")).alias("round"))
    sent = stored(sent, "turns")
    return with_total_before(sent, "size", [], F.floor(F.col("round") / ROUNDS), ["round", "source", "queued"], "at")


def pack(docs: DataFrame, tokenizer: str, end: int, weights: DataFrame | None = None, length: int = 4096,
         turn: int = 256) -> DataFrame:
    """Pieces of the token sequences that hold all of ``docs`` (doc_id, source, text, ...).

    ``tokenizer`` is the path of a JSON file of the ``tokenizers`` library, of a
    kind that drops white space, and ``end`` the id put after every document; a null or empty
    text has only that.  ``weights`` (source, weight) sets the mix of the
    sequences; a source that is not in it, or without a positive weight there, counts with
    its share of all tokens, and so do all without ``weights``, which gives every
    sequence the mix of the whole corpus.  Once a source is used up, the others fill
    the sequences by their weights.  A null source is a source of its own.

    A document is sent in pieces as large as its source's part of a sequence, or of ``turn``
    tokens if that is more, and is also cut where a sequence is full.  So each source's
    tokens in a sequence differ from its part by about one such piece.  Every sequence but the
    last has ``length`` tokens.  Returns
    doc_id, source, start (tokens of the document before the piece), length, ids (the
    piece's ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id
    and offset (of the piece in its sequence).  Repeated rows are separate documents.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    encoded = encode(python_steps(docs), spec, end).withColumn("row", F.monotonically_increasing_id())
    encoded = stored(encoded, "token-ids")
    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("size") - 1) / length)
    cut = (schedule(encoded, weights, length, turn).withColumn("sequence_id", F.explode(F.sequence(first, last)))
           .withColumn("from", F.greatest(F.col("at"), F.col("sequence_id") * length))
           .withColumn("to", F.least(F.col("at") + F.col("size"), (F.col("sequence_id") + 1) * length)))
    pieces = cut.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        (F.col("start") + F.col("from") - F.col("at")).alias("start"), (F.col("to") - F.col("from")).alias("length"),
        "sequence_id", (F.col("from") - F.col("sequence_id") * length).alias("offset")))).alias("pieces"))
    kinds = dict(docs.dtypes)
    return encoded.join(pieces, "row").mapInArrow(
        _cut, f"doc_id {kinds['doc_id']}, source {kinds['source']}, start long, length long, ids binary, "
              "doc_tokens long, sequence_id long, offset long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each piece with its ids; pieces that follow each other in a sequence become one."""
    for batch in (whole.slice(i, 1024) for whole in batches for i in range(0, whole.num_rows, 1024)):
        owner, found, ids = [], [], []
        for i, (tokens, width, pieces) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ids", "width", "pieces")))):
            tokens = np.frombuffer(tokens, f"<u{width}").astype("<u4")
            joined = []
            for piece in pieces:
                last = joined[-1] if joined else None
                if last and (last["sequence_id"], last["offset"] + last["length"]) == (piece["sequence_id"], piece["offset"]):
                    last["length"] += piece["length"]
                else:
                    joined.append(piece)
            owner += [i] * len(joined)
            found += joined
            ids += [tokens[p["start"]:p["start"] + p["length"]].tobytes() for p in joined]
        columns = {name: pa.array([p[name] for p in found], pa.int64()) for name in ("start", "length", "sequence_id", "offset")}
        docs = batch.take(pa.array(owner, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [docs.column("doc_id"), docs.column("source"), columns["start"], columns["length"], pa.array(ids, pa.binary()),
             docs.column("n"), columns["sequence_id"], columns["offset"]],
            names=["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
