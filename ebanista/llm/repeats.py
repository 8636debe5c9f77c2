"""Search for token windows that occur more than once in a corpus.

The suffixes that start at *anchors* stand for all others: every window of
``length`` tokens holds an anchor, and equal windows hold it at the same place
(see ``fingerprints``).  So the search sorts two of about ``length - gram``
suffixes, and deepens only where suffixes still agree:

1. suffixes are grouped by their first ``gram`` tokens; a suffix alone in its
   group cannot belong to a repeat and is dropped;
2. within a group, whole blocks of windows are compared, so that copies of a
   passage, however many, come down to one distinct block each;
3. only the first block of each kind, in groups of more than one kind, is
   taken apart into its single windows.

Every step is an aggregation that combines before its shuffle, followed by a
join in which Spark can split a large key, so neither a text with very many
copies nor a very common phrase gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebanista.llm import fingerprints as fp
from ebanista.llm.scratch import python_steps, stored

# A tokenizer gives the values and document offsets of the tokens of some texts.
Tokens = Callable[[fp.Texts], tuple[np.ndarray, np.ndarray]]


def byte_tokens(t: fp.Texts) -> tuple[np.ndarray, np.ndarray]:
    return fp.byte_values(t.data), t.offsets


def word_tokens(t: fp.Texts) -> tuple[np.ndarray, np.ndarray]:
    words = fp.split_words(t)
    return fp.word_values(t, words), words.offsets


def _find_blocks(tokens: Tokens, length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in fp.texts(batch):
                values, offsets = tokens(t)
                hashes = fp.Hashes(values)
                b = fp.blocks(hashes, offsets, length, gram)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.spans(b.anchor, b.anchor + gram).view(np.int64)),
                    pa.array(hashes.spans(b.first, b.last + length).view(np.int64)),
                    pa.array(t.ids[b.doc]),
                    pa.array((b.first - offsets[b.doc]).astype(np.int32)),
                    pa.array((b.last - b.first + 1).astype(np.int32)),
                ], names=["gram", "block", "doc_id", "first", "size"])
    return run


def _open_blocks(tokens: Tokens, length: int):
    """Single windows of the blocks listed in column ``open`` of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.is_valid(batch.column("open")))
            row = 0
            lists = batch.column("open")
            for t in fp.texts(batch):
                part = lists.slice(row, len(t.ids))
                row += len(t.ids)
                values, offsets = tokens(t)
                hashes = fp.Hashes(values)
                items, counts = part.flatten(), pa.compute.list_value_length(part).to_numpy()
                doc = np.repeat(np.arange(len(t.ids)), counts)
                first = items.field("first").to_numpy().astype(np.int64)
                at, block = fp.ranges(first, first + items.field("size").to_numpy() - 1)
                begin = at + offsets[doc[block]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(items.field("gram").to_numpy()[block]),
                    pa.array(hashes.spans(begin, begin + length).view(np.int64)),
                    pa.array(t.ids[doc[block]]),
                    pa.array(at.astype(np.int32)),
                ], names=["gram", "block", "doc_id", "first"])
    return run


def repeated_windows(docs: DataFrame, tokens: Tokens, length: int, gram: int,
                     keep_first: bool) -> DataFrame:
    """Each document of ``docs`` (doc_id, text, ...) with the windows to remove.

    Column ``spans`` lists runs of window starts: tokens first .. first + size +
    length - 2 of the document are covered.  With ``keep_first``, a window
    counts when it also starts in a document with a smaller doc_id; without,
    when it also starts anywhere else, the same document included.  ``spans``
    is null where nothing is repeated, where the text is null or shorter than
    a window, and where doc_id is null (such rows take no part).
    """
    assert 0 < gram <= length
    python_steps(docs)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = texts.mapInArrow(_find_blocks(tokens, length, gram),
                             "gram long, block long, doc_id long, first int, size int")
    groups = found.groupBy("gram").agg(
        F.count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high"),
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    shared = "first_doc < last_doc" if keep_first else "n > 1"
    groups = groups.where(shared).select("gram", "first_doc", (F.col("low") == F.col("high")).alias("alike"))
    found = stored(found.join(groups, "gram"), "suffix-groups")

    # Groups of one kind of block are settled; in the others each kind has a first block.
    mixed = found.where("not alike").drop("alike", "first_doc")
    kinds = mixed.groupBy("gram", "block").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("least"))
    mixed = mixed.join(kinds, ["gram", "block"])
    if keep_first:
        whole = (found.where("alike and doc_id > first_doc").select("doc_id", "first", "size")
                 .unionAll(mixed.where("doc_id > least.doc_id").select("doc_id", "first", "size")))
        opened = mixed.where("doc_id = least.doc_id")
    else:
        whole = (found.where("alike").select("doc_id", "first", "size")
                 .unionAll(mixed.where("n > 1").select("doc_id", "first", "size")))
        opened = mixed.where("doc_id = least.doc_id and first = least.first")
    opened = opened.groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "first", "size")).alias("open"))

    # Both joins below read the same shuffled documents.
    windows = _with_lists(docs, opened).mapInArrow(
        _open_blocks(tokens, length), "gram long, block long, doc_id long, first int")
    counted = windows.groupBy("gram", "block").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    counted = counted.where(shared).drop("n", "last_doc")
    single = windows.join(counted, ["gram", "block"])
    if keep_first:
        single = single.where("doc_id > first_doc")
    spans = (whole.unionAll(single.select("doc_id", "first", F.lit(1).alias("size")))
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "size")).alias("spans")))
    return _with_lists(docs, spans)


def _with_lists(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """``docs`` with the list column of ``lists``, which has one row per doc_id at most."""
    column = lists.columns[-1]
    lists = lists.select(F.col("doc_id").alias("__id"), column).hint("shuffle_hash")
    return docs.join(lists, docs["doc_id"] == lists["__id"], "left").drop("__id")



def covered_tokens(spans: pa.StructArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint runs first..last - 1 of the tokens that one document's ``spans`` cover."""
    first = spans.field("first").to_numpy().astype(np.int64)
    return fp.merge_spans(first, first + spans.field("size").to_numpy() + length - 1)
