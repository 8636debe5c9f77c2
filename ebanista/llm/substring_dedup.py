"""Removal of long passages that repeat text of an earlier document.

The suffixes of all texts are split by their prefixes, and every group with
one prefix is a subtree of the corpus's suffix tree.  A node deeper than the
threshold is a passage that occurs in several places: a repeat.  Prefixes are
of variable length: a suffix is cut after the first anchor in its threshold
window, so common openings get longer prefixes and groups stay small.  Nodes are
named by the fingerprint of their path instead of by pointers, which lets
Spark keep the tree as rows; ``repeats`` has the details.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ebanista.llm import fingerprints as fp
from ebanista.llm.repeats import covered_tokens, repeated_windows, word_tokens


def remove_repeated_passages(docs: DataFrame, window: int = 50, prefix: int = 21) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages that an earlier document has.

    A word (a run of characters other than ASCII white space) goes when a window of ``window``
    consecutive words around it also starts in a document with a smaller
    doc_id.  Windows are judged on the input, so what one removal leaves does
    not decide another.  The result has the columns of ``docs``, with ``text``
    shortened, and ``n_words`` and ``n_removed`` (words before, and removed;
    columns of these names in ``docs`` are replaced).  A removed run goes with
    the white space after it; other texts stay as they are, null ones too.

    ``prefix`` is the least number of words by which suffixes are split; it
    trades rows for the windows compared one by one, and never changes the
    result.  Rows repeated under one doc_id are one document to this rule.
    A row without doc_id is kept whole and takes no part.
    """
    docs = docs.drop("n_words", "n_removed")
    schema = T.StructType(docs.schema.fields + [
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    width, id_at, text_at = len(docs.columns), docs.columns.index("doc_id"), docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = batch.column("spans"), batch.column(text_at)
            n_words, n_removed, changed = [], [], {}
            row = 0
            for t in fp.texts(batch, id_at, text_at):
                words = fp.split_words(t)
                counts = np.diff(words.offsets)
                removed = np.zeros(len(counts), dtype=np.int64)
                for i in np.flatnonzero(spans.slice(row, len(counts)).is_valid().to_numpy(zero_copy_only=False)):
                    first, last = covered_tokens(spans[row + i].values, window)
                    removed[i] = (last - first).sum()
                    # Byte positions of the document, of its words and of its end.
                    begin, end = t.offsets[i], t.offsets[i + 1]
                    starts = np.append(words.first[words.offsets[i]:words.offsets[i + 1]], end)
                    cuts = np.concatenate([[begin], np.stack([starts[first], starts[last]], 1).ravel(), [end]])
                    raw = t.data
                    changed[row + i] = b"".join(
                        raw[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode("utf-8")
                n_words.append(counts)
                n_removed.append(removed)
                row += len(counts)
            if changed:
                mask = np.zeros(len(texts), dtype=bool)
                mask[list(changed)] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(
                    [changed[i] for i in sorted(changed)], texts.type))
            columns = [texts if i == text_at else batch.column(i) for i in range(width)]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(np.concatenate(n_words or [[]]).astype(np.int64)),
                           pa.array(np.concatenate(n_removed or [[]]).astype(np.int64))],
                names=schema.names)

    # The search adds columns of its own; the schema gives these back their names.
    docs = docs.withColumnsRenamed({"spans": "__own_spans", "open": "__own_open"})
    return repeated_windows(docs, word_tokens, window, prefix, keep_first=True).mapInArrow(cut, schema)
