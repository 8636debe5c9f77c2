"""Removal of every byte string that occurs more than once in a corpus.

Suffixes are ordered by a radix sort that starts with the most significant
digit and goes no deeper than the threshold.  Each pass compares one more
digit, a stretch of bytes, among the suffixes that were still equal, and drops
those that stand alone.  Suffixes that are equal after the last pass start the
same window, so the groups that remain are exactly the repeated windows.
``repeats`` has the passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebanista.llm import fingerprints as fp
from ebanista.llm.repeats import byte_tokens, covered_tokens, repeated_windows


def remove_repeated_bytes(docs: DataFrame, window: int = 400, digit: int = 273) -> DataFrame:
    """What is left of each document of ``docs`` (doc_id, text, ...) without repeated bytes.

    A byte of the UTF-8 text goes when a string of ``window`` bytes around it
    also starts anywhere else in the corpus, the same document included; all
    copies go.  Strings never cross documents.  Returns doc_id, ``kept``
    (binary: the bytes left, since a cut can split a character), ``n_bytes`` and
    ``removed``, the maximal removed runs as structs of first byte and size.
    A null text is empty.  ``digit`` is the number of bytes compared in the
    first pass and never changes the result.  A row without doc_id is kept
    whole and takes no part.
    """
    docs = docs.select("doc_id", "text")
    kinds = dict(docs.dtypes)
    schema = (f"doc_id {kinds['doc_id']}, kept binary, n_bytes long, "
              "removed array<struct<first:long,size:long>>")
    run = pa.struct([("first", pa.int64()), ("size", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            row = 0
            for t in fp.texts(batch):
                kept, runs, sizes = [], [], []
                for i in range(len(t.ids)):
                    data = t.data[t.offsets[i]:t.offsets[i + 1]]
                    first = last = np.zeros(0, dtype=np.int64)
                    if spans[row + i].is_valid:
                        first, last = covered_tokens(spans[row + i].values, window)
                    cuts = np.concatenate([[0], np.stack([first, last], 1).ravel(), [len(data)]])
                    kept.append(b"".join(data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])))
                    runs.append([{"first": a, "size": b - a} for a, b in zip(first.tolist(), last.tolist())])
                    sizes.append(len(data))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(t.ids)), pa.array(kept, pa.binary()),
                    pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run))],
                    names=["doc_id", "kept", "n_bytes", "removed"])
                row += len(t.ids)

    return repeated_windows(docs, byte_tokens, window, digit, keep_first=False).mapInArrow(cut, schema)
