"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers encode whole texts.  Where a token of each ends at the same byte and
the next tokens both begin with a space, the text is cut; these anchors leave
windows of a few token ids.  The same windows come up again and again, so the
alignment of a window is worked out once and remembered under its two tuples of ids.

How often two ids meet is counted over all documents.  Each part of the corpus, some
megabytes of text, then gets the counts of its own pairs, so no machine needs them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebanista.llm import fingerprints as fp
from ebanista.llm.scratch import python_steps, stored
from ebanista.llm.vocabularies import SPLIT, byte_level_ranks, piece_bytes

# Windows that one Python worker remembers.
REMEMBERED = 200_000
# Text whose documents get their counts together.
PART_BYTES = 8 << 20
# A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 32
SECOND = 1 << 31
_aligners: dict[int, "Aligner"] = {}


class Aligner(dict):
    """Number of each window in lists of what is known of windows.

    A window is its ids under the first tokenizer, then those under the second plus ``SECOND``, as 32-bit integers.
    """

    def __init__(self, first: str, second: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        ranks = byte_level_ranks(first)
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.tokens = tokens, piece_bytes(self.second)
        self.lengths = [np.array([len(token) for token in side]) for side in self.tokens]
        self.names = np.array([str(i) for i in range(max(map(len, self.tokens)))], dtype=object)
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in self.tokens]
        self.forget()

    def forget(self) -> None:
        self.clear()
        # The pairs of window w are those from ends[w] to ends[w + 1].
        self.texts, self.groups, self.pairs, self.ends = [], *(np.zeros(n, np.int64) for n in (0, 0, 1))

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of the text after one space; none for null, empty, and where a tokenizer does not give the bytes back."""
        if not text:
            return [], []
        whole = (" " + text).encode()
        ids = self.first.encode_ordinary(" " + text), self.second.encode(text)
        if any(b"".join(map(tokens.__getitem__, side)) != whole for tokens, side in zip(self.tokens, ids)):
            return [], []
        return ids

    def learn(self, windows: list[bytes]) -> None:
        """Align new windows, all at once: their bytes are counted on from one to the next."""
        ids = np.frombuffer(b"".join(windows), np.uint32)
        window = np.repeat(np.arange(len(windows)), np.fromiter(map(len, windows), np.int64, len(windows)) // 4)
        window = window[ids < SECOND]
        ids = [ids[ids < SECOND].astype(np.int64), ids[ids >= SECOND].astype(np.int64) - SECOND]
        ends = [np.cumsum(self.lengths[k][ids[k]]) for k in (0, 1)]
        begins = [end - self.lengths[k][ids[k]] for k, end in enumerate(ends)]
        cuts = np.intersect1d(ends[0], ends[1], assume_unique=True)
        group = [np.searchsorted(cuts, end) for end in ends]
        closed = window[np.searchsorted(ends[0], cuts)]

        # The ids of a group are written one side after the other, each with what follows it.
        closing = np.where(np.append(closed[1:] != closed[:-1], True), "\n", ";").astype(object)
        places = (np.arange(len(ids[0])) + np.searchsorted(group[1], group[0]),
                  np.arange(len(ids[1])) + np.searchsorted(group[0], group[1], side="right"))
        written = np.full(2 * (len(ids[0]) + len(ids[1])), ",", dtype=object)
        for k, last in ((0, "|"), (1, closing)):
            written[2 * places[k]] = self.names[ids[k]]
            written[2 * places[k][np.searchsorted(ends[k], cuts)] + 1] = last
        self.texts += "".join(written.tolist()).split("\n")[:-1]
        self.groups = np.concatenate([self.groups, np.bincount(closed, minlength=len(windows))])

        # Tokens overlap when each begins before the other ends.
        at, owner = fp.ranges(np.searchsorted(ends[1], begins[0], side="right"), np.searchsorted(begins[1], ends[0]) - 1)
        offsets = np.searchsorted(window[owner], np.arange(1, len(windows) + 1))
        self.ends = np.concatenate([self.ends, self.ends[-1] + offsets])
        self.pairs = np.concatenate([self.pairs, ids[0][owner] * PAIR + ids[1][at]])
        self.update(zip(windows, range(len(self), len(self.texts))))

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """Columns n_a, n_b, n_groups, n_links, groups, pairs and times of some texts."""
        if len(self) > REMEMBERED:
            self.forget()
        encoded = [self.encode(text) for text in texts]
        sides, counts, starts, spaced = [], [], [], []
        for k in (0, 1):
            counts.append(np.array([len(ids[k]) for ids in encoded], dtype=np.int64))
            ids = np.concatenate([np.array(ids[k], dtype=np.uint32) for ids in encoded])
            sides.append(ids)
            # Byte positions run on over all texts, which are equally long under both tokenizers.
            starts.append(np.cumsum(self.lengths[k][ids]) - self.lengths[k][ids])
            spaced.append(self.spaced[k][ids])
            spaced[k][(np.cumsum(counts[k]) - counts[k])[counts[k] > 0]] = True
        anchors = np.intersect1d(starts[0][spaced[0]], starts[1][spaced[1]], assume_unique=True)
        cuts = [(4 * np.append(np.searchsorted(s, anchors), len(s))).tolist() for s in starts]
        a, b = sides[0].tobytes(), (sides[1] + np.uint32(SECOND)).tobytes()
        windows = [a[i:k] + b[j:m] for i, k, j, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        if new := list(set(windows) - self.keys()):
            self.learn(new)
        windows = np.fromiter(map(self.__getitem__, windows), np.int64, len(windows))
        first = np.searchsorted(anchors, np.append(starts[0], np.iinfo(np.int64).max)[np.append(0, np.cumsum(counts[0]))])
        doc = np.repeat(np.arange(len(texts)), np.diff(first))
        at, owner = fp.ranges(self.ends[windows], self.ends[windows + 1] - 1)
        links, owner = self.pairs[at], doc[owner]
        kinds, kind = np.unique(links, return_inverse=True)
        distinct, times = np.unique(owner * max(len(kinds), 1) + kind, return_counts=True)
        owner_of = distinct // max(len(kinds), 1)
        names = windows.tolist()
        offsets = pa.array(np.searchsorted(owner_of, np.arange(len(texts) + 1)), pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array(counts[0]), pa.array(counts[1]),
            pa.array(np.bincount(doc, self.groups[windows], len(texts)).astype(np.int64)),
            pa.array(np.bincount(owner, minlength=len(texts)).astype(np.int64)),
            pa.array([";".join(map(self.texts.__getitem__, names[i:k])) for i, k in zip(first, first[1:])], pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(kinds[distinct % max(len(kinds), 1)], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())),
        ], names=[name for name, _ in COLUMNS[:-1]])


COLUMNS = [("n_a", T.LongType()), ("n_b", T.LongType()), ("n_groups", T.LongType()), ("n_links", T.LongType()),
           ("groups", T.StringType()), ("pairs", T.ArrayType(T.LongType())), ("times", T.ArrayType(T.LongType())),
           ("part", T.LongType())]


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """``docs`` (text, ...) with the alignment of the tokens that two tokenizers make of each text.

    ``first`` is the path of a byte-level vocabulary (JSON), ``second`` that of a sentencepiece
    model with byte fallback.  Both see the text after one space, and names of special tokens
    in it are plain text.  Adds

    - n_a and n_b: tokens under each;
    - groups: ids between two bytes at which tokens of both end, in the form
      ``a1,a2|b1;a3|b2,b3``, and n_groups, their number;
    - n_links: pairs of one token of each with bytes in common; pairs: the different pairs of
      ids among them, as ``a * 2**32 + b``, ascending; times: how often each occurs;
    - part: the same for some documents that are stored together.

    A null or empty text has no tokens, nor has one that a tokenizer does not
    give back byte by byte.  Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop(*[name for name, _ in COLUMNS])
    with open(first, encoding="utf-8") as file:
        spec = file.read()
    with open(second, "rb") as file:
        model = file.read()
    key, at = hash((spec, model)), docs.columns.index("text")
    schema = T.StructType(docs.schema.fields + [T.StructField(*column) for column in COLUMNS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _aligners:
            _aligners[key] = Aligner(spec, model)
        size, task = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256)
                found = _aligners[key].align(rows.column(at).to_pylist())
                part = pa.array([task + size // PART_BYTES] * rows.num_rows, pa.int64())
                size += rows.column(at).nbytes
                yield pa.RecordBatch.from_arrays([*rows.columns, *found.columns, part], names=schema.names)

    return python_steps(docs).mapInArrow(run, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum, from how many documents have each pair of ids linked.

    ``aligned`` is what ``align_tokens`` returns, perhaps with other columns; pairs, times and part are
    left out of the result.  count_sum adds up that number of documents over all links of a
    document, and n_best counts the links whose pair has the highest number among all pairs
    with the same first id.
    """
    aligned = stored(aligned.drop("n_best", "count_sum"), "aligned-tokens")
    present = stored(aligned.select("part", F.explode("pairs").alias("pair")).groupBy("part", "pair")
                     .agg(F.count("*").alias("n")), "pairs-by-part")
    highest = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = stored(present.groupBy("pair").agg(F.sum("n").alias("docs"))
                    .select("pair", "docs", (F.col("docs") == highest).alias("best")), "pair-counts")
    known = present.select("part", "pair").join(totals, "pair")
    kept = [field for field in aligned.schema.fields if field.name not in ("pairs", "times", "part")]
    schema = T.StructType(kept + [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def rate(docs: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        pairs, number, best = (counts[c].to_numpy()[order] for c in ("pair", "docs", "best"))
        found = np.searchsorted(pairs, pc.list_flatten(docs["pairs"]).to_numpy())
        times = pc.list_flatten(docs["times"]).to_numpy()
        ends = np.append(0, np.cumsum(pc.list_value_length(docs["pairs"]).to_numpy()))
        for name, value in (("n_best", times * best[found]), ("count_sum", times * number[found])):
            running = np.append(0, np.cumsum(value))
            docs = docs.append_column(name, pa.array((running[ends[1:]] - running[ends[:-1]]).astype(np.int64)))
        return docs.select(schema.names)

    return aligned.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(rate, schema)
