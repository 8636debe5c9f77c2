"""Fingerprints of long token windows, computed with NumPy over whole batches.

A text is a sequence of tokens (bytes or words).  Two places hold the same
window of ``length`` tokens exactly when the windows' fingerprints agree, but
keeping one row per window would need many times the size of the text.  So
windows are handled in *blocks*: every window is assigned to its anchor, the
``gram`` consecutive tokens with the smallest hash inside it.  Equal windows
have equal anchors at equal offsets wherever they occur, and neighbouring
windows mostly share one, so a text has about ``2 / (length - gram)`` blocks
per token.  A block is repeated as a whole when its text from the first token
of its first window to the last token of its last one is.

Fingerprints are polynomial hashes modulo 2^64 taken from one running sum, so
the hash of any span costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Text handled at once.  Its running sums take eight times as much memory, and
# arrays of this size stay in the processor's cache.
BATCH_BYTES = 1 << 20
# The characters that separate words: space, tab, line feed, vertical tab,
# form feed and carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BATCH_BYTES // 2), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


class Hashes:
    """Hashes of spans of a token sequence."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of tokens first..last - 1, for arrays of positions."""
        shift = _power(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[last] - self.sums[first]) * shift[first])

    def grams(self, n: int) -> np.ndarray:
        """Hash of the n tokens from each position on."""
        count = max(0, len(self.sums) - n)
        return mix((self.sums[n:] - self.sums[:count]) * _power(_BASE_INVERSE, count))


class Texts(NamedTuple):
    """Some documents' UTF-8 bytes in one array; document i is data[offsets[i]:offsets[i + 1]]."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def texts(batch: pa.RecordBatch, id_col: int | None = 0, text_col: int = 1) -> Iterator[Texts]:
    """The batch's documents, in portions of about BATCH_BYTES; a longer document comes alone.

    A null text has no bytes.  Without ``id_col``, documents are numbered.  The
    arrays are views of the batch's memory.
    """
    column = batch.column(text_col)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    ids = np.arange(batch.num_rows) if id_col is None else batch.column(id_col).to_numpy(zero_copy_only=False)
    i = 0
    while i < len(ids):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BATCH_BYTES, side="right")) - 1)
        j = min(j, len(ids))
        yield Texts(ids[i:j], data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


class Words(NamedTuple):
    """Words of some documents; those of document i are offsets[i]..offsets[i + 1] - 1."""

    first: np.ndarray
    last: np.ndarray
    offsets: np.ndarray


def split_words(t: Texts, separators: np.ndarray = SPACES) -> Words:
    """Byte ranges of the words: runs of bytes other than ``separators`` (a flag per byte value)."""
    space = separators[t.data]
    full = t.offsets[:-1][t.offsets[:-1] < t.offsets[1:]]
    before = np.ones(len(space), dtype=bool)
    before[1:] = space[:-1]
    before[full] = True
    first = np.flatnonzero(before & ~space)
    after = np.ones(len(space), dtype=bool)
    after[:-1] = space[1:]
    after[full[1:] - 1] = True
    last = np.flatnonzero(after & ~space) + 1
    return Words(first, last, np.searchsorted(first, t.offsets))


def word_values(t: Texts, words: Words) -> np.ndarray:
    """A 64-bit value for each word, equal for equal words."""
    return Hashes(byte_values(t.data)).spans(words.first, words.last)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among the ``width`` from each position on."""
    n = len(x) - width + 1
    rows = -(-len(x) // width)
    padded = np.full(rows * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    padded[:len(x)] = x
    grid = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


class Blocks(NamedTuple):
    """Windows first..last (their start positions) of document ``doc`` share the anchor at ``anchor``."""

    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def blocks(hashes: Hashes, offsets: np.ndarray, length: int, gram: int) -> Blocks:
    """Blocks of all windows of ``length`` tokens that lie within one document."""
    none = np.zeros(0, dtype=np.int64)
    if len(hashes.sums) - 1 < length:
        return Blocks(none, none, none, none)
    values = hashes.grams(gram)
    # The position in the low bits makes the leftmost of equal hashes the anchor.
    bits = np.uint64(int(len(values)).bit_length())
    values >>= bits
    values <<= bits
    values |= np.arange(len(values), dtype=np.uint64)
    smallest = _sliding_min(values, length - gram + 1)
    # A block ends where the anchor changes and where a document's windows begin or end.
    full = np.flatnonzero(np.diff(offsets) >= length)
    begin, end = offsets[full], offsets[full + 1] - length + 1
    changes = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
    first = np.unique(np.concatenate([changes, begin, end]))
    doc = np.searchsorted(begin, first, side="right") - 1
    inside = (doc >= 0) & (first < end[doc])
    last = np.append(first[1:], 0)[inside] - 1
    first, doc = first[inside], doc[inside]
    anchor = smallest[first] & ((np.uint64(1) << bits) - np.uint64(1))
    return Blocks(full[doc], first, last, anchor.astype(np.int64))


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the ranges first..last, and the index of its range."""
    sizes = last - first + 1
    owner = np.repeat(np.arange(len(first)), sizes)
    begin = np.cumsum(sizes) - sizes
    return first[owner] + np.arange(len(owner)) - begin[owner], owner


def merge_spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of the spans first..last - 1 as disjoint spans that do not touch."""
    if not len(first):
        return first, last
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.ones(len(first), dtype=bool)
    new[1:] = first[1:] > last[:-1]
    ends = np.append(np.flatnonzero(new)[1:], len(first)) - 1
    return first[new], last[ends]
