"""Group the spelling variants of words.

Words are compared as counts of their letters.  For a block of words with one row of
counts each, a product of two such matrices gives all squared distances
between the words of two blocks at once.  One wrong letter changes the distance by two at
most, and the length by one at most, so only blocks of the same or the next length
meet, and only pairs at a distance of at most two are compared letter by letter.

Blocks of one length are divided further: letters form a few groups, and the words of a
block have equally many letters of each group.  One wrong letter takes a word to a neighbouring
block at most, so most blocks of the same length need not meet either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebanista.llm.scratch import python_steps, stored

# Letters of ASCII and of Western European languages.
RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Most words in a block, about.
BLOCK = 2048
# Groups of letters: those whose code points leave the same remainder.
GROUPS = 4
# How two blocks compare: one with itself, with others of its length, and with longer words.
SELF, LEVEL, LONGER = 0, 1, 2


def vocabulary(docs: DataFrame, shortest: int, rarest: int) -> DataFrame:
    """Words of ``docs`` (text) with their occurrences: word and n."""
    # A match takes a whole run of letters, so shorter runs are passed over.
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"{RUN[:-1]}{{{shortest},}}"), F.lit(0))
    words = docs.where("text is not null").select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return words.where(F.col("n") >= rarest)


def _letters(words: list[str]) -> np.ndarray:
    """Code points, one row for each word; all words are equally long."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def one_edit_apart(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs that differ by one letter replaced, or by one more letter in ``b``.

    The words of a list are equally long, and those of ``b`` as long as those of ``a`` or longer by one.
    """
    x, y = _letters(a), _letters(b)
    kinds, columns = np.unique(np.concatenate([x.ravel(), y.ravel()]), return_inverse=True)
    rows = np.repeat(np.arange(len(x) + len(y)), np.repeat([x.shape[1], y.shape[1]], [len(x), len(y)]))
    counts = np.bincount(rows * len(kinds) + columns.ravel(), minlength=(len(x) + len(y)) * len(kinds))
    counts = counts.reshape(-1, len(kinds)).astype(np.float32)
    first, second = counts[:len(x)], counts[len(x):]
    distance = (first ** 2).sum(1)[:, None] + (second ** 2).sum(1) - 2 * (first @ second.T)
    i, j = np.nonzero(distance <= 2)
    x, y = x[i], y[j]
    if x.shape[1] == y.shape[1]:
        near = (x != y).sum(1) == 1
    else:
        # All letters agree from the start up to the added one, or from the end down to it.
        start = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(1)
        end = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(1)
        near = start + end >= x.shape[1]
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for own, others in zip(batch.column("words").to_pylist(), batch.column("others").to_pylist()):
            names = [w["word"] for w in own]
            for kind in (SELF, LEVEL, LONGER):
                met = [w for block in others if block["kind"] == kind for w in block["words"]]
                for begin in range(0, len(met), BLOCK):
                    part = met[begin:begin + BLOCK]
                    i, j = (found.tolist() for found in one_edit_apart(names, [w["word"] for w in part]))
                    pairs = [(own[a]["word"], part[b]["word"], part[b]["n"]) for a, b in zip(i, j)]
                    if kind != SELF:
                        pairs += [(part[b]["word"], own[a]["word"], own[a]["n"]) for a, b in zip(i, j)]
                    word, near, n = zip(*pairs) if pairs else ((), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())],
                        names=["word", "near", "near_n"])


def _partners(key: Column) -> Column:
    """Keys of the blocks to which the block with ``key`` is sent, and how it compares with their words.

    Of two neighbouring blocks one is sent to the other.
    """
    def less(kind: int, one: int | None = None, more: int | None = None) -> Column:
        moved = [key[g] - int(g == one) + int(g == more) for g in range(GROUPS)]
        return F.struct(F.array(*moved).alias("key"), F.lit(kind).alias("kind"))

    return F.array(less(SELF), *[less(LEVEL, i, j) for i in range(GROUPS) for j in range(i)],
                   *[less(LONGER, i) for i in range(GROUPS)])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs of ``words`` (word, n) that are one letter apart, in both directions: word, near and near_n."""
    python_steps(words)
    letters = F.transform(F.split("word", ""), lambda c: F.ascii(c) % GROUPS)
    key = F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), lambda g: F.size(F.filter(letters, lambda c: c == g)))
    words = words.select("word", "n", key.alias("key"))
    sizes = words.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks"))
    blocks = stored(words.join(sizes, "key").groupBy("key", F.pmod(F.xxhash64("word"), "blocks").alias("block"))
                    .agg(F.collect_list(F.struct("word", "n")).alias("words")), "word-blocks")
    sent = blocks.select(F.col("block").alias("other"), "words", F.explode(_partners(F.col("key"))).alias("to"))
    sent = sent.groupBy("to.key", "other").agg(F.collect_list(F.struct("to.kind", "words")).alias("others"))
    return blocks.join(sent, "key").repartition("key", "block", "other").select("words", "others").mapInArrow(
        _compare, "word string, near string, near_n long")


def group_spellings(docs: DataFrame, shortest: int = 5, rarest: int = 3, ratio: float = 2.0) -> DataFrame:
    """The words of ``docs`` (text, ...) with the more common word that each is a variant of.

    A word is a run of Latin letters, with A-Z lower-cased; those of at least
    ``shortest`` letters and ``rarest`` occurrences count.  Two words are near each other if one
    letter inserted, deleted or replaced makes one of the other.  Returns

    - word, and n, its occurrences in all texts;
    - form: its near word with most occurrences (the first in code-point order of several), if that has at
      least ``ratio`` times n, else null; form_n: the occurrences of form;
    - root: the word at which the forms of forms end; the word itself if it has none;
    - n_near: the number of near words.

    Null texts have no words.
    """
    if ratio <= 1:
        raise ValueError("a form must be more common than its variants")
    words = stored(vocabulary(docs, shortest, rarest), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    near = near.select("word", "n_near", F.col("top.near").alias("form"), (-F.col("top.less")).alias("form_n"))
    common = F.col("form_n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")), "forms")
    return found.join(_roots(found.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The end of the chain of forms (word, form) from each word: word and root.

    Every pass doubles the steps taken.  Occurrences grow along a chain, so it has no circles.
    """
    roots = forms.withColumnRenamed("form", "root")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots
