"""Count the tokens that a public byte-pair tokenizer makes of each text.

An Aho-Corasick automaton finds every vocabulary piece that ends at each
character.  Dynamic programming then carries, for each prefix of a word, the last
piece of its encoding and the number of pieces so far, without building the
pieces.  The tokenizer's merge order says which piece is last: the only one that
can follow the last piece of what stands before it, which is so when the two,
encoded together, stay these two.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebanista.llm.scratch import python_steps

# Distinct words, and pairs of pieces, remembered by one Python worker.
REMEMBERED = 400_000
SPACE = "▁"


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece byte-pair model with byte fallback, each with its merge priority."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    spec, rule = model.trainer_spec, model.normalizer_spec
    if (spec.model_type, rule.name) != (spec.BPE, "identity") or not spec.byte_fallback or (
            rule.remove_extra_whitespaces or not rule.add_dummy_prefix):
        raise ValueError(f"{path}: not a byte-pair model with byte fallback and unchanged text")
    return {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}


class Counter(dict):
    """Number of tokens of each word, a word being a run of spaces and what follows it."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        # Characters outside the vocabulary become bytes and end a word.  No piece
        # has a space after another character, so a space begins a word.
        line = "" if any("\n" in p for p in pieces) else "\n"
        self.words = re.compile(f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+|\n")

    def encode(self, text: str) -> list[str]:
        """Merge neighbours, the pair of highest priority and furthest left first."""
        parts = list(text)
        while len(parts) > 1:
            merges = [(-self.pieces[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not merges:
                break
            i = min(merges)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, last: str, piece: str) -> bool:
        known = self.pairs.get((last, piece))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[last, piece] = self.encode(last + piece) == [last, piece]
        return known

    def __missing__(self, word: str) -> int:
        lasts: list[str | None] = [None] * (len(word) + 1)
        counts = [0] * (len(word) + 1)
        done = 0
        for end, piece in self.automaton.iter(word):
            end += 1
            if lasts[end] is not None:
                continue
            # Characters that no piece ends at are written as their bytes.
            while done < end - 1:
                done += 1
                if lasts[done] is None:
                    counts[done] = counts[done - 1] + len(word[done - 1].encode("utf-8"))
            begin = end - len(piece)
            if (lasts[begin] is None) or self.follows(lasts[begin], piece):
                lasts[end], counts[end] = piece, counts[begin] + 1
                done = end
        for at in range(done + 1, len(word) + 1):
            counts[at] = counts[at - 1] + len(word[at - 1].encode("utf-8"))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = counts[-1]
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))


_counters: dict[int, Counter] = {}


def token_count(pieces: dict[str, float], text: str = "text") -> Column:
    """Tokens of a text column; 0 for null and empty texts."""
    key = hash(frozenset(pieces.items()))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if key not in _counters:
            _counters.clear()
            _counters[key] = Counter(pieces)
        return texts.map(_counters[key].count, na_action=None).astype("int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` (text, ...) with ``n_tokens``; a column of that name is replaced.

    ``vocabulary`` is the path of a sentencepiece model, read here and sent to the
    executors.  Begin and end marks are not counted.
    """
    return python_steps(docs).withColumn("n_tokens", token_count(read_pieces(vocabulary)))
