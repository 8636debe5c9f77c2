"""Token ids of texts under public tokenizers, whose files are read where the job starts and sent along."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import numpy as np

# Words that one Python worker remembers, and the longest of them.
REMEMBERED, LONGEST = 300_000, 100
# How a byte-level vocabulary of this kind splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts that are the same in every Unicode form: ASCII and the letters of Latin-1.
LATIN = re.compile("[\x00-\x7fÀ-ÖØ-öø-ÿ]*")


class WordIds(dict):
    """Ids of texts, as little-endian unsigned integers of ``width`` bytes.

    ``spec`` is the JSON of a tokenizer that drops white space.  Its tokens then
    never reach over a space, so each word is encoded once and remembered.  Latin text is cut
    further, as the tokenizer does it, into lower-case parts, of which there are fewer.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.model = Tokenizer.from_str(spec)
        self.width = 2 if self.model.get_vocab_size() <= 1 << 16 else 4
        parts = [self.model.encode(text, add_special_tokens=False).ids for text in ("a", "b", "a b", " a\nb ")]
        if parts[0] + parts[1] != parts[2] or parts[2] != parts[3]:
            raise ValueError("the tokenizer does not drop white space")
        content = json.loads(spec)
        self.special = [token["content"] for token in content["added_tokens"]]
        self.parts = latin_parts(content)
        suffix = content["model"].get("end_of_word_suffix")
        self.last = np.zeros(self.model.get_vocab_size(), bool)
        if suffix:
            self.last[[i for token, i in content["model"]["vocab"].items() if token.endswith(suffix)]] = True

    def split(self, text: str | None) -> list[str]:
        text = text or ""
        if self.parts and LATIN.fullmatch(text) and not any(token in text for token in self.special):
            return self.parts.findall(text.lower())
        return text.replace("\n", " ").split(" ")

    def learn(self, words: list[str]) -> None:
        """Encode new words: many at once where a token ends each, the others one by one."""
        whole = [word for word in words if self.parts and self.parts.fullmatch(word) and LATIN.fullmatch(word)]
        for i in range(0, len(whole), 1000):
            some = whole[i:i + 1000]
            ids = np.array(self.model.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, f"<u{self.width}")
            ends = (np.flatnonzero(self.last[ids]) + 1) * self.width
            if len(ends) == len(some):
                data, ends = ids.tobytes(), ends.tolist()
                self.update(zip(some, map(data.__getitem__, map(slice, [0, *ends], ends))))
        others = [word for word in words if word not in self]
        encoded = self.model.encode_batch_fast(others, add_special_tokens=False)
        self.update(zip(others, (np.array(e.ids, f"<u{self.width}").tobytes() for e in encoded)))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        new = [word for word in set().union(*split) if word not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(set().union(*split))
        self.learn(new)
        found = [b"".join(map(self.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST:
                del self[word]
        return found


def latin_parts(content: dict) -> re.Pattern | None:
    """Finds the parts of lower-case Latin text that a tokenizer encodes one by one; None if it works otherwise."""
    steps = (content["normalizer"] or {}).get("normalizers", [])
    cuts = (content["pre_tokenizer"] or {}).get("pretokenizers", [])
    kinds = [step["type"] for step in steps], [cut["type"] for cut in cuts]
    if kinds != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]) or steps[1]["pattern"] != {"Regex": r"\s+"}:
        return None
    if not cuts[0]["invert"] or cuts[0]["behavior"] != "Removed" or cuts[1]["use_regex"] or cuts[1]["add_prefix_space"]:
        return None
    return re.compile(cuts[0]["pattern"]["Regex"].replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9"), re.ASCII)


def byte_level_ranks(spec: str) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary, given as JSON, with their ids, which are also their merge order.

    Printable bytes stand for themselves in such a file, the others for the characters from U+0100 on.
    """
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in printable]
    alphabet = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    content = json.loads(spec)
    special = {token["content"] for token in content["added_tokens"]}
    vocabulary = {token: i for token, i in content["model"]["vocab"].items() if token not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"]]
    if sorted(merged, key=vocabulary.__getitem__) != merged or content["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("not a byte-level vocabulary in merge order")
    return {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items()}


def piece_bytes(model) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model with byte fallback stands for."""
    pieces = map(model.IdToPiece, range(model.GetPieceSize()))
    return [bytes([int(piece[3:5], 16)]) if model.IsByte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]
