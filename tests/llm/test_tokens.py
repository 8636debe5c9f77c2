"""Token packing, token alignment and spelling variants against plain Python versions."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ebanista.llm import alignment, packing, spelling, vocabularies

DOCS = "doc_id long, text string, source string, n long, part string"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: odd white space, special names, other scripts, nulls, a long one and a repeated row."""
    rng = random.Random(7)
    parts = ["a", "the ", " ", "  ", "\n", "\t", "é", "é", "世", "🎉", "ing", "'s", "<s>", "12", ".", "\x1c", "\xa0", "\x00", "İ"]
    texts = [None, "", " ", "▁", "one", "<|endoftext|> two", "w" * 3000] + [
        "".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts.append(" ".join(rng.choice(["chair", "table", "lamp", "oak"]) for _ in range(9000)))
    rows = [(i, t, ("a", "b", "a", None)[i % 4], i, "kept") for i, t in enumerate(texts)]
    return rows + [rows[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_sequences_hold_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path("word_bpe_49k.json"))
    pieces = packing.pack(docs, path("word_bpe_49k.json"), end=2, length=512, turn=32).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        assert len(r.ids) == 4 * r.length
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows[:-2]:
        ids = model.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum((part for _, part, _ in sorted(found[i])), []) == ids and {n for *_, n in found[i]} == {len(ids)}
    assert sorted(start for start, *_ in found[rows[-1][0]])[:2] == [0, 0]
    for number, parts in sequences.items():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 512 or number == len(sequences) - 1


def test_latin_texts_share_the_parts_of_their_words():
    from tokenizers import Tokenizer

    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    model, encoder = Tokenizer.from_str(spec), vocabularies.WordIds(spec)
    texts = ["Oak, oak. (OAK)", "It'S Été\x1coak12", "<|endoftext|>oak", "E\u0301te\u0301 İ", "''ll </w>", None]
    found = [np.frombuffer(ids, f"<u{encoder.width}").tolist() for ids in encoder.encode(texts)]
    assert found == [model.encode(text or "", add_special_tokens=False).ids for text in texts]
    encoder.clear()
    encoder.encode(texts[:1])
    assert set(encoder) == {"oak", ",", ".", "(", ")"}


def test_sequences_have_the_mix_asked_for(spark):
    # Made up for the test: one source has most documents, one has long ones.
    rng = random.Random(1)
    docs = [(i, "oak " * (rng.randint(1, 60) if i % 5 else 900), "b" if i % 5 == 0 else "c" if i % 5 == 1 else "a")
            for i in range(2000)]
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 1.0)], "source string, weight double")
    pieces = packing.pack(spark.createDataFrame(docs, "doc_id long, text string, source string"),
                          path("word_bpe_49k.json"), end=2, weights=weights, length=1024, turn=64).collect()
    mix = defaultdict(Counter)
    for r in pieces:
        mix[r.sequence_id][r.source] += r.length
    # Source c has about 12,000 tokens and is used up after some 47 sequences.
    for number in range(40):
        assert abs(mix[number]["b"] - 512) <= 512 and abs(mix[number]["c"] - 256) <= 256
    whole = sum((mix[number] for number in range(40)), Counter())
    assert abs(whole["b"] / whole.total() - 0.5) < 0.03 and abs(whole["c"] / whole.total() - 0.25) < 0.03


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def test_alignment_equals_a_comparison_of_all_tokens(docs, rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(path("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        a_bytes = {i: token for token, i in vocabularies.byte_level_ranks(file.read()).items()}
    b_bytes = vocabularies.piece_bytes(b_model)

    # Comparing all tokens of the long text would take too long.
    short = [r for r in rows if len(r[1] or "") < 5000]
    links, expected, documents = {}, {}, Counter()
    for i, text, *_ in short:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(a_bytes[t] for t in a) != whole or b"".join(b_bytes[t] for t in b) != whole:
            a = b = []
        x, y = spans([a_bytes[t] for t in a]), spans([b_bytes[t] for t in b])
        links[i] = [(s, t) for s, (i0, i1) in zip(a, x) for t, (j0, j1) in zip(b, y) if i0 < j1 and j0 < i1]
        cuts = sorted({end for _, end in x} & {end for _, end in y})
        groups = [",".join(str(s) for s, (_, end) in zip(a, x) if low < end <= high) + "|"
                  + ",".join(str(t) for t, (_, end) in zip(b, y) if low < end <= high) for low, high in zip([0, *cuts], cuts)]
        expected[i] = len(a), len(b), len(groups), len(links[i]), ";".join(groups)
        documents.update(set(links[i]))
    highest = Counter()
    for (s, _), n in documents.items():
        highest[s] = max(highest[s], n)
    aligned = alignment.align_tokens(docs.where("length(text) < 5000 or text is null"), path("byte_bpe_50k.json"),
                                     path("piece_bpe_32k.model"))
    found = alignment.rate_links(aligned).collect()
    assert len(found) == len(short)
    for r in found:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == expected[r.doc_id]
        assert r.count_sum == sum(documents[link] for link in links[r.doc_id])
        assert r.n_best == sum(documents[link] == highest[link[0]] for link in links[r.doc_id])
        assert r.source == rows[r.doc_id][2] and r.n == r.doc_id
    assert expected[3][0] == 0 and expected[5][0] > 0


def edited(word):
    letters = "abcdeé"
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in letters)
        yield word[:k] + word[k + 1:]
        yield from (word[:k] + c + word[k + 1:] for c in letters)


@pytest.mark.parametrize("block", [3, 2048])
def test_near_words_are_one_letter_apart(spark, block):
    rng = random.Random(4)
    words = {"".join(rng.choice("abcdeé") for _ in range(rng.randint(3, 5))) for _ in range(150)}
    expected = {(w, v) for w in words for v in edited(w) if v in words and v != w}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = [(r.word, r.near) for r in spelling.near_words(table, block).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_variants_lead_to_their_root(spark):
    # Made up for the test.
    counts = {"walnut": 20, "walnutt": 8, "walnuttt": 3, "wlnut": 10, "wallnut": 11, "maple": 5, "rare": 9, "birch": 2}
    texts = [" ".join([w.upper() if i % 2 else w for w, n in counts.items() if i < n]) for i in range(20)] + [None, ""]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(docs).collect()}
    assert found == {
        "walnut": (None, "walnut", 20, 3, None), "walnutt": ("walnut", "walnut", 8, 2, 20),
        "walnuttt": ("walnutt", "walnut", 3, 1, 8), "wlnut": ("walnut", "walnut", 10, 1, 20),
        "wallnut": (None, "wallnut", 11, 1, None), "maple": (None, "maple", 5, 0, None)}


def test_empty_tables_of_texts(docs):
    none = docs.limit(0)
    aligned = alignment.align_tokens(none, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    for result in (packing.pack(none, path("word_bpe_49k.json"), end=2), alignment.rate_links(aligned),
                   spelling.group_spellings(none)):
        assert result.count() == 0
