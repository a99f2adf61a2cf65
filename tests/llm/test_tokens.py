"""Encoding, token counts and the language model against brute force and the tokenizers library."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from surgeline.llm import markov_model
from surgeline.llm.byte_bpe import ByteBpe, encode_documents
from surgeline.llm.byte_pieces import read_vocabulary
from surgeline.llm.labelled import held_out
from surgeline.llm.markov_model import HiddenMarkov, language_model_scores
from surgeline.llm.piece_counts import PieceCounter, piece_counts
from surgeline.llm.transducer import Transducer, compile_transducer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "\n\n", "a  b", "a\t \tb", "The cat's <|endoftext|> mat.\n", "é漢😀 ½²", "x" * 3000, "nul\0in text", "the the the " * 50]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(FILE)


def test_transducer_returns_every_output(tmp_path):
    rng = random.Random(1)
    entries = {bytes(rng.choices(b"abcd", k=rng.randint(0, 7))): bytes([k % 256]) * (k % 5) for k in range(3000)}
    path = tmp_path / "words"
    path.write_bytes(compile_transducer(entries.items()))
    words = Transducer(str(path))
    assert all(words.get(w) == out for w, out in entries.items())
    assert all(words.get(bytes(w)) is None for w in itertools.product(b"abcd", repeat=4) if bytes(w) not in entries)


def test_encoding_equals_the_library_on_random_white_space(vocabulary):
    rng = random.Random(2)
    library, coder = Tokenizer.from_file(FILE), ByteBpe(vocabulary)
    signs = [*"ab  \n\t\r\x0b\x1c\x85\xa0\u3000'sS.,!12²é漢😀\0", "'ll", "<|endoftext|>", "the ", " \n"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 14)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids, repr(text)
        assert coder.decode(coder.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_encode_documents_on_odd_rows(spark):
    library = Tokenizer.from_file(FILE)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, ids int")
    got = {r["doc_id"]: r["ids"] for r in encode_documents(docs, FILE).collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}
    assert encode_documents(docs.limit(0), FILE).count() == 0


def _greedy(word: bytes, pieces: set[bytes]) -> int:
    n = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        n, at = n + 1, end
    return n


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(3)
    for _ in range(60):
        pieces = {bytes(rng.choices(b" abc", k=rng.randint(1, 4))) for _ in range(12)} | {b" "}
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = bytes(rng.choices(b"abc", k=rng.randint(1, 9)))
            assert counter[word] == _greedy(b" " + word, pieces), (word, pieces)


def test_piece_counts_on_odd_rows(spark, vocabulary):
    pieces = set(vocabulary.pieces.values()) - {b"<|endoftext|>"}
    docs = spark.createDataFrame([*enumerate(ODD)], "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in piece_counts(docs, FILE).collect()}
    assert got == {i: sum(_greedy(b" " + w, pieces) for w in (t or "").encode().split()) for i, t in enumerate(ODD)}


def test_forward_recursion_equals_the_sum_over_all_paths():
    model = HiddenMarkov.initial(5, states=3)
    words = np.array([0, 3, 3, 1, 4], np.int16)
    total = 0.0
    for path in itertools.product(range(3), repeat=len(words)):
        p = model.start[path[0]]
        for t, (state, word) in enumerate(zip(path, words)):
            p *= model.emit[state, word] * (model.move[path[t - 1], state] if t else 1)
        total += p
    assert model.log10_likelihoods([words, words[:1]])[0] == pytest.approx(math.log10(total))


def test_training_rounds_raise_the_likelihood():
    rng = np.random.default_rng(4)
    texts = [np.array([(k + rng.integers(0, 2)) % 4 for k in range(30)], np.int16) for _ in range(80)]  # made-up order of symbols
    model, last = HiddenMarkov.initial(4), -np.inf
    for _ in range(6):
        model = HiddenMarkov.from_counts(model.expected_counts(texts), 4)
        now = model.log10_likelihoods(texts).sum()
        assert now > last - 0.5
        last = now
    assert last > 1.1 * 80 * 30 * math.log10(0.25) * 0.9


@pytest.mark.parametrize("head", [1 << 18, 2400])
def test_rare_words_are_known_by_their_state(spark, monkeypatch, head):
    monkeypatch.setattr(markov_model, "HEAD_WORDS", head)
    rng = random.Random(6)
    kinds = [[f"{kind}{k}" for k in range(1500)] for kind in "ab"]  # made-up words of two kinds that take turns
    docs = spark.createDataFrame([(i, " ".join(rng.choice(kinds[k % 2]) for k in range(60))) for i in range(1500)], "doc_id long, text string")
    row = language_model_scores(docs, held_out("doc_id", 7, 2)).where("held_out").selectExpr("sum(score - base_score) / sum(n_tokens) AS gain").first()
    assert row["gain"] > 0.15  # knowing the kind of every word gains log10(2) = 0.30


def test_probabilities_of_all_words_sum_to_one(spark):
    rng, states = np.random.default_rng(8), markov_model.STATES
    kinds = np.array([1.0, 1, 1, 41])  # three frequent words, and 40 rare ones with the unseen one
    model = HiddenMarkov.from_counts(rng.random(states * (1 + states + 4) + 1) * 50, 4, kinds=kinds)
    rows = [(k, 1, *map(float, rng.random(states))) for k in range(40)]
    words = spark.createDataFrame(rows, "word long, n long, " + ", ".join(f"{c} float" for c in markov_model.BY_STATE))
    rare, unseen = markov_model.tail_emissions(words, model, 41.0)
    total = np.array(rare.agg(*(F.sum(c) for c in markov_model.BY_STATE)).first())
    assert model.emit[:, :3].sum(axis=1) + total + unseen == pytest.approx(np.ones(states), abs=1e-5)


def test_language_model_base_scores(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*ODD, "The end", "a b a", "unseen words"] * 2)], "doc_id long, text string, row int")
    texts = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in words)
    n, v = sum(counts.values()), len(counts)
    for row in language_model_scores(docs, held_out("doc_id", 7, 2)).collect():
        words = texts[row["doc_id"]]
        assert row["train_tokens"] == n and row["n_tokens"] == len(words) and row["n_known"] == sum(w in counts for w in words)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert row["score"] < 0 and math.isfinite(row["score"])
    assert language_model_scores(docs.limit(0), held_out("doc_id", 7, 2)).count() == 0
