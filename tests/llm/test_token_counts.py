"""Token counts against the tokenizers library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import token_counts as T

# Pieces that meet in odd ways: contractions and their beginnings, white space, other scripts.
PIECES = ["'", "'s", "'r", "'re", "'ll", "'l", "s", "t", "ve", " ", "  ", "\n", "\t", "\xa0", "a", "aa", "the", " the", "1", "23", "!", "--", "=", "é", "日本", "\x1c", "İ", "ing", "̀", "\U0001f600", "<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    tokenizer = Tokenizer.from_str(tokenizer_file(T.TOKENIZER))
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(tokenizer_file, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(5_000)]
    texts += ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(500)]
    texts += [c * n for c in "a -=\n." for n in range(0, 300, 7)]
    assert T.Counter(tokenizer_file(T.TOKENIZER)).count(texts).tolist() == library(texts)


def test_forgetting_changes_no_count(tokenizer_file, library, monkeypatch):
    monkeypatch.setattr(T, "KNOWN", 10)
    counter = T.Counter(tokenizer_file(T.TOKENIZER))
    texts = ["the cat's here", "they'll see<|endoftext|>", "", "x" * 10_000]
    assert [counter.count([t])[0] for t in texts] == library(texts)


def test_scan_composes_maps():
    maps = np.random.default_rng(1).integers(0, 5, (37, 5)).astype(np.uint8)
    composed, expected = np.arange(5), []
    for one in maps:
        composed = one[composed]
        expected.append(composed)
    assert (T.scan(maps) == expected).all()


def test_whole_tables(odd_docs, no_docs, tokenizer_file, library):
    vocabulary = tokenizer_file(T.TOKENIZER)
    found = T.count_tokens(odd_docs, vocabulary, limit=20).collect()
    texts = [r.text or "" for r in odd_docs.select("text").collect()]
    wanted = [(len(t.encode()), n, n > 20) for t, n in zip(texts, library(texts))]
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in found] == wanted
    assert T.count_tokens(no_docs, vocabulary).collect() == []
