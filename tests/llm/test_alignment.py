"""Alignment of tokens against a plain walk over both tokenizers' tokens."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import alignment as A
from starloom.llm.tables import tokenizer_bytes, tokenizer_text
from starloom.llm.word_tokens import byte_letters


@pytest.fixture(scope="module")
def tokens():
    """Ids and bytes of a text's tokens, from the libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, A.BYTE_LEVEL))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, A.PIECES))
    octets = {c: b for b, c in enumerate(byte_letters())}

    def both(text):
        first = one.encode(" " + text, add_special_tokens=False)
        second = two.encode(text)
        names = [two.id_to_piece(i) for i in second]
        return (
            [(i, bytes(octets[c] for c in t)) for i, t in zip(first.ids, first.tokens)],
            [(i, bytes([int(n[3:5], 16)]) if two.is_byte(i) else n.replace("▁", " ").encode()) for i, n in zip(second, names)],
        )

    return both


def walked(text, tokens):
    """The groups of a text: token by token, whichever side is behind."""
    if not text:
        return []
    first, second = tokens(text)
    if b"".join(t for _, t in first) != (" " + text).encode() or b"".join(t for _, t in second) != (" " + text).encode():
        return []
    groups, left, right, ahead = [], [], [], 0
    while first or second:
        if ahead <= 0:
            i, t = first.pop(0)
            left.append(i)
            ahead += len(t)
        else:
            i, t = second.pop(0)
            right.append(i)
            ahead -= len(t)
        if ahead == 0 and right:
            groups.append((left, right))
            left, right = [], []
    return groups


def expected(texts, tokens):
    groups = [walked(t, tokens) for t in texts]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    counts = Counter(pair for of_text in links for pair in of_text)
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for g, of_text in zip(groups, links):
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in g)
        yield (
            sum(len(left) for left, _ in g), sum(len(right) for _, right in g), len(g), sum(of_text.values()),
            sum(n for (a, b), n in of_text.items() if counts[a, b] == best[a]), sum(n * counts[p] for p, n in of_text.items()),
            sha256(written.encode()).hexdigest() if written else "",
        )


@pytest.fixture(scope="module")
def odd_folder(spark, odd_docs, tmp_path_factory):
    """The odd texts and some thousand made-up ones, as a table."""
    rng = random.Random(3)
    parts = ["the", "The ", " ", "  ", "\n", "\n ", "\t", "extraordinary", "ly", "é", "日本", "▁", "<s>", "<unk>", "<|endoftext|>", "12", "3.5", "'s", "x", "\x00", "\U0001f600", "ß", "\xa0"]
    made = [(100 + i, "".join(rng.choices(parts, k=rng.randrange(25)))) for i in range(1_500)]
    folder = str(tmp_path_factory.mktemp("alignment"))
    docs = odd_docs.unionByName(spark.createDataFrame(made, "doc_id bigint, text string"), allowMissingColumns=True)
    docs.repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_equals_a_plain_walk(spark, odd_folder, tokens):
    texts = spark.read.parquet(f"{odd_folder}/documents.parquet").select("doc_id", "text").collect()
    wanted = [(r.doc_id, *found) for r, found in zip(texts, expected([r.text for r in texts], tokens))]
    assert sorted(map(tuple, A.corpus_alignment(spark, odd_folder).collect()), key=str) == sorted(wanted, key=str)


def test_counts_joined_by_a_shuffle(spark, odd_folder, monkeypatch):
    small = A.corpus_alignment(spark, odd_folder).collect()
    monkeypatch.setattr(A, "BROADCAST_ROWS", 0)
    assert sorted(A.corpus_alignment(spark, odd_folder).collect(), key=str) == sorted(small, key=str)


def test_no_documents(no_docs):
    aligned = A.align_tokens(no_docs, tokenizer_text(A.BYTE_LEVEL), tokenizer_bytes(A.PIECES))
    assert A.with_corpus_counts(aligned).collect() == []
