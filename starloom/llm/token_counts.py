"""Token counts of texts by finite-state transducers, without building the tokens.

A byte-level BPE vocabulary becomes two machines:

* A splitter reads kinds of characters and marks where words begin. Texts are cut into
  chunks that all run at once, from every state, so that each chunk is a map of states.
  A parallel prefix scan composes the maps, which gives each chunk the state it begins in.
* A counter reads a word's bytes. Each transition says how many tokens more (or fewer) the
  word's beginning has with that byte. A state holds what later bytes can still change: the
  places from which a token may go on, and the last token before each. States and their
  transitions are compiled when a word first needs them.
"""

from __future__ import annotations

import functools
import json
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read, tokenizer_text
from starloom.llm.word_tokens import byte_letters
from starloom.session import ship_package

TOKENIZER = "byte_bpe_50k.json"
#: A text with more tokens doesn't fit the model's window.
LIMIT = 1024
#: Characters of a chunk, and of the texts that are split together.
CHUNK, BATCH = 128, 1_000_000
#: Words and transitions that are remembered.
KNOWN = 1_000_000

# Kinds of characters. Some letters are apart because they follow an apostrophe in 's, 're or 'll.
LETTER, SHORT, R_OR_V, E, L, NUMBER, SPACE, WHITE, APOSTROPHE, OTHER, END = range(11)
KINDS = {LETTER: r"\p{L}", SHORT: "[stmd]", R_OR_V: "[rv]", E: "e", L: "l", NUMBER: r"\p{N}", WHITE: r"\s", SPACE: " ", APOSTROPHE: "'"}
# The splitter's states: at a word's beginning, in a word of letters, numbers or others, after an
# apostrophe, after one and r or v, after one and l, after a space, after other white space.
FRESH, LETTERS, NUMBERS, OTHERS, QUOTE, QUOTE_RV, QUOTE_L, AFTER_SPACE, AFTER_WHITE = range(9)
# What a transition marks as a word's beginning: the character read, the one before it, or both.
HERE, BEFORE = 1, 2
#: What stands after each text and for special tokens; no valid text holds them.
SEPARATOR, SPECIAL = "\udc00", "\udc01"


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and what begins a word, for each state and kind of character."""
    word = {NUMBER: NUMBERS, OTHER: OTHERS, APOSTROPHE: QUOTE, SPACE: AFTER_SPACE, WHITE: AFTER_WHITE, END: FRESH}
    begun = [word.get(kind, LETTERS) for kind in range(11)]
    after = np.tile(np.array(begun), (9, 1))
    marks = np.full((9, 11), HERE)
    letters = [LETTER, SHORT, R_OR_V, E, L]
    for state, kinds in ((LETTERS, letters), (NUMBERS, [NUMBER]), (OTHERS, [OTHER, APOSTROPHE]), (QUOTE, [OTHER, APOSTROPHE])):
        marks[state, kinds] = 0
    after[OTHERS, APOSTROPHE] = after[QUOTE, APOSTROPHE] = OTHERS
    # 's, 't, 'm and 'd are words, whatever follows; 're, 've and 'll need their last letter.
    after[QUOTE, [SHORT, R_OR_V, L]] = FRESH, QUOTE_RV, QUOTE_L
    marks[QUOTE, [SHORT, R_OR_V, L]] = 0
    for state, last in ((QUOTE_RV, E), (QUOTE_L, L)):
        after[state], marks[state] = after[LETTERS], marks[LETTERS] | BEFORE
        after[state, last], marks[state, last] = FRESH, 0
    # Of a run of white space, the last goes apart if a word follows, and belongs to it if it is a space.
    marks[[AFTER_SPACE, AFTER_WHITE]] |= BEFORE
    marks[AFTER_SPACE] = BEFORE
    after[AFTER_SPACE, APOSTROPHE] = OTHERS
    for state in (AFTER_SPACE, AFTER_WHITE):
        marks[state, [SPACE, WHITE]] = 0
        marks[state, END] = HERE
    return after.astype(np.uint8), marks.astype(np.uint8)


AFTER, MARKS = _splitter()


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every character."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + SEPARATOR * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind in (LETTER, SHORT, R_OR_V, E, L, NUMBER, WHITE, SPACE, APOSTROPHE):
        for run in regex.finditer(f"(?:{KINDS[kind]})+", every):
            kinds[run.start() : run.end()] = kind
    kinds[[ord(SEPARATOR), ord(SPECIAL)]] = END
    return kinds


def scan(maps: np.ndarray) -> np.ndarray:
    """For each chunk the map of all chunks up to it, given each one's map of states (a row).

    Each round composes every map with the one twice as far back as in the round before.
    """
    step = 1
    while step < len(maps):
        maps = np.concatenate([maps[:step], np.take_along_axis(maps[step:], maps[:-step], axis=1)])
        step *= 2
    return maps


def word_starts(joined: str) -> np.ndarray:
    """Where words begin in texts that each end with a SEPARATOR; separators count as words."""
    kinds = character_kinds()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    n = len(kinds)
    chunks = np.full((-(-n // CHUNK), CHUNK), END, np.uint8)
    chunks.reshape(-1)[:n] = kinds
    columns = np.ascontiguousarray(chunks.T)
    table = AFTER.reshape(-1)
    maps = np.tile(np.arange(len(AFTER), dtype=np.uint8), (len(chunks), 1))
    for column in columns:
        maps = table[maps * np.uint8(END + 1) + column[:, None]]
    state = np.concatenate([[FRESH], scan(maps)[:-1, FRESH]]).astype(np.uint8)
    places = np.empty_like(columns)
    for i, column in enumerate(columns):
        places[i] = state * np.uint8(END + 1) + column
        state = table[places[i]]
    marks = MARKS.reshape(-1)[places.T.reshape(-1)[:n]]
    begins = (marks & HERE).astype(bool)
    begins[:-1] |= marks[1:] >= BEFORE
    return np.flatnonzero(begins)


class Counter(dict):
    """How many tokens each word has; words are run through the transducer when first asked for."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        self.special = [t["content"] for t in spec["added_tokens"]]
        octets = {c: b for b, c in enumerate(byte_letters())}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        vocab = spec["model"]["vocab"]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], rank) for rank, (a, b) in enumerate(merges)}
        # Tokens as a tree of bytes: branches by node and byte, and the token that ends at a node.
        self.branches: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        for token in [c for c in octets if c in vocab] + [a + b for a, b in merges]:
            node = 0
            for letter in token:
                node = self.branches.setdefault(node << 8 | octets[letter], len(self.branches) + 1)
            self.ends[node] = vocab[token]
        self.inner = {key >> 8 for key in self.branches}
        self.forget()

    def forget(self) -> None:
        """Drop all words and compiled states."""
        self.clear()
        # A state lists places, each with its node in the tree, the last token before it and how many
        # tokens fewer the word has up to there.
        start = ((0, -1, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _stays(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged as one word.

        Their merges are undone, the latest first. The parts that touch would have merged if
        that had come before the merge undone; of equal merges, those further left come first.
        """
        until, equal = len(self.ranks), False
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and (rank < until or (equal and rank == until)):
                return False
            _, inner_left, left_rank = self.parts.get(left, (0, 0, -1))
            inner_right, _, right_rank = self.parts.get(right, (0, 0, -1))
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                left, until, equal = inner_left, left_rank, False
            else:
                right, until, equal = inner_right, right_rank, True

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte``, and how many tokens that adds."""
        going, last, fewer = [], None, 0
        for node, before, less in self.states[state]:
            node = self.branches.get(node << 8 | byte)
            if node is None:
                continue
            token = self.ends.get(node)
            if last is None and token is not None:
                apart = before < 0
                if not apart:
                    apart = self.pairs.get((before, token))
                    if apart is None:
                        apart = self.pairs[before, token] = self._stays(before, token)
                if apart:
                    last, fewer = token, less
            if node in self.inner:
                going.append((node, before, less))
        added = 1 - fewer
        after = (*((node, before, less + added) for node, before, less in going), (0, last, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.moves[state << 8 | byte] = number, added
        return number, added

    def __missing__(self, word: str) -> int:
        state = count = 0
        for byte in word.encode("utf-8"):
            state, added = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            count += added
        self[word] = count
        return count

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens in each text; each special token in a text is one."""
        if len(self) + len(self.moves) > KNOWN:
            self.forget()
        for special in self.special:
            texts = [t.replace(special, SPECIAL) if special in t else t for t in texts]
        joined = SEPARATOR.join([*texts, ""])
        starts = word_starts(joined)
        self |= {SEPARATOR: 0, SPECIAL: 1}
        words = [joined[a:b] for a, b in pairwise([*starts.tolist(), len(joined)])]
        counts = np.cumsum(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        return np.diff(counts[np.searchsorted(starts, ends)], prepend=0)


@functools.lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> Counter:
    """One pair of machines for each Python worker and tokenizer."""
    return Counter(tokenizer_json)


def token_count(text: Column, tokenizer_json: str) -> Column:
    """The number of tokens in each text; none for null and empty ones."""
    ship_package()

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        machines = counter(tokenizer_json)
        texts = texts.fillna("")
        batch = texts.str.len().cumsum() // BATCH
        counts = [machines.count(part.tolist()) for _, part in texts.groupby(batch)]
        return pd.Series(np.concatenate([np.zeros(0, np.int64), *counts]))

    return counted(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = LIMIT) -> DataFrame:
    """The UTF-8 bytes and tokens of each text of ``docs`` (doc_id, text), and whether it has more than ``limit`` tokens.

    A null text counts as empty. Repeated rows stay, other columns don't.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counts = docs.select("doc_id", size.alias("n_bytes"), token_count(F.col("text"), tokenizer_json).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def corpus_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token counts of all of ``documents``."""
    return count_tokens(read(spark, folder, "documents", "doc_id", "text"), tokenizer_text(TOKENIZER, tokenizer_dir))
