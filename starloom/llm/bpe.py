"""Byte-level BPE encoding and decoding in batched numpy rounds.

Every distinct word of a batch is a row of symbols in one flat array. Each round looks up
all neighbouring pairs by binary search over the sorted keys of the merge table, finds the
lowest rank within each word and merges that pair wherever the word has it, until no word
has a pair left that merges. Ids and bytes of whole texts are then gathered from the words'.
"""

from __future__ import annotations

import functools
import hashlib
import json

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.tables import read, tokenizer_text
from starloom.llm.word_tokens import byte_letters

TOKENIZER = "byte_bpe_50k.json"
#: Runs of characters without a space whose ids are remembered.
CACHE_RUNS = 700_000
NONE = np.iinfo(np.int64).max

# How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The slices ``flat[starts[r] : starts[r] + lengths[r]]`` of all ``rows``, one after another."""
    taken = lengths[rows]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts[rows] - ends + taken, taken)]


def _slices(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, items), np.int64, len(items))
    return np.frombuffer(b"".join(items), np.uint8), np.cumsum(lengths) - lengths, lengths


class Slices:
    """Slices of one growing array, found by name."""

    def __init__(self):
        self.places: dict[str, int] = {}
        self.flat = self.starts = self.lengths = np.zeros(0, np.int32)

    def add(self, names: list[str], flat: np.ndarray, lengths: np.ndarray) -> None:
        self.places.update(zip(names, range(len(self.places), len(self.places) + len(names))))
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        self.starts = np.concatenate([self.starts, starts.astype(np.int32)])
        self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])

    def find(self, names: list[str]) -> np.ndarray:
        return np.fromiter(map(self.places.__getitem__, names), np.int64, len(names))

    def gather(self, rows: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.starts, self.lengths, rows)


class Bpe:
    """A byte-level BPE vocabulary read from a tokenizers JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        octets = {c: b for b, c in enumerate(byte_letters())}
        self.byte_ids = np.array([vocab[c] for c in byte_letters()])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = bytes(octets[c] for c in token) if all(c in octets for c in token) else token.encode()
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.token_bytes = _slices(pieces)
        self.token_decimals = _slices([b"%d," % i for i in range(self.size)])
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.reset()

    def reset(self) -> None:
        """Forget all words and runs, whose ids are kept for later texts."""
        self.words, self.runs = Slices(), Slices()
        if self.special:
            self.words.add(list(self.special), np.array(list(self.special.values())), np.ones(len(self.special), np.int64))

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ranks of the pairs that start at ``at``; NONE where none merges."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        known = (self.keys[found] == pairs) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.ranks[found], NONE)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all non-empty ``words`` in a row, and how many each word has."""
        flat, _, lengths = _slices(words)
        symbols, word = self.byte_ids[flat], np.repeat(np.arange(len(words)), lengths)
        ranks = self._ranks(symbols, word, np.arange(len(symbols)))
        finished_ids, finished_words = [], []
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            going = lowest != NONE
            finished_ids.append(symbols[~going])
            finished_words.append(word[~going])
            # Of pairs that overlap, as in "aaa", every other one merges, from the left.
            places = np.flatnonzero((ranks == lowest) & going)
            if len(places):
                run = np.flatnonzero(np.append(True, np.diff(places) != 1))
                within = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
                places = places[within % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            changed = np.zeros(len(symbols), bool)
            changed[places] = True
            going[places + 1] = False
            symbols, word, ranks, changed = symbols[going], word[going], ranks[going], changed[going]
            at = np.flatnonzero(changed | np.append(changed[1:], False))
            ranks[at] = self._ranks(symbols, word, at)
        ids, owner = np.concatenate(finished_ids), np.concatenate(finished_words)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of ``words`` are kept; new words are merged first."""
        new = [w for w in dict.fromkeys(words) if w not in self.words.places]
        if new:
            self.words.add(new, *self.merge_words([w.encode("utf-8") for w in new]))
        return self.words.find(words)

    def _learn(self, runs: list[str], texts: list[str]) -> None:
        """Remember the ids of ``texts``, which hold no special token, under the names ``runs``."""
        split = list(map(WORDS.findall, texts))
        places = self._places([w for words in split for w in words])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        sums = np.concatenate([[0], np.cumsum(self.words.lengths[places])])
        ends = np.cumsum(counts)
        self.runs.add(runs, self.words.gather(places), sums[ends] - sums[ends - counts])

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null and empty ones. Special tokens in a text are found.

        Texts are cut before single spaces, where words part in any case, and the ids of a
        run between two spaces are looked up. A run that begins with more white space
        depends on what is before it; texts with such runs or with special tokens are split whole.
        """
        if len(self.runs.places) > CACHE_RUNS:
            self.reset()
        own = {i: self.encode_whole(t) for i, t in enumerate(texts) if t and any(s in t for s in self.special)}
        cut = [[] if i in own else (t or "").split(" ") for i, t in enumerate(texts)]
        for runs in filter(None, cut):
            runs[0] = " " + runs[0]  # names a run without a space before it
        new = set().union(*cut).difference(self.runs.places)
        spaced = {r for r in new if not r or (r[0].isspace() and r[0] != " ")}
        for i, runs in enumerate(cut if spaced else ()):
            if not spaced.isdisjoint(runs):
                own[i] = self.encode_whole(texts[i])
        new = list(new - spaced)
        if new:
            self._learn(new, [r[1:] if r[0] == " " else " " + r for r in new])
        return [own[i] if i in own else self.runs.gather(self.runs.find(runs)) for i, runs in enumerate(cut)]

    def encode_whole(self, text: str) -> np.ndarray:
        """The ids of one text, split whole."""
        words = []
        for i, part in enumerate(self.special_split.split(text) if self.special else [text]):
            words += [part] if i % 2 else WORDS.findall(part)
        return self.words.gather(self._places(words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, with a replacement character for bytes that are no UTF-8."""
        return gather(*self.token_bytes, ids).tobytes().decode("utf-8", "replace")

    def decimals(self, ids: np.ndarray) -> bytes:
        """``ids`` in decimal, joined by commas."""
        return gather(*self.token_decimals, ids).tobytes()[:-1]


@functools.lru_cache(maxsize=2)
def bpe(tokenizer_json: str) -> Bpe:
    """One vocabulary for each Python worker and tokenizer."""
    return Bpe(tokenizer_json)


#: Texts that are encoded together, by their summed characters.
BATCH_CHARS = 2_000_000


def _batches(texts: pd.Series):
    """Runs of texts with about BATCH_CHARS characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BATCH_CHARS:
            yield texts.iloc[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts.iloc[start:]


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text), decode the ids, and digest both.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of the decoded
    text in UTF-8. A null text counts as empty. Repeated rows stay.
    """

    def coded(frames):
        codec = bpe(tokenizer_json)
        for frame in frames:
            rows = []
            for texts in _batches(frame["text"]):
                for ids in codec.encode_batch(texts.tolist()):
                    decoded = codec.decode(ids).encode("utf-8")
                    rows.append((len(ids), hashlib.sha256(codec.decimals(ids)).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            digests = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), digests], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        coded, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def corpus_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all of ``documents``."""
    return round_trip(read(spark, folder, "documents", "doc_id", "text"), tokenizer_text(TOKENIZER, tokenizer_dir))
