"""Token ids of whole texts from a word-level BPE of the tokenizers library."""

from __future__ import annotations

import functools
import re

import numpy as np

CACHE_WORDS = 400_000

# One word of Latin letters, perhaps with ASCII punctuation other than an apostrophe after
# it. Tokenizers part the two, and lower-casing the word is letter by letter.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Characters that Python's split() takes for white space and the tokenizer does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordTokens(dict):
    """Little-endian token ids of single words, filled on demand.

    Works for tokenizers that split at white space and drop it, so that a text's ids
    are its words' ids in a row. Words recur so often that most are looked up.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        letters = byte_letters()
        self.letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            stem = plain[1].lower()
            if stem != word:
                found = self[stem] + (self[plain[2]] if plain[2] else b"")
                self[word] = found
                return found
            ids = [t.id for t in self.model.tokenize(stem if stem.isascii() else stem.translate(self.letters))]
        found = self[word] = np.array(ids, self.dtype).tobytes()
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """All token ids of ``text``; none for a null or empty text."""
        if not text:
            return np.zeros(0, self.dtype)
        if any(c in text for c in _SEPARATORS):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        if len(self) > CACHE_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), self.dtype)


@functools.lru_cache(maxsize=2)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One encoder for each Python worker and tokenizer."""
    return WordTokens(tokenizer_json)
