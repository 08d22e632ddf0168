"""Personal data in texts: fixed formats first, then a skip-chain conditional random field.

Formats find e-mail addresses, IP addresses, card numbers and phone numbers. The field's
nodes are the words that hold a digit or an at sign. Neighbouring words are linked, and so
are distant words that repeat or resemble each other, such as a phone number given again
without its country code. Loopy message passing spreads what the formats found along these
links, so that the same entity gets the same label all over a document.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read
from starloom.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field's weights are fitted on.
TRAINING_DOCUMENTS = 2_000
#: Added spans are at least this likely.
CERTAIN = 0.9
#: Rounds of message passing.
ROUNDS = 12
#: How strongly words that repeat are expected to have the same label, before training.
REPEATS = 6.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_MARK = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((start, free))
        at = text.find("@", at + 1)
    return spans


def format_spans(text: str) -> dict[str, list[Span]]:
    """Spans in code points, end exclusive, of each kind's format; kinds don't exclude each other."""
    if not _MARK.search(text):
        return {k: [] for k in KINDS}
    cards = ((m.span(), _NOT_DIGIT.sub("", m[0])) for m in _CARD.finditer(text))
    phones = ((m.span(), len(_NOT_DIGIT.sub("", m[0]))) for m in _PHONE.finditer(text))
    return {
        "email": _emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))],
        "card": [span for span, digits in cards if 16 <= len(digits) <= 19 and luhn(digits)],
        "phone": [span for span, n in phones if 8 <= n <= 15],
    }


@dataclass
class Graph:
    """The words of some texts as one graph."""

    spans: list[Span]
    owner: np.ndarray  # the text that each word is in
    features: np.ndarray
    labels: np.ndarray  # 0, or 1 + the place in KINDS of the format that covers the word
    links: np.ndarray  # (word, later word, 0 for neighbours or 1 for repeats)

    def repeats(self, labels: np.ndarray) -> np.ndarray:
        """Which words without a format repeat one that a format of their kind in ``labels`` covers.

        However often a date or a price recurs, its mentions alone don't make it personal data.
        """
        one, two, _ = self.links[self.links[:, 2] == 1].T
        found = np.zeros(len(self.labels), bool)
        for word, other in ((one, two), (two, one)):
            found[word[(self.labels[other] > 0) & (self.labels[other] == labels[word])]] = True
        return found & (self.labels == 0)


def _word_features(word: str) -> list[float]:
    digits = _NOT_DIGIT.sub("", word)
    n, letters = len(digits), any(map(str.isalpha, word))
    return [
        1, "@" in word, letters, "+" in word, "(" in word or ")" in word, "-" in word, "." in word, word.count(".") == 3,
        n < 4, 4 <= n < 7, 7 <= n < 12, 12 <= n < 16, n >= 16, 16 <= n < 20 and luhn(digits), "=" in word or '"' in word,
    ]


def _word_keys(word: str) -> set[str]:
    """What a word shares with others that name the same thing."""
    digits, bare = _NOT_DIGIT.sub("", word), word.strip(".,;:!?()[]<>\"'").lower()
    keys = {bare} if len(bare) > 5 else set()
    if "@" in bare and bare.index("@") > 5:
        keys.add(bare[: bare.index("@")])
    if len(digits) >= 7 and not any(map(str.isalpha, word)):
        keys.add(digits[-7:])
    return keys


def word_graph(texts: list[str], found: list[dict[str, list[Span]]]) -> Graph:
    """The graph of all words with a digit or an at sign; links grow with the words, not their pairs.

    A word that repeats is linked to its mention before, and to the latest one that a format
    covers or else the first to come, so that evidence needn't pass through all between.
    """
    spans, owner, features, labels, links = [], [], [], [], []
    for t, (text, kinds) in enumerate(zip(texts, found)):
        known = sorted((a, b, 1 + KINDS.index(k)) for k, at in kinds.items() for a, b in at)
        seen: dict[str, int] = {}
        sure: dict[str, int] = {}  # the latest mention that a format covers
        waiting: dict[str, list[int]] = {}  # mentions before the first such one
        place = 0
        for match in _WORD.finditer(text) if _MARK.search(text) else ():
            i, (start, end) = len(spans), match.span()
            while place < len(known) and known[place][1] <= start:
                place += 1
            covered = place < len(known) and known[place][0] < end
            if i and owner[-1] == t and text[spans[-1][1] : start].isspace() and start - spans[-1][1] == 1:
                links.append((i - 1, i, 0))
            for key in _word_keys(match[0]):
                before = seen.get(key)
                if before is not None:
                    links.append((before, i, 1))
                seen[key] = i
                if covered:
                    links += [(w, i, 1) for w in waiting.pop(key, ()) if w != before]
                    sure[key] = i
                elif key not in sure:
                    waiting.setdefault(key, []).append(i)
                elif sure[key] != before:
                    links.append((sure[key], i, 1))
            spans.append((start, end))
            owner.append(t)
            features.append(_word_features(match[0]))
            labels.append(known[place][2] if covered else 0)
    return Graph(
        spans, np.array(owner, int), np.array(features, float).reshape(len(spans), len(_word_features(""))), np.array(labels, int), np.array(links, int).reshape(-1, 3)
    )


@dataclass
class Field:
    """Weights of the field: of features by label, and of label pairs on either kind of link."""

    words: np.ndarray
    pairs: np.ndarray

    def beliefs(self, graph: Graph) -> np.ndarray:
        """The probability of each label for each word, given the words that formats cover."""
        labels = len(KINDS) + 1
        own = graph.features @ self.words
        known = graph.labels > 0
        own[known] = np.where(np.arange(labels) == graph.labels[known, None], 0, -1e9)  # whatever its many links say
        one, two, kind = graph.links.T
        source, target = np.concatenate([one, two]), np.concatenate([two, one])
        potential = np.concatenate([self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(one))  # the same link the other way
        messages = np.zeros((len(source), labels))
        total = own
        for _ in range(ROUNDS if len(source) else 0):
            sent = (total[source] - messages[back])[:, :, None] + potential
            top = sent.max(1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(1))
            messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
            total = own.copy()
            np.add.at(total, target, messages)
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def fit_field(texts: list[str]) -> Field:
    """Fit the weights to what the formats find in ``texts``, by pseudo-likelihood.

    Each word's label is predicted from its features and from its linked words' labels.
    Label pairs start from, and are held near, a preference for equal labels on repeats.
    """
    graph = word_graph(texts, [format_spans(t) for t in texts])
    labels, n = len(KINDS) + 1, len(graph.labels)
    hot = np.eye(labels)[graph.labels]
    words = np.zeros((len(_word_features("")), labels))
    prior = np.stack([np.zeros((labels, labels)), np.diag([REPEATS] * labels)])
    pairs = prior.copy()
    if not n:
        words[0, 0] = 5
        return Field(words, pairs)
    one, two, kind = graph.links.T
    for step in range(300):
        scores = graph.features @ words
        np.add.at(scores, two, np.einsum("ea,eab->eb", hot[one], pairs[kind]))
        np.add.at(scores, one, np.einsum("eb,eab->ea", hot[two], pairs[kind]))
        chance = np.exp(scores - scores.max(1, keepdims=True))
        missed = hot - chance / chance.sum(1, keepdims=True)
        words += 0.5 * (graph.features.T @ missed / n - 1e-3 * words)
        change = np.zeros_like(pairs)
        np.add.at(change, kind, hot[one][:, :, None] * missed[two][:, None] + missed[one][:, :, None] * hot[two][:, None])
        pairs += 0.5 * (change / n - 1e-2 * (pairs - prior))
    return Field(words, pairs)


def find_spans(texts: list[str | None], field: Field) -> list[tuple[dict[str, list[Span]], dict[str, list[Span]]]]:
    """For each text the spans of the formats, and all spans with those that the field adds.

    The field adds only words that repeat or resemble something a format found in the same text.
    """
    texts = [t or "" for t in texts]
    base = [format_spans(t) for t in texts]
    spans = [{k: list(v) for k, v in kinds.items()} for kinds in base]
    graph = word_graph(texts, base)
    if len(graph.spans):
        beliefs = field.beliefs(graph)
        best = beliefs.argmax(1)
        last = None
        for i in np.flatnonzero(graph.repeats(best) & (beliefs.max(1) >= CERTAIN)).tolist():
            text, (start, end), kind = texts[graph.owner[i]], graph.spans[i], KINDS[best[i] - 1]
            word = text[start:end]
            start += len(word) - len(word.lstrip(".,;:!?[]<>\"'"))
            end -= len(word) - len(word.rstrip(".,;:!?[]<>\"'"))
            of_kind = spans[graph.owner[i]][kind]
            if last == (i - 1, kind) and graph.owner[i] == graph.owner[i - 1] and start - of_kind[-1][1] == 1:
                of_kind[-1] = (of_kind[-1][0], end)  # a number in several words
            else:
                of_kind.append((start, end))
            last = (i, kind)
        for kinds in spans:
            for of_kind in kinds.values():
                of_kind.sort()
    return list(zip(base, spans))


def _listed(kinds: dict[str, list[Span]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in kinds[k])


def mask(text: str, kinds: dict[str, list[Span]]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first stays."""
    parts, end = [], 0
    for a, b, kind in sorted((a, b, k) for k, at in kinds.items() for a, b in at):
        if a >= end:
            parts += (text[end:a], f"[{kind.upper()}]")
        end = max(end, b)
    return "".join(parts) + text[end:]


def train(docs: DataFrame) -> Field:
    """Fit the field on a bounded sample of ``docs`` (text) with digits or at signs.

    The sample is the TRAINING_DOCUMENTS different texts with the smallest hashes; only
    hashes are compared, so the driver program receives no other texts.
    """
    having = docs.select("text", F.xxhash64("text").alias("hash")).filter(F.col("text").rlike("[0-9@]"))
    hashes = having.select("hash").distinct().orderBy("hash").limit(TRAINING_DOCUMENTS)
    last = hashes.agg(F.max("hash")).first()[0]
    sample = having.filter(F.col("hash") <= last).distinct().orderBy("hash", "text") if last is not None else None
    return fit_field([r.text for r in sample.collect()] if sample else [])


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts, a digest and a list of the personal data in each text of ``docs`` (doc_id, text).

    Counts and ``base_sha256`` are of the formats alone, ``spans`` has all. Null and empty
    texts hold none; repeated rows stay.
    """
    ship_package(docs.sparkSession)
    field = train(docs)

    def searched(frames):
        for frame in frames:
            rows = []
            for base, spans in find_spans(frame["text"].tolist(), field):
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                rows.append((*(len(base[k]) for k in KINDS), digest, _listed(spans)))
            found = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), found], axis=1)

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(searched, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; null texts stay null, other columns as they are."""
    ship_package(docs.sparkSession)
    field = train(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        found = find_spans(texts.tolist(), field)
        return pd.Series([t if t is None else mask(t, spans) for t, (_, spans) in zip(texts, found)], dtype=object)

    return docs.withColumn("text", masked(F.col("text")))


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every text of ``documents``."""
    return personal_data(read(spark, folder, "documents", "doc_id", "text"))
