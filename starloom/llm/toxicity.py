"""A convolutional classifier of toxic texts, trained and applied with numpy.

Words are embedded by two independent hashes of all their letters, so that a word passes
for another only if both hashes agree. Filters of several widths slide over the text, the
strongest response of each filter counts, and a linear layer turns them into a score. The
decision threshold is calibrated for each language, which is told from the text itself.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read

#: Labelled documents of either class that the model is trained on.
TRAINING_DOCUMENTS = 2_000
#: Buckets of each hash, several times the different words of the training documents.
BUCKETS = 1 << 19
#: Dimensions that each hash embeds a word in; filters of each width; widths in words.
DIMENSIONS, FILTERS, WIDTHS = 4, 8, (1, 2, 3)
EPOCHS, BATCH, RATE = 3, 64, 0.02
CACHE_WORDS = 200_000

# A few function words that tell English, German, French and Spanish apart.
LANGUAGES = (
    frozenset("the of and to in is that it was for".split()),
    frozenset("der die und das ist nicht ein von zu mit".split()),
    frozenset("le les des et est une dans que pour du".split()),
    frozenset("el los y que una por las del con es".split()),
)


def _stem(word: str) -> str:
    return word.strip(".,;:!?()[]{}\"'*#$%&-_").lower()


def hash_word(word: str) -> tuple[int, int]:
    """The buckets of a word under both hashes; bucket 0 is for padding and bare punctuation."""
    stem = _stem(word).encode("utf-8")
    return (1 + crc32(stem) % (BUCKETS - 1), 1 + crc32(stem, 0x5BD1E995) // 7 % (BUCKETS - 1)) if stem else (0, 0)


@dataclass
class Model:
    """The trained layers; ``thresholds`` has one logit for each language and one for other texts."""

    tables: np.ndarray  # hash, bucket, dimension
    filters: list[np.ndarray]  # for each width: word in the window, dimension, filter
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    thresholds: np.ndarray

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        return np.concatenate([self.tables[0][buckets[:, 0]], self.tables[1][buckets[:, 1]]], axis=1)


class Scorer:
    """Scores whole texts; what filters make of a word is computed once and looked up."""

    def __init__(self, model: Model):
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.places: dict[str, int] = {"": 0}  # padding
        self.responses = np.zeros((1, sum(WIDTHS) * FILTERS), np.float32)
        self.languages = np.zeros((1, len(LANGUAGES)), np.float32)

    def learn(self, words: list[str]) -> None:
        embedded = self.model.embed(np.array([hash_word(w) for w in words]))
        stacked = np.concatenate([f[k] for f in self.model.filters for k in range(len(f))], axis=1)
        stems = list(map(_stem, words))
        spoken = np.array([[s in known for known in LANGUAGES] for s in stems], np.float32)
        start, end = len(self.places), len(self.places) + len(words)
        if end > len(self.responses):  # doubles, so that words are moved seldom
            self.responses = np.concatenate([self.responses, np.zeros((end, self.responses.shape[1]), np.float32)])
            self.languages = np.concatenate([self.languages, np.zeros((end, len(LANGUAGES)), np.float32)])
        self.places.update(zip(words, range(start, end)))
        self.responses[start:end] = embedded @ stacked
        self.languages[start:end] = spoken

    def logit(self, text: str | None) -> tuple[float, int]:
        """The raw score of a text and its language; the last language number is for none."""
        words = (text or "").split()
        new = set(words).difference(self.places)
        if new:
            if len(self.places) > CACHE_WORDS:
                self.reset()
                new = set(words)
            self.learn(sorted(new))
        rows = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        rows = np.append(rows, [0] * max(WIDTHS))
        pooled, column = [], 0
        responses = self.responses[rows]
        for width in WIDTHS:
            last = len(rows) - width + 1
            summed = responses[:last, column : column + FILTERS]
            for k in range(1, width):
                summed = summed + responses[k : k + last, column + k * FILTERS : column + (k + 1) * FILTERS]
            pooled.append(summed.max(0))
            column += width * FILTERS
        active = np.maximum(np.concatenate(pooled) + self.model.bias, 0)
        spoken = self.languages[rows].sum(0)
        language = int(spoken.argmax()) if spoken.any() else len(LANGUAGES)
        return float(active @ self.model.out + self.model.out_bias), language

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, from 0 to 1; 0.5 is the threshold of its language."""
        logit, language = self.logit(text)
        return float(1 / (1 + np.exp(np.clip(self.model.thresholds[language] - logit, -500, 500))))


def _threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap between neighbouring logits that makes the fewest weighted errors."""
    order = np.argsort(logits)
    logits, labels, weights = logits[order], labels[order], weights[order]
    missed = np.concatenate([[0], np.cumsum(weights * labels)])
    false = np.concatenate([np.cumsum((weights * (1 - labels))[::-1])[::-1], [0]])
    cuts = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    errors = missed + false
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    widths = np.diff(np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]]))
    return float(cuts[best[widths[best].argmax()]])


def train(texts: list[str], labels: np.ndarray, toxic_share: float) -> Model:
    """Train on labelled texts of which both classes may be sampled; ``toxic_share`` is the corpus's.

    Embeddings start from how much more often a bucket occurs in toxic texts than in clean
    ones. Every fifth text is kept out of training for the thresholds. Without both classes
    no text is toxic.
    """
    rng = np.random.default_rng(0)
    dims, n_filters = 2 * DIMENSIONS, FILTERS * len(WIDTHS)
    tables = np.zeros((2, BUCKETS, DIMENSIONS), np.float32)
    filters = [rng.normal(0, 0.1, (w, dims, FILTERS)).astype(np.float32) for w in WIDTHS]
    model = Model(tables, filters, np.full(n_filters, -1.0), np.full(n_filters, 0.1), -2.0, np.zeros(len(LANGUAGES) + 1))
    if not 0 < labels.sum() < len(labels):
        model.out[:], model.out_bias = 0, -10.0
        return model
    known: dict[str, tuple[int, int]] = {}
    padding = [(0, 0)] * max(WIDTHS)
    hashed = []
    for text in texts:
        words = text.split()
        known.update((w, hash_word(w)) for w in set(words).difference(known))
        hashed.append(np.array([*map(known.__getitem__, words), *padding]))
    order = rng.permutation(len(texts))
    held, kept = order[::5], np.setdiff1d(order, order[::5])
    for h in range(2):
        counts = np.full((2, BUCKETS), 2.0)  # as if each bucket had been in two texts of either class
        for i in kept:
            counts[int(labels[i])][np.unique(hashed[i][:, h])] += 1
        sizes = np.array([(labels[kept] == c).sum() for c in (0, 1)]) + 4.0
        tables[h, :, 0] = np.log(counts[1] / sizes[1]) - np.log(counts[0] / sizes[0])
        tables[h, :, 1:] = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS - 1))
        tables[h, 0] = 0
    for f in filters:  # the first filter of each width begins as the average of those odds
        f[:, :, 0] = 0
        f[:, [0, DIMENSIONS], 0] = 0.5 / len(f)
    model.out[::FILTERS] = 1.0

    moments: dict[int, list[np.ndarray]] = {}

    def step(i: int, value: np.ndarray, gradient: np.ndarray, t: int) -> None:
        """One Adam update of a layer."""
        m = moments.setdefault(i, [np.zeros_like(gradient), np.zeros_like(gradient)])
        m[0] = 0.9 * m[0] + 0.1 * gradient
        m[1] = 0.99 * m[1] + 0.01 * gradient**2
        value -= RATE * (m[0] / (1 - 0.9**t)) / (np.sqrt(m[1] / (1 - 0.99**t)) + 1e-6)

    t, bias_box = 0, np.array([model.out_bias])
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(kept), max(1, len(kept) // BATCH)):
            t += 1
            flat = np.concatenate([hashed[i] for i in batch])
            ends = np.cumsum([len(hashed[i]) for i in batch])
            starts = np.concatenate([[0], ends[:-1]])
            embedded = model.embed(flat)
            pooled, places = [], []
            for f in filters:
                last = len(flat) - len(f) + 1
                response = sum(embedded[k : k + last] @ f[k] for k in range(len(f)))
                at = np.stack([a + response[a : b - len(f) + 1].argmax(0) for a, b in zip(starts, ends)])
                places.append(at)
                pooled.append(np.take_along_axis(response, at, 0))
            raw = np.concatenate(pooled, 1) + model.bias
            active = np.maximum(raw, 0)
            missed = 1 / (1 + np.exp(-(active @ model.out + bias_box[0]))) - labels[batch]
            back = missed[:, None] * model.out * (raw > 0) / len(batch)
            for i, (f, at) in enumerate(zip(filters, places)):
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                gradient = np.stack([np.einsum("nf,nfd->df", own, embedded[at + k]) for k in range(len(f))])
                for k in range(len(f)):
                    change = own[:, :, None] * f[k].T
                    for h in range(2):
                        np.add.at(tables[h], flat[at + k, h], -RATE * change[:, :, h * DIMENSIONS : (h + 1) * DIMENSIONS])
                step(i, f, gradient, t)
            tables[:, 0] = 0
            step(10, model.bias, back.sum(0), t)
            step(11, model.out, active.T @ missed / len(batch), t)
            step(12, bias_box, np.array([missed.mean()]), t)
    model.out_bias = float(bias_box[0])

    scorer = Scorer(model)
    found = np.array([scorer.logit(texts[i]) for i in held])
    toxic = labels[held]
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    weights = np.where(toxic == 1, toxic_share / share, (1 - toxic_share) / (1 - share))
    model.thresholds[:] = _threshold(found[:, 0], toxic, weights)
    for language in range(len(LANGUAGES)):
        own = found[:, 1] == language
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= 20:
            model.thresholds[language] = _threshold(found[own, 0], toxic[own], weights[own])
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training; so are those of null ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers and that aren't held out.

    Of each class the TRAINING_DOCUMENTS with the smallest hashes are used. An id with
    several labels is toxic if one of them says so; null labels count for nothing.
    """
    known = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter("toxic is not null")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = known.filter("toxic = 1").orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS)
    chosen = chosen.unionByName(known.filter("toxic = 0").orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # a bounded number of ids
    rows = texts.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text")).orderBy("doc_id").collect()
    toxic = np.array([r.toxic for r in rows], float)
    return train([r.text or "" for r in rows], toxic, sizes.get(1, 0) / max(1, sum(sizes.values())))


def toxicity(text: Column, model: Model, spark: SparkSession) -> Column:
    """The score of a text column, from 0 to 1; null and empty texts have one too."""
    shared = spark.sparkContext.broadcast(model)  # its size doesn't depend on the corpus

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        scorer = _scorer(shared)
        return pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return scored(text)


@functools.lru_cache(maxsize=1)
def _scorer(shared) -> Scorer:
    """One scorer for each Python worker and model."""
    return Scorer(shared.value)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text)."""
    model = train_on(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model, docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text isn't toxic, with all their columns."""
    model = train_on(docs, labels)
    return docs.filter(toxicity(F.col("text"), model, docs.sparkSession) < 0.5)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for all of ``documents``, learnt from ``labels``."""
    return score_documents(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "labels", "doc_id", "toxic"))
