"""Alignment of two tokenizers' tokens over the same texts, and how often their tokens meet.

Byte offsets at which tokens of both end cut a text into groups. Every token of the one in
a group is linked to every token of the other. The work is done on Arrow tables, many texts
at a time: lists of ids are flattened with the index of their document, running sums of
token lengths give the ends within each document, and a hash join on (document, end) finds
the cuts. Counts of linked ids are grouped for each batch and merged by Spark.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import read, tokenizer_bytes, tokenizer_text
from starloom.llm.word_tokens import byte_letters
from starloom.session import ship_package, stored

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of the texts that are aligned together.
BATCH = 500_000
#: Runs of text whose ids are remembered.
KNOWN = 400_000
#: Counts of linked ids are sent to every task up to this many rows of 16 bytes, beyond it joined by a shuffle.
BROADCAST_ROWS = 2_000_000

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Runs of text between which tokens of both tokenizers part: a space and a word of Latin letters, or
# else what comes up to the next space that follows a character other than white space.
RUNS = re.compile(rf" [{LATIN}]++(?!\w)| *[^ ]+(?:(?<=\s) +[^ ]*)*| +")
WORD = re.compile(f" [{LATIN}]+")
ALIGNED = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    links array<struct<a: int, b: int, times: bigint>>, partial_counts array<struct<a: int, b: int, n_docs: bigint>>"""
LINK = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())]))
COUNT = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n_docs", pa.int64())]))


class Runs(dict):
    """The ids of runs of text in one vocabulary, as 32-bit integers; None where the tokens' bytes differ from the run's."""

    def __init__(self, token_bytes: list[bytes], encode):
        super().__init__()
        self.token_bytes, self.encode = token_bytes, encode
        self.lengths = np.array([len(b) for b in token_bytes], np.int64)

    def learn(self, runs: set[str]) -> None:
        """Encode those of ``runs`` that aren't known yet."""
        if len(self) > KNOWN:
            self.clear()
        new = [r for r in runs if r not in self]
        encoded = self.encode(new)
        same = self._bytes(chain.from_iterable(encoded)) == "".join(new).encode("utf-8")
        for run, ids in zip(new, encoded):
            self[run] = array("i", ids).tobytes() if same or self._bytes(ids) == run.encode("utf-8") else None

    def _bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def byte_level(tokenizer_json: str) -> Runs:
    """A byte-level vocabulary of the tokenizers library; special tokens' strings are plain text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters = byte_letters()
    octets = {c: b for b, c in enumerate(letters)}
    token_bytes = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        token_bytes[i] = bytes(octets[c] for c in token)
    latin = {c: "".join(letters[b] for b in chr(c).encode()) for c in (ord(" "), *range(0xC0, 0x250))}
    model = tokenizer.model

    def encode(runs: list[str]) -> list[list[int]]:
        # A space and letters are one word to the tokenizer, so the model takes them as they are.
        others = [r for r in runs if not WORD.fullmatch(r)]
        found = dict(zip(others, (e.ids for e in tokenizer.encode_batch_fast(others, add_special_tokens=False))))
        return [found[r] if r in found else [t.id for t in model.tokenize(r.translate(latin))] for r in runs]

    return Runs(token_bytes, encode)


def pieces(model: bytes) -> Runs:
    """A sentencepiece vocabulary that keeps white space and puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(len(processor))]
    token_bytes = [bytes([int(n[3:5], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    # A run is encoded after a letter, so that a lone space at its beginning isn't taken for the one added.
    before = len(processor.encode("x"))
    return Runs(token_bytes, lambda runs: [ids[before:] for ids in processor.encode([f"x{r}" for r in runs], num_threads=1)])


@functools.lru_cache(maxsize=2)
def vocabularies(tokenizer_json: str, model: bytes) -> tuple[Runs, Runs]:
    """Both vocabularies, once for each Python worker."""
    return byte_level(tokenizer_json), pieces(model)


def _lists(encoded: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32))


def _token_ends(tokens: pa.ListArray, lengths: np.ndarray, place: str) -> pa.Table:
    """Each token's document, id, place in the batch and the byte at which it ends in its document."""
    ids, doc = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    sums = pc.cumulative_sum(pa.array(lengths[ids.to_numpy()]))
    before = pa.array(np.concatenate([[0], sums.to_numpy()])[tokens.offsets.to_numpy()[:-1]])
    return pa.table({"doc": doc, "end": pc.subtract(sums, before.take(doc)), "id": ids, place: np.arange(len(ids))})


def _with_groups(tokens: pa.Table, last: np.ndarray) -> pa.Table:
    """``tokens`` numbered by their group, given the places of the groups' last tokens."""
    cuts = np.zeros(len(tokens), np.int64)
    cuts[last] = 1
    return tokens.append_column("group", pa.array(np.cumsum(cuts) - cuts))


def _written(tokens: pa.Table, last: np.ndarray) -> pa.Array:
    """The ids of each group in decimal, joined by commas."""
    offsets = np.concatenate([[0], np.sort(last) + 1]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens["id"].combine_chunks().cast(pa.string())), ",")


def _counts_by_document(table: pa.Table, n: int) -> np.ndarray:
    return np.bincount(table["doc"].to_numpy(), minlength=n)


def align(a: list[bytes], b: list[bytes], a_lengths: np.ndarray, b_lengths: np.ndarray) -> pa.Table:
    """Groups and links of the same texts in two vocabularies; all texts have tokens.

    The columns are those of ALIGNED after ``doc_id``. The batch's partial counts, of how many
    documents have two ids linked, stand in the first row.
    """
    n = len(a)
    left, right = _token_ends(_lists(a), a_lengths, "place_a"), _token_ends(_lists(b), b_lengths, "place_b")
    cuts = left.join(right.drop_columns("id"), ["doc", "end"], join_type="inner", use_threads=False)
    last_a, last_b = cuts["place_a"].to_numpy(), cuts["place_b"].to_numpy()
    left, right = _with_groups(left, last_a), _with_groups(right, last_b)
    groups = pc.binary_join_element_wise(_written(left, last_a), _written(right, last_b), "|")
    n_groups = _counts_by_document(cuts, n)
    of_document = pa.ListArray.from_arrays(np.cumsum([0, *n_groups]).astype(np.int32), groups)
    met = left.select(["doc", "group", "id"]).rename_columns(["doc", "group", "a"]).join(
        right.select(["group", "id"]).rename_columns(["group", "b"]), "group", join_type="inner", use_threads=False
    )
    n_links = _counts_by_document(met, n)
    links = met.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    counts = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    found = pa.StructArray.from_arrays([links[c].combine_chunks() for c in ("a", "b", "count_all")], fields=list(LINK.value_type))
    partial = pa.StructArray.from_arrays([counts[c].combine_chunks() for c in ("a", "b", "count_all")], fields=list(COUNT.value_type))
    return pa.table(
        {
            "n_a": _counts_by_document(left, n),
            "n_b": _counts_by_document(right, n),
            "n_groups": n_groups,
            "n_links": n_links,
            "groups": pc.binary_join(of_document, ";"),
            "links": pa.ListArray.from_arrays(np.cumsum([0, *_counts_by_document(links, n)]).astype(np.int32), found),
            "partial_counts": pa.ListArray.from_arrays(np.array([0, *[len(partial)] * n], np.int32), partial),
        }
    )


def _nothing(n: int) -> pa.Table:
    """What texts without tokens have."""
    zeros = pa.array(np.zeros(n, np.int64))
    return pa.table(
        {**dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), zeros), "groups": pa.array([""] * n), "links": pa.array([[]] * n, LINK), "partial_counts": pa.array([[]] * n, COUNT)}
    )


def _align_texts(doc_ids: pa.Array, texts: list[str | None], a: Runs, b: Runs) -> Iterator[pa.RecordBatch]:
    runs = [RUNS.findall(" " + t) if t else [] for t in texts]
    every = set().union(*runs)
    encoded = []
    for vocabulary in (a, b):
        vocabulary.learn(every)
        encoded.append([list(map(vocabulary.__getitem__, r)) for r in runs])
    whole = np.array([bool(r) and None not in x and None not in y for r, x, y in zip(runs, *encoded)], bool)
    if whole.any():
        joined = [[b"".join(ids) for ids, ok in zip(side, whole) if ok] for side in encoded]
        table = align(*joined, a.lengths, b.lengths)
        yield from table.add_column(0, "doc_id", doc_ids.filter(pa.array(whole))).combine_chunks().to_batches()
    if not whole.all():
        yield from _nothing(int((~whole).sum())).add_column(0, "doc_id", doc_ids.filter(pa.array(~whole))).to_batches()


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """The groups and links of each text of ``docs`` (doc_id, text), with the columns of ALIGNED.

    ``groups`` is written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that either
    tokenizer changes, such as texts with its own sign for a space, have no tokens. Repeated rows
    stay, other columns don't.
    """
    ship_package(docs.sparkSession)

    def aligned(batches):
        both = vocabularies(tokenizer_json, model)
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = np.cumsum(sizes) // BATCH
            starts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
            for start, end in zip(starts, starts[1:]):
                rows = batch.slice(start, end - start)
                yield from _align_texts(rows["doc_id"], rows["text"].to_pylist(), *both)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(aligned, ALIGNED)


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` texts with ``count_sum`` and ``n_best`` instead of their links.

    Two ids count as often as documents have them linked. ``count_sum`` adds that up over a
    text's links, and ``n_best`` counts the links with the highest count of their first id.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    merged = rows.select(F.explode("partial_counts").alias("c")).groupBy("c.a", "c.b").agg(F.sum("c.n_docs").alias("n_docs"))
    best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))  # no more rows than the second vocabulary has
    counts = stored(merged.withColumn("best", best), "linked-ids")
    if counts.count() <= BROADCAST_ROWS:
        counts = F.broadcast(counts)
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.*").join(counts, ["a", "b"])
    sums = links.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")
    )
    return rows.drop("links", "partial_counts").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def corpus_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of all of ``documents`` in a byte-level and a piece vocabulary, with a digest of the groups."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    aligned = align_tokens(docs, tokenizer_text(BYTE_LEVEL, tokenizer_dir), tokenizer_bytes(PIECES, tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = with_corpus_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
