"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The documents of each language are the leaves of a binary tree, in the order of their ids,
and the trees' tops are the leaves of one more tree. Whoever holds its top, the root, can
check a single document with the digests beside its way up, without the other documents.

Trees are worked through by time-forward processing. Nodes are handled in the order of
their labels (height, place), and a queue in that order delivers the children's digests to
their parent. It lies on a heap for the nodes of one block, and between blocks it is a
table that Spark shuffles by label. A sweep in reverse order then hands each node's proof
down to its children.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.ordering import with_group_row_number
from starloom.session import ship_package, stored

#: What a document's leaf is made of.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Heights that a sweep climbs at once: a task holds blocks of 4,096 nodes.
CLIMB = 12

Label = tuple[int, int]
HANDED_DOWN = T.StructType().add("subroot", "string").add("root", "string").add("proof", T.ArrayType(T.StringType()))


def hashed(*digests: str) -> str:
    """The digest of a run of digests."""
    return sha256("".join(digests).encode()).hexdigest()


def document_leaf(**changed: Column) -> Column:
    """The leaf of a document with the columns FIELDS, some of them ``changed``.

    Each field is written with its length, so that no two documents read alike; null is a dash.
    """
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def climb(digests: Sequence[str], heights: int) -> dict[Label, str]:
    """The digests of a block's nodes up to ``heights`` above its leaves, by label."""
    queue = [(0, place, 0, digest) for place, digest in enumerate(digests)]  # in order, so a heap
    found: dict[Label, str] = {}
    while queue:
        height, place, _, digest = heapq.heappop(queue)
        if height:
            both = queue and queue[0][:2] == (height, place)
            digest = hashed(digest, heapq.heappop(queue)[3]) if both else hashed(digest)
        found[height, place] = digest
        if height < heights:
            heapq.heappush(queue, (height + 1, place // 2, place % 2, digest))
    return found


def hand_down(found: dict[Label, str], heights: int, proof: list[str]) -> list[list[str]]:
    """The proofs of a block's leaves, given that of its top.

    A proof names the digest to put before (<) or after (>) one's own at each height, or
    none (=) for a node without a sibling.
    """
    proofs = {(heights, 0): proof}
    for height, place in sorted(found, reverse=True):
        if height == heights:
            continue
        sibling = found.get((height, place ^ 1))
        step = "=" if sibling is None else f"{'<' if place % 2 else '>'}{sibling}"
        proofs[height, place] = [step, *proofs[height + 1, place // 2]]
    return [proofs[0, place] for place in range(sum(height == 0 for height, _ in found))]


def _heights(nodes: pa.Table, span: int) -> int:
    """How far a block climbs: to the top of its tree, or ``span`` heights."""
    return min(span, (nodes["size"][0].as_py() - 1).bit_length())


def _parent(nodes: pa.Table, span: int) -> pa.Table:
    nodes, heights = nodes.sort_by("place"), _heights(nodes, span)
    top = climb(nodes["digest"].to_pylist(), heights)[heights, 0]
    place, size = nodes["place"][0].as_py(), nodes["size"][0].as_py()
    return pa.table({"tree": nodes["tree"][:1], "place": [place >> span], "size": [((size - 1) >> span) + 1], "digest": [top]})


def _proven(nodes: pa.Table, tops: pa.Table, span: int) -> pa.Table:
    nodes, heights = nodes.sort_by("place"), _heights(nodes, span)
    proofs = hand_down(climb(nodes["digest"].to_pylist(), heights), heights, tops["proof"][0].as_py())
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.repeat(tops[name][0], len(nodes)))
    return nodes.append_column("proof", pa.array(proofs, pa.list_(pa.string())))


def _grow(leaves: DataFrame, span: int) -> list[DataFrame]:
    """``leaves`` (tree, place, size, digest), the tops of their blocks, those of the tops' blocks and so on.

    The last table has one node for each tree.
    """
    levels = [leaves]
    while len(levels) == 1 or (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = levels[-1].select("tree", "place", "size", "digest")
        blocks = nodes.groupBy("tree", F.shiftright("place", span))
        levels.append(stored(blocks.applyInArrow(lambda block: _parent(block, span), nodes.schema), "manifest-nodes"))
    return levels


def _prove(levels: list[DataFrame], tops: DataFrame, span: int) -> DataFrame:
    """The leaves that ``levels`` grew from, with what ``tops`` (tree, place, subroot, root, proof) hands down."""
    for nodes in reversed(levels[:-1]):
        given = nodes.groupBy("tree", F.shiftright("place", span)).cogroup(tops.groupBy("tree", "place"))
        schema = T.StructType([*nodes.schema, *HANDED_DOWN])
        tops = given.applyInArrow(lambda block, top: _proven(block, top, span), schema)
    return tops


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their place, from 0, and the number of leaves in their tree."""
    numbered = with_group_row_number(leaves, ["tree"], [F.col(c) for c in order], "place", "long", "size")
    return numbered.withColumn("place", F.col("place") - 1)


def manifest(docs: DataFrame, keep: Sequence[str] = (), span: int = CLIMB) -> DataFrame:
    """For each row of ``docs`` (with the columns FIELDS) its leaf, its tree's top, the root and its proof.

    A proof is an array with one step for each height, to be checked with :func:`folded`.
    Trees follow each other by language, null first. Null ids come first in a tree, and rows
    with equal ids are ordered by their leaves. An empty table has an empty manifest.
    Of other columns only those to ``keep`` are carried along. Tasks hold blocks of 2 ** ``span`` nodes.
    """
    ship_package(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), document_leaf().alias("digest"), F.struct(F.lit(0), *keep).alias("kept"))
    levels = _grow(_placed(leaves, "doc_id", "digest"), span)
    branches = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("branch"), "digest")
    upper = _grow(_placed(branches, "branch"), span)
    nothing = F.array().cast("array<string>")
    top = upper[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), nothing.alias("proof"))
    subroots = _prove(upper, top, span).select(
        F.col("branch").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof"
    )
    return _prove(levels, subroots, span).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *[f"kept.{c}" for c in keep])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; another than the manifest's if the document was changed."""

    def step(digest: Column, beside: Column) -> Column:
        other = F.substring(beside, 2, 64)
        return F.sha2(F.when(beside.startswith("<"), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)

    return F.aggregate(proof, leaf, step)


def proof_digest(proof: Column) -> Column:
    """One digest of all digests in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.substring(beside, 2, 64)), ""), 256)
