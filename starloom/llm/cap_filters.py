"""Near-duplicate vectors by spherical-cap filters.

Each filter is a direction, and a vector passes it if the cosine between them is high
enough. Directions are products of random codes, one for each block of a randomly rotated
vector, so that all directions a vector passes are listed block by block without trying
every one. Several rotations have filters of their own, which keeps misses independent. A larger
table gets more and narrower filters, so that as many vectors that aren't near pass each as
in a small one. Vectors that pass the same filter are then compared exactly.
"""

from __future__ import annotations

import functools
import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.llm.tables import read
from starloom.session import stored

#: Vectors link from this cosine on.
COSINE = 0.9
#: Vectors that may pass a filter by chance.
COMPANY = 20
#: Rotations, and filters that a pair at the least cosine shares on average; for each block after the first.
ROTATIONS, SHARED = 12, 8
#: Codes of a block; directions that need more have a further block.
CODES = 1_000
#: Vectors of one filter that are compared in one piece; more are split.
PIECE = 1_000
#: One row for each filter that a vector passes, with all filters that it passes.
CAPS = {"dims": "int", "filter": "bigint", "passed": "array<bigint>", "node": "bigint", "copies": "bigint", "embedding": "array<float>"}


class Filters(NamedTuple):
    """``codes ** blocks`` directions for each rotation; vectors pass one from the cosine ``height`` on."""

    height: float
    rotations: int
    blocks: int
    codes: int


def _tail(dims: int, steps: int = 4_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cosines from 0 to 1, how likely a random direction has each, and at least each."""
    cosines = (np.arange(steps) + 0.5) / steps
    density = (1 - cosines**2) ** ((dims - 3) / 2)
    density /= 2 * density.sum()
    return cosines, density, density[::-1].cumsum()[::-1]


@functools.lru_cache(maxsize=64)
def filters_for(rows: int, dims: int, cosine: float) -> Filters:
    """Filters that find pairs of ``rows`` vectors from ``cosine`` on.

    The height rises until only ``COMPANY`` vectors pass a filter by chance, or until near
    vectors would seldom pass the same ones. There are as many filters as it then takes for
    a pair at ``cosine`` to share enough of them.
    """
    dims, cosine = max(dims, 4), min(max(cosine, 0.0), 0.999)
    cosines, density, tail = _tail(dims)
    _, _, rest = _tail(dims - 1)  # of the second vector's part that is at right angles to the first
    height, both = 0.0, 0.0
    for i in range(0, len(cosines), 20):
        needed = (cosines[i] - cosine * cosines[i:]) / np.sqrt((1 - cosine**2) * (1 - cosines[i:] ** 2))
        reach = np.interp(np.abs(needed), cosines, rest, right=0.0)
        shared = float(density[i:] @ np.where(needed < 0, 1 - reach, reach))
        if both and shared < 0.15 * tail[i]:
            break
        height, both = float(cosines[i]), shared
        if rows * tail[i] <= COMPANY:
            break
    directions = SHARED / both / ROTATIONS
    blocks = 2
    while directions ** (1 / blocks) > CODES:
        blocks += 1
    return Filters(height, ROTATIONS * (blocks - 1), blocks, math.ceil(directions ** (1 / blocks)))


@functools.lru_cache(maxsize=4 * ROTATIONS)
def _code(dims: int, number: int, blocks: int, codes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation of ``dims`` dimensions and the unit codes of each block."""
    rng = np.random.default_rng([dims, number])
    rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    found = []
    for block in np.array_split(np.arange(dims), blocks):
        code = rng.normal(size=(codes, len(block)))
        length = np.linalg.norm(code, axis=1, keepdims=True)
        found.append(code / np.where(length, length, 1) * np.sqrt(len(block) / dims))
    return rotation, found


def passed_filters(vectors: np.ndarray, filters: Filters) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of every filter of all rotations that each unit vector passes."""
    found = [_passed(vectors, filters, number) for number in range(filters.rotations)]
    numbers = [f * filters.rotations + number for number, (_, f) in enumerate(found)]
    return np.concatenate([rows for rows, _ in found]), np.concatenate(numbers)


def _passed(vectors: np.ndarray, filters: Filters, number: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of one rotation.

    Goes on from block to block with those beginnings of directions that can still reach
    the height. Every vector passes at least the filter nearest to it.
    """
    rotation, codes = _code(vectors.shape[1], number, filters.blocks, filters.codes)
    turned = vectors @ rotation
    scores, start = [], 0
    for code in codes:
        scores.append(turned[:, start : start + code.shape[1]] @ code.T)
        start += code.shape[1]
    best = np.stack([s.max(1) for s in scores])
    needed = np.minimum(filters.height, best.sum(0)) - 1e-12
    rows, found, sums = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
    for i, score in enumerate(scores):
        reached = sums[:, None] + score[rows]
        at, code = np.nonzero(reached + best[i + 1 :].sum(0)[rows, None] >= needed[rows, None])
        rows, found, sums = rows[at], found[at] * filters.codes + code, reached[at, code]
    return rows, found


def _pass(frames, rows: int, cosine: float):
    for frame in frames:
        sizes = frame["embedding"].map(len).to_numpy()
        for dims in np.unique(sizes):
            same, filters = frame[sizes == dims], filters_for(rows, int(dims), cosine)
            step = max(64_000 // filters.codes, 1)  # bounds the scores held at once
            for start in range(0, len(same), min(step, 1_000)):
                yield _caps(same.iloc[start : start + min(step, 1_000)], filters)


def _caps(part: pd.DataFrame, filters: Filters) -> pd.DataFrame:
    """The ``CAPS`` of vectors with equally many dimensions."""
    vectors = np.stack(part["embedding"]).astype(np.float64)
    rows, numbers = passed_filters(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), filters)
    order = np.argsort(rows, kind="stable")
    rows, numbers = rows[order], numbers[order]
    passed = np.empty(len(part), object)
    passed[:] = np.split(numbers, np.searchsorted(rows, np.arange(1, len(part))))
    found = part.iloc[rows].reset_index(drop=True)
    return found.assign(dims=vectors.shape[1], filter=numbers, passed=passed[rows])[[*CAPS]]


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each place of a link matrix the first place that links lead to."""
    roots = np.full(len(linked), -1)
    for start in range(len(linked)):
        edge = np.array([start] if roots[start] < 0 else [], int)
        while len(edge):
            roots[edge] = start
            edge = np.flatnonzero(linked[edge].any(0) & (roots < 0))
    return roots


def _group_links(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """(node, root, near) of the vectors in ``group`` with links that no earlier group has.

    A pair of vectors meets in every filter that both pass, and counts in the first.
    """
    vectors = np.stack(group["embedding"]).astype(np.float64)
    lengths = np.linalg.norm(vectors, axis=1)
    linked = vectors @ vectors.T >= cosine * np.outer(lengths, lengths)
    own = group["own"].to_numpy()
    if own[0] != group["other"].iloc[0]:  # two pieces meet; each has a group for itself too
        linked &= own[:, None] != own
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(1))
    group, linked = group.iloc[some], linked[np.ix_(some, some)]
    if len(some):
        filters, places = np.concatenate(group["passed"].to_list()), np.repeat(np.arange(len(some)), group["passed"].map(len))
        earlier = filters < group["filter"].iloc[0]
        order = np.argsort(filters[earlier], kind="stable")
        filters, places = filters[earlier][order], places[earlier][order]
        for both in np.split(places, np.flatnonzero(np.diff(filters)) + 1):
            linked[np.ix_(both, both)] = False
    nodes = group["node"].to_numpy()
    found = pd.DataFrame({"node": nodes, "root": nodes[_roots(linked)], "near": linked @ group["copies"].to_numpy()})
    return found[found["near"] > 0]


def _verify(frames, cosine: float):
    """The links of a partition sorted by key; a key's rows may lie in several frames."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        whole = frame["key"].to_numpy() != frame["key"].iloc[-1]
        rest = frame[~whole]
        for _, group in frame[whole].groupby("key", sort=False):
            yield _group_links(group, cosine)
    if rest is not None:
        yield _group_links(rest, cosine)


def near_vectors(classes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of the different vectors ``classes`` (node, embedding, copies), summed up as (node, root, near).

    The ``near`` of a node's rows add up to the copies of all other vectors with at least
    ``cosine``. Its links lead to each ``root``, and these steps join the same vectors together
    as all links do. So a crowd of near vectors gives a few rows for each, not one for each pair.
    """
    rows = classes.count()
    passed = stored(classes.mapInPandas(lambda frames: _pass(frames, rows, cosine), ", ".join(f"{name} {kind}" for name, kind in CAPS.items())), "caps")
    pieces = passed.groupBy("dims", "filter").agg(F.ceil(F.count(F.lit(1)) / PIECE).cast("int").alias("pieces"), F.count(F.lit(1)).alias("n"))
    dealt = passed.join(pieces.filter("n > 1"), ["dims", "filter"])
    # The pieces of a crowded filter meet two by two, each pair of pieces in a group of its own.
    own = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    dealt = dealt.withColumn("own", own).withColumn("other", other)
    key = F.concat_ws(",", "dims", "filter", F.least("own", "other"), F.greatest("own", "other"))
    grouped = dealt.select(key.alias("key"), "own", "other", "filter", "passed", "node", "copies", "embedding")
    grouped = grouped.repartition("key").sortWithinPartitions("key")
    return grouped.mapInPandas(lambda frames: _verify(frames, cosine), "node bigint, root bigint, near bigint")


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with at least ``cosine``, ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks it. Equal vectors are compared once
    and counted as often as they occur. Vectors that are null, empty or zero, that hold a
    null or a number that isn't finite, or whose id is null link with nothing. Rows that
    repeat an id are vectors of their own.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", "embedding", usable.alias("usable"))
    equal = rows.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    classes = stored(equal.withColumn("node", F.monotonically_increasing_id()), "classes")
    links = stored(near_vectors(classes.select("node", "embedding", "copies"), cosine), "vector-links")
    near = links.groupBy("node").agg(F.sum("near").alias("near"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = classes.drop("embedding").join(near, "node", "left").join(groups, "node", "left").select(
        "node", "first_id", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("grp")
    )
    least = nodes.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    linked = rows.filter("usable").join(classes.select("embedding", "node"), "embedding").join(nodes.join(least, "grp"), "node")
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = linked.select("vec_id", "n_links", "component_id").unionByName(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def corpus_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """The links and groups of all ``embeddings``."""
    return link_vectors(read(spark, folder, "embeddings", "vec_id", "embedding"))
