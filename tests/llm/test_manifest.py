"""Merkle manifests against trees built node by node."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest as M

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """The top of a tree over ``nodes``, and each node's siblings from below."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            other = place ^ 1
            beside[i] += [nodes[other]] if other < len(nodes) else []
            places[i] //= 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    tops, found = [], []
    for lang in order:
        members = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        top, beside = grow([leaf(r) for r in members])
        tops.append(top)
        found.append([(r[0], leaf(r), top, b) for r, b in zip(members, beside)])
    root, above = grow(tops)
    return sorted((str(i), own, top, root, digest(*b, *up)) for tree, up in zip(found, above) for i, own, top, b in tree)


@pytest.fixture(scope="module")
def rows():
    made = [(i * 3 - 50, "web" if i % 3 else None, "en" if i % 3 else f"l{i % 11}", i if i % 5 else None, f"text {i} é") for i in range(120)]
    return [*made, made[4], (None, None, None, None, None), (None, "a", "en", 1, ""), (7, "b", "en", 2, None), (7, "b", "en", 2, "x"), (8, "", "", 0, "")]


@pytest.mark.parametrize("span", [3, M.CLIMB])
def test_equals_trees_built_node_by_node(spark, rows, span):
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"leaf": F.lit("extra"), "place": F.lit(1), "mine": F.col("doc_id")})
    found = M.manifest(docs.repartition(5), keep=["mine"], span=span)
    found = found.withColumns({"digest": M.proof_digest(F.col("proof")), "folded": M.folded(F.col("leaf"), F.col("proof"))}).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.digest) for r in found) == expected(rows)
    assert all(r.folded == r.root and r.mine == r.doc_id for r in found)


def test_a_changed_document_leads_to_another_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs = docs.withColumn("received", M.document_leaf(text=F.concat("text", F.lit("."))))
    for row in M.manifest(docs, keep=["received"]).withColumn("folded", M.folded(F.col("received"), F.col("proof"))).collect():
        assert (row.folded == row.root) == (row.received == row.leaf)


def test_one_document_and_none(spark, rows):
    docs = spark.createDataFrame(rows[:1], SCHEMA)
    only = M.manifest(docs).first()
    assert only.leaf == only.subroot == only.root == leaf(rows[0]) and only.proof == []
    assert M.manifest(docs.limit(0)).collect() == []
