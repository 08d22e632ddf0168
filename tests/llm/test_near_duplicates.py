"""Links of fingerprints and vectors against comparing all pairs."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from starloom.llm.cap_filters import COMPANY, filters_for, link_vectors, passed_filters
from starloom.operators.components import connected_components
from starloom.llm.fingerprints import fingerprint, likeness, near_counts, near_fingerprints
from starloom.llm.fingerprints import simhash as weighted_simhash
from starloom.llm.simhash_dedup import drop_near_duplicates, linked_fingerprints, near_duplicates, simhash


def components(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(201, 200), (200, 202), (202, 201), (300, 300)]
    pairs += [(None, 5), (5, 4)]
    got = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    nodes = {n for p in pairs for n in p if None not in p and p[0] != p[1]}
    assert {r.node: r.component for r in got} == components(nodes, [p for p in pairs if set(p) <= nodes])
    assert len(got) == len(nodes)


def test_fingerprint_bits_follow_the_majority():
    text = "One two x THREE four\n two  three four É"
    words = ["one", "two x", "three", "four", "two", "three", "four", "É"]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text, 3) % (1 << 64) == expected
    assert simhash("Two words", 3) % (1 << 64) == xxh64_intdigest(b"two words", 42)
    assert simhash(" \n", 3) == simhash(None, 3) == 0


def test_linked_fingerprints_join_what_all_pairs_join(spark):
    draw = random.Random(3)
    values = set()
    for _ in range(60):  # clouds of fingerprints that differ in few bits
        base = draw.getrandbits(64)
        values |= {base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for _ in range(20)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    for bits in (0, 2):
        got = {(r.a, r.b) for r in linked_fingerprints(prints, bits).collect()}
        near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= bits]
        assert {tuple(sorted(p)) for p in got} <= {tuple(sorted(p)) for p in near}
        assert components(signed, got) == components(signed, near)


def test_near_duplicate_documents(spark, odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    empty = [r for r in rows if r.fp == 0]
    assert len(empty) == 4 and {r.component_id for r in empty} == {-2}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = {(r.component_id, r.fp) for r in rows}
    assert kept.count() == len(groups)  # no two of these texts are near each other without being equal
    assert kept.filter("doc_id is null and text = 'no id'").count() == 1
    assert drop_near_duplicates(no_docs).count() == near_duplicates(no_docs).count() == 0


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(150, 32))
    vectors = np.repeat(centres, 6, axis=0) + draw.normal(size=(900, 32)) * draw.uniform(0, 0.6, (900, 1))
    vectors = np.concatenate([vectors, vectors[:40] * 2, np.repeat(vectors[:1], 30, axis=0)]).astype(np.float32)
    odd = [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [None, *[1.0] * 31]), (5004, [float("nan"), *[1.0] * 31]), (5005, [float("inf")] * 32), (None, vectors[0].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<float>")
    got = link_vectors(table).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = np.triu(unit @ unit.T >= 0.9, 1)
    links = close.sum(0) + close.sum(1)
    found = {r.vec_id: r for r in got if r.vec_id is not None and r.vec_id < 5000}
    assert len(got) == len(vectors) + len(odd) and len(found) == len(vectors)
    assert all(found[i].n_links <= links[i] for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.99 * links.sum()
    groups = components(range(len(vectors)), zip(*np.nonzero(close)))
    assert sum(found[i].component_id == groups[i] for i in found) >= 0.99 * len(found)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in got if r.vec_id is None or r.vec_id >= 5000)
    assert link_vectors(table.limit(0)).count() == 0


def test_filters_of_large_tables_stay_small_and_find_pairs():
    draw = np.random.default_rng(9)
    for dims in (64, 384):
        one, other = draw.normal(size=(2, 300, dims))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (one * other).sum(1, keepdims=True) * one
        near = 0.9 * one + np.sqrt(0.19) * other / np.linalg.norm(other, axis=1, keepdims=True)
        for rows in (50_000, 1_000_000, 100_000_000):
            filters = filters_for(rows, dims, 0.9)
            passed = [set(zip(*map(np.ndarray.tolist, passed_filters(v, filters)))) for v in (one, near)]
            assert len({row for row, _ in passed[0] & passed[1]}) >= 0.97 * len(one)
            chance = len(passed[0]) / len(one) / (filters.rotations * filters.codes**filters.blocks)
            assert rows * chance < 2 * COMPANY  # vectors in a filter that aren't near


def test_near_fingerprints_finds_all_within_the_radius(spark):
    draw = random.Random(4)
    bases = [draw.getrandbits(128) for _ in range(80)]
    prints = [b ^ sum(1 << k for k in draw.sample(range(128), draw.randint(0, 6))) for b in bases for _ in range(5)]
    table = spark.createDataFrame([(f"{p:032x}",) for p in [*prints, prints[0]]] + [(None,)], "fp string")
    got = {(int(r.query, 16), int(r.fp, 16), r.bits) for r in near_fingerprints(table, table, 3).collect()}
    assert got == {(a, b, (a ^ b).bit_count()) for a in prints for b in prints if (a ^ b).bit_count() <= 3}


def test_near_counts_equal_those_of_all_pairs(spark):
    draw = random.Random(8)
    bases = [draw.getrandbits(128) for _ in range(60)] + [0, (1 << 128) - 1]
    prints = [b ^ sum(1 << k for k in draw.sample(range(128), draw.randint(0, 5))) for b in bases for _ in range(5)]
    prints += [bases[0] ^ 1 << k for k in range(0, 128, 2)] + prints[:20] + prints[:1] * 9  # a crowd, and copies
    table = spark.createDataFrame([(f"{p:032x}",) for p in prints] + [(None,)], "fp string")
    for radius in (0, 3, 4):
        expected = {f"{a:032x}": sum((a ^ b).bit_count() <= radius for b in prints) - 1 for a in prints}
        for piece in (7, 1_000):  # crowds in pieces, and whole
            got = near_counts(table, radius, piece).collect()
            assert {r.fp: r.near for r in got} == expected and len(got) == len(expected)
    assert near_counts(table.limit(0)).count() == 0


def test_weighted_fingerprint_bits_equal_plain_votes():
    text = "the cat sat on the cat\n\n  The Cat sat É"
    words = text.lower().split()
    counts = defaultdict(int)
    for pair in zip(words, words[1:] + [""]):
        counts[pair] += 1
    size = (1 << 64) - 1

    def mixed(x, seed):
        x = (x ^ seed) * 0x9E3779B97F4A7C15 & size
        x = (x ^ x >> 32) * 0xD6E8FEB86659FD93 & size
        return x ^ x >> 32

    votes = [0.0] * 128
    for (one, two), count in counts.items():
        hashes = [xxh64_intdigest(w.encode()) if w else 0 for w in (one, two)]
        term = (hashes[0] * 3 + mixed(hashes[1], 1)) & size
        bits = mixed(term, 2) | mixed(term, 3) << 64
        weight = (len(one) + len(two)) * count**0.5
        votes = [v + (weight if bits >> b & 1 else -weight) for b, v in enumerate(votes)]
    assert int(weighted_simhash(text), 16) == sum(1 << b for b, v in enumerate(votes) if v > 0)
    assert weighted_simhash(None) == weighted_simhash(" \n") == "0" * 32


def test_likeness_follows_shared_text(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(4000)]
    one = " ".join(words[:600])
    texts = [(0, one, one), (1, one, " ".join(words[:400] + words[1000:1200])), (2, one, " ".join(words[2000:2600])), (3, None, "")]
    rows = spark.createDataFrame(texts, "i int, a string, b string").select("i", likeness(fingerprint("a"), fingerprint("b")).alias("x")).collect()
    same, part, other, empty = (r.x for r in sorted(rows))
    assert same == empty == 1 and 0.4 < part < 0.9 and other < 0.3
