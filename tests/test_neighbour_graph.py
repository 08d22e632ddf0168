"""Searches that follow the neighbour graph, against exact search."""

import numpy as np
from starloom.plans.vectors import read_vectors, valid_rows, vector_graph_index
from tests.conftest import data


def follow(vectors, neighbors, entries, query, kept=64):
    """The rows seen, nearest first, once the ``kept`` nearest have all been followed."""
    seen, followed = {}, set()

    def see(ids):
        new = [i for i in ids if i not in seen]
        seen.update(zip(new, (float(np.linalg.norm(vectors[i] - query)) for i in new)))

    see(entries)
    while True:
        nearest = sorted(seen, key=lambda i: (seen[i], i))
        ahead = next((i for i in nearest[:kept] if i not in followed), None)
        if ahead is None:
            return [(i, seen[i]) for i in nearest]
        followed.add(ahead)
        see(neighbors[ahead])


def check(rows, vectors, searches, least):
    neighbors = {r.vec_id: r.neighbors for r in rows}
    entries = [r.vec_id for r in rows if r.is_entry]
    assert neighbors.keys() == vectors.keys() and 1 <= len(entries) <= -(-len(rows) // 1000)
    for i, links in neighbors.items():
        assert len(links) <= 32 and len(set(links)) == len(links) and i not in links and vectors.keys() >= set(links)
    found = due = 0
    ids, table = list(vectors), np.stack(list(vectors.values()))
    for i in ids[:: max(1, len(ids) // searches)]:
        others = np.sort(np.linalg.norm(table - vectors[i], axis=1)[np.array(ids) != i])[:3]
        answers = [d for j, d in follow(vectors, neighbors, entries, vectors[i]) if j != i][:3]
        found += sum(d <= others[-1] + 1e-9 for d in answers)
        due += len(others)
    assert found >= least * due


def test_searches_find_the_nearest_stored_words(spark):
    folder = data("sf0.01")
    vectors = {r.vec_id: np.array(r.vec) for r in valid_rows(read_vectors(spark, folder)).collect()}
    check(vector_graph_index(spark, folder).collect(), vectors, 100, 0.9)
