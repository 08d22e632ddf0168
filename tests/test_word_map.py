"""Word groups against a plain search, and the map against numpy."""

import numpy as np
import pytest

from starloom.operators.linkage import linked_groups
from starloom.plans.word_map import project


def table(spark, vectors):
    rows = [(i, f"w{i}", [float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, text string, vec array<float>")


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_groups_follow_chains(spark, block_rows):
    rng = np.random.default_rng(3)
    vectors = rng.uniform(0, 10, size=(120, 2)).astype(np.float32)
    vectors[100:] = vectors[:20]  # copies
    vectors[50:60] = [[20 + i, 0] for i in range(10)]  # a chain whose steps are exactly 1
    wide = vectors.astype(float)
    near = np.sqrt(((wide[:, None] - wide[None]) ** 2).sum(axis=2)) < 1.0
    group = np.arange(len(vectors))
    while True:
        least = np.where(near, group[None], len(group)).min(axis=1)
        if (least == group).all():
            break
        group = least
    got = {r.vec_id: r.group_id for r in linked_groups(table(spark, vectors), 1.0, block_rows).collect()}
    assert got == dict(enumerate(group.tolist()))
    assert got[50] == 50 and got[51] == 51


def test_empty_table_and_bad_limit(spark):
    none = table(spark, [[0.0]]).limit(0)
    assert linked_groups(none, 1.0).count() == 0
    with pytest.raises(ValueError):
        linked_groups(none, 0.0)


def test_map_matches_numpy(spark):
    vectors = (np.random.default_rng(1).normal(size=(80, 5)) * [5, 3, 1, 1, 0.1] + 7).astype(np.float32)
    got = np.array([[r.x, r.y] for r in project(table(spark, vectors)).orderBy("vec_id").collect()])
    centred = vectors.astype(float) - vectors.astype(float).mean(axis=0)
    expected = centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T
    expected *= np.where(expected.max(axis=0) >= -expected.min(axis=0), 1, -1)
    assert np.allclose(got, expected, atol=1e-8)


def test_map_without_variation(spark):
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        df = table(spark, vectors or [[0.0, 0.0]]).limit(len(vectors))
        assert [(r.x, r.y) for r in project(df).collect()] == [(0.0, 0.0)] * len(vectors)
