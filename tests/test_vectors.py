"""Vector checks, exact top-k against brute force, and the IVF index laws."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.functions.vectors import is_valid_vector, l2_distance, vector_fault
from starloom.operators.ivf import IvfIndex, StaleIndex, first_rows_as_centroids
from starloom.operators.kmeans import cell_counts, kmeans
from starloom.operators.knn import nearest_to_vector, top_k_blocked
from starloom.plans.vector_table import VectorTable


def brute_top_k(q, c, k, exclude_self=False):
    out = {}
    for qi, qv in q.items():
        cand = [(float(np.sqrt(((np.asarray(v, float) - np.asarray(qv, float)) ** 2).sum())), ci) for ci, v in c.items() if not (exclude_self and ci == qi)]
        out[qi] = [ci for _, ci in sorted(cand)[:k]]
    return out


def random_vectors(n, dim, seed, copies=0):
    rng = np.random.default_rng(seed)
    vecs = rng.normal(size=(n, dim)).astype(np.float32)
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    rows = {i: vecs[i].tolist() for i in range(n)}
    for j in range(copies):  # exact copies under new ids, as retried inserts leave them
        rows[n + j] = rows[j]
    return rows


def test_hand_checked_nearest(spark):
    corpus = spark.createDataFrame(
        [(1, "a", [0.0, 0.0]), (2, "b", [3.0, 4.0]), (3, "c", [0.0, 5.0]), (4, "d", [1.0, 0.0])],
        "vec_id bigint, text string, vec array<float>",
    )
    got = nearest_to_vector(corpus, [0.0, 0.0], 3).orderBy("rank").collect()
    assert [(r["text"], r["distance"]) for r in got] == [("a", 0.0), ("d", 1.0), ("b", 5.0)]


def test_faults_and_validity(spark):
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, [1.0, None, 2.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0, 3.0])], "id int, vec array<float>"
    )
    got = {r["id"]: (r["f"], r["ok"]) for r in df.select("id", vector_fault("vec", 3).alias("f"), is_valid_vector("vec", 3).alias("ok")).collect()}
    assert got == {
        1: ("null_vector", False), 2: ("wrong_length", False), 3: ("null_element", False),
        4: ("wrong_length", False), 5: (None, True),
    }


def test_distance_is_symmetric_and_non_negative(spark):
    rows = random_vectors(20, 8, 1)
    df = spark.createDataFrame([(i, v) for i, v in rows.items()], "id int, vec array<float>")
    pairs = df.alias("a").join(df.alias("b")).select(
        F.col("a.id").alias("i"), F.col("b.id").alias("j"), l2_distance(F.col("a.vec"), F.col("b.vec")).alias("d")
    ).collect()
    d = {(r["i"], r["j"]): r["d"] for r in pairs}
    assert all(v >= 0 for v in d.values())
    assert all(abs(d[(i, j)] - d[(j, i)]) < 1e-12 for i, j in d)
    assert all(d[(i, i)] == 0 for i in rows)


@pytest.mark.parametrize("block_rows", [7, 64])
def test_blocked_top_k_equals_brute_force(spark, block_rows):
    corpus = random_vectors(150, 16, 2, copies=10)
    queries = random_vectors(40, 16, 3)
    cdf = spark.createDataFrame([(i, f"w{i}", v) for i, v in corpus.items()], "vec_id bigint, text string, vec array<float>")
    qdf = spark.createDataFrame([(i, v) for i, v in queries.items()], "q_id bigint, q_vec array<float>")
    got = top_k_blocked(qdf, cdf, 3, payload=("text",), block_rows=block_rows).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["q_id"], []).append((r["rank"], r["vec_id"], r["text"]))
    expected = brute_top_k(queries, corpus, 3)
    assert {q: [v for _, v, _ in sorted(rs)] for q, rs in by_q.items()} == expected
    assert all(t == f"w{v}" for rs in by_q.values() for _, v, t in rs)


def test_self_excluded_graph_with_copies(spark):
    corpus = random_vectors(60, 8, 4, copies=5)
    cdf = spark.createDataFrame([(i, v) for i, v in corpus.items()], "vec_id bigint, vec array<float>")
    qdf = cdf.select(F.col("vec_id").alias("q_id"), F.col("vec").alias("q_vec"))
    got = top_k_blocked(qdf, cdf, 3, exclude_self=True, block_rows=16).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["q_id"], []).append((r["rank"], r["vec_id"], r["distance"]))
    assert {q: [v for _, v, _ in sorted(rs)] for q, rs in by_q.items()} == brute_top_k(corpus, corpus, 3, exclude_self=True)
    # a copy is its original's nearest neighbour, at distance 0
    assert sorted(by_q[60])[0][1:] == (0, 0.0)


def build(spark, corpus, cells=6):
    cdf = spark.createDataFrame([(i, f"w{i}", v) for i, v in corpus.items()], "vec_id bigint, text string, vec array<float>")
    index = IvfIndex.build(spark, cdf, tempfile.mkdtemp(prefix="ivf-") + "/index", first_rows_as_centroids(cdf, cells))
    return cdf, index


def test_index_laws(spark):
    corpus = random_vectors(120, 8, 5, copies=4)
    cdf, index = build(spark, corpus)
    cells = {r["vec_id"]: r["cell"] for r in index.vectors().select("vec_id", "cell").collect()}
    assert set(cells) == set(corpus)
    for cell in range(6):  # every centroid row lies in its own cell
        assert cells[cell] == cell
    assert sum(r["n_vectors"] for r in index.cell_stats().collect()) == len(corpus)
    q = corpus[3]
    full = index.search(q, 5, nprobe=6).orderBy("rank").collect()
    exact = nearest_to_vector(cdf, q, 5).orderBy("rank").collect()
    assert [r["vec_id"] for r in full] == [r["vec_id"] for r in exact]
    one = index.search(q, 5, nprobe=1).collect()
    assert all(cells[r["vec_id"]] == cells[3] for r in one)


def test_batch_index_search(spark):
    corpus = random_vectors(120, 8, 6)
    _, index = build(spark, corpus)
    queries = random_vectors(25, 8, 7)
    qdf = spark.createDataFrame([(1000 + i, v) for i, v in queries.items()], "q_id bigint, q_vec array<float>")
    expected = brute_top_k({1000 + i: v for i, v in queries.items()}, corpus, 3)
    for rows in (index.search_batch(qdf, 3, nprobe=6).collect(), index.search_batch_exact(qdf, 3).collect()):
        got = {}
        for r in rows:
            got.setdefault(r["q_id"], []).append((r["rank"], r["vec_id"]))
        assert {q: [v for _, v in sorted(rs)] for q, rs in got.items()} == expected


def test_appended_vectors_keep_centroids(spark):
    corpus = random_vectors(80, 8, 8)
    _, index = build(spark, corpus)
    before = index.centroids.copy()
    extra = random_vectors(90, 8, 9)
    new = spark.createDataFrame([(i, f"w{i}", v) for i, v in extra.items() if i >= 80], "vec_id bigint, text string, vec array<float>")
    added = index.append(new).collect()
    again = index.append(new).collect()
    assert len(added) == 10 and again == []
    reopened = IvfIndex.open(spark, index.path)
    assert np.array_equal(reopened.centroids, before)
    assert reopened.vectors().count() == 90


def test_rebuild_makes_old_index_stale(spark):
    corpus = random_vectors(30, 384, 10)
    cdf = spark.createDataFrame([(i, f"w{i}", v) for i, v in corpus.items()], "vec_id bigint, text string, vec array<float>")
    table = VectorTable(spark, tempfile.mkdtemp(prefix="vt-") + "/vectors")
    table.rebuild(cdf)
    path = tempfile.mkdtemp(prefix="ivf-") + "/index"
    IvfIndex.build(spark, table.read(), path, first_rows_as_centroids(table.read(), 4), build_id=table.build_id())
    table.open_index(path)
    table.rebuild(cdf.filter("vec_id < 10"))
    assert table.read().count() == 10
    with pytest.raises(StaleIndex):
        table.open_index(path)


def test_retried_append_is_not_doubled(spark):
    corpus = random_vectors(20, 384, 11)
    cdf = spark.createDataFrame([(i, f"w{i}", v) for i, v in corpus.items()], "vec_id bigint, text string, vec array<float>")
    table = VectorTable(spark, tempfile.mkdtemp(prefix="vt-") + "/vectors")
    table.rebuild(cdf.filter("vec_id < 10"))
    table.append(cdf.filter("vec_id between 10 and 14"), "b1")
    table.append(cdf.filter("vec_id between 10 and 14"), "b1")
    table.append(cdf.filter("vec_id >= 12"), "b1")  # another batch under a used id
    assert sorted(r["vec_id"] for r in table.read().collect()) == list(range(20))


def test_kmeans_reaches_a_fixed_point(spark):
    corpus = random_vectors(200, 8, 12, copies=20)
    cdf = spark.createDataFrame([(i, v) for i, v in corpus.items()], "vec_id bigint, vec array<float>")
    cents, _ = kmeans(cdf, 5)
    counts = {r["cell"]: r["n_vectors"] for r in cell_counts(cdf, cents).collect()}
    assert sorted(counts) == list(range(5)) and sum(counts.values()) == len(corpus)
    x = np.array([corpus[i] for i in sorted(corpus)], dtype=np.float64)
    assign = np.argmin(((x[:, None, :] - cents[None]) ** 2).sum(-1), axis=1)
    for cell in range(5):
        assert np.allclose(x[assign == cell].mean(axis=0), cents[cell], atol=1e-9)


def test_exact_duplicates_group_text_and_vector(spark):
    from starloom.plans.vectors import exact_duplicates

    rows = [
        (1, "a", [1.0, 2.0]), (2, "a", [1.0, 2.0]), (3, "a", [1.0, 2.0, 0.0]),
        (4, None, [None, 1.0]), (5, None, [None, 1.0]), (6, "b", [None, 1.0]),
        (7, "b", None), (8, "b", None), (9, "A", [1.0, 2.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, text string, vec array<float>")
    got = sorted(tuple(r) for r in exact_duplicates(df).collect())
    assert got == [(1, "a", 2), (4, None, 2)]


def test_top_k_within_each_cell_equals_brute_force(spark):
    corpus = random_vectors(90, 8, 13, copies=3)
    cells = {i: i % 4 for i in corpus}
    cdf = spark.createDataFrame([(i, cells[i], v) for i, v in corpus.items()], "vec_id bigint, cell int, vec array<float>")
    qdf = cdf.select(F.col("vec_id").alias("q_id"), F.col("vec").alias("q_vec"))
    got = top_k_blocked(qdf, cdf, 2, rank_within="cell", exclude_self=True, block_rows=20).collect()
    by = {}
    for r in got:
        by.setdefault((r["q_id"], r["cell"]), []).append((r["rank"], r["vec_id"]))
    for c in range(4):
        members = {i: v for i, v in corpus.items() if cells[i] == c}
        expected = brute_top_k(corpus, members, 2, exclude_self=True)
        for q, ids in expected.items():
            assert [v for _, v in sorted(by.get((q, c), []))] == ids


def test_exact_indexed_search_on_stored_vectors(spark, duck_small):
    from starloom.plans import vectors
    from tests.conftest import data
    from tests.helpers import assert_matches_sql

    valid = vectors.valid_rows(vectors.read_vectors(spark, data("sf0.001")))
    queries = valid.select(F.col("vec_id").alias("q_id"), F.col("vec").alias("q_vec"))
    top = vectors.current_index(spark, data("sf0.001")).search_batch_exact(queries, 3, exclude_self=True)
    graph = top.select(F.col("q_id").alias("vec_id"), "rank", F.col("vec_id").alias("neighbor_vec_id"), "distance")
    assert_matches_sql(graph, duck_small, vectors.KNN_GRAPH_SQL)


def test_learned_centroids_are_a_fixed_point_on_stored_vectors(spark):
    from starloom.plans import vectors
    from tests.conftest import data

    got = vectors.kmeans_centroids(spark, data("sf0.001"), c=4).collect()
    cents = np.array([r["centroid"] for r in sorted(got, key=lambda r: r["cell"])])
    rows = vectors.valid_rows(vectors.read_vectors(spark, data("sf0.001"))).collect()
    x = np.array([r["vec"] for r in rows], dtype=np.float64)
    d = np.sqrt(((x[:, None, :] - cents[None]) ** 2).sum(-1))
    assign = np.argmin(d, axis=1)
    assert [r["n_vectors"] for r in sorted(got, key=lambda r: r["cell"])] == [int((assign == c).sum()) for c in range(4)]
    for c in range(4):
        assert (assign == c).any() and np.allclose(x[assign == c].mean(axis=0), cents[c], atol=1e-9)


def test_embedding_map_round_trip(spark):
    from starloom.plans import vectors
    from tests.conftest import data

    for folder in (data("sf0.001"), data("odd")):
        packed = vectors.embedding_map(spark, folder)
        assert all(len(r["entry"]) == 1 for r in packed.collect())
        back = sorted(tuple(r) for r in vectors.unpack_embedding_map(packed).collect())
        stored = vectors.read_vectors(spark, folder).filter("text is not null and vec is not null")
        assert back == sorted(tuple(r) for r in stored.select("vec_id", "text", "vec").collect())


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_learned_cells_find_nearly_all_neighbours(spark, size):
    from tests.conftest import data
    from starloom.plans.vectors import knn_graph, nearest_k_approx_batch

    def graph(query):
        return {(r.vec_id, r.neighbor_vec_id): r.distance for r in query(spark, data(size)).collect()}

    exact, found = graph(knn_graph), graph(nearest_k_approx_batch)
    assert len(found) == len(exact)
    assert len(exact.keys() & found.keys()) >= 0.9 * len(exact)
    assert all(abs(exact[p] - found[p]) < 1e-9 for p in exact.keys() & found.keys())


def test_tiles_give_the_same_neighbours(spark, monkeypatch):
    from starloom.operators import knn

    rows = random_vectors(60, 5, seed=4, copies=9)
    df = spark.createDataFrame(list(rows.items()), "vec_id bigint, vec array<float>")
    search = knn._block_search(3, True, "q_id", "q_vec", "vec_id", "vec", (), ("q_id", "_g", "vec_id", "distance"))
    c = df.toPandas()
    monkeypatch.setattr(knn, "TILE_ROWS", 8)
    got = search((0,), c.rename(columns={"vec_id": "q_id", "vec": "q_vec"}), c)
    found = {q: g.sort_values(["distance", "vec_id"])["vec_id"].tolist() for q, g in got.groupby("q_id")}
    assert found == brute_top_k(rows, rows, 3, exclude_self=True)


def test_index_is_kept_until_its_table_changes(spark, tmp_path):
    from tests.conftest import data
    from starloom.plans.vectors import current_index, read_vectors

    vectors = read_vectors(spark, data("sf0.001"))
    vectors.write.parquet(f"{tmp_path}/word_vectors.parquet")
    first = current_index(spark, str(tmp_path))
    assert current_index(spark, str(tmp_path)).path == first.path
    vectors.limit(5).write.mode("append").parquet(f"{tmp_path}/word_vectors.parquet")
    assert current_index(spark, str(tmp_path)).path != first.path


def made_up_table(spark, rows):
    table = VectorTable(spark, tempfile.mkdtemp(prefix="vt-") + "/vectors")
    table.rebuild(spark.createDataFrame(rows, "vec_id bigint, text string, vec array<float>"), dim=3)
    return table


def test_a_rebuild_stopped_halfway_leaves_the_old_table(spark):
    table = made_up_table(spark, [(i, f"w{i}", [float(i), 0.0, 1.0]) for i in range(50)])
    path = tempfile.mkdtemp(prefix="ivf-") + "/index"
    IvfIndex.build(spark, table.read(), path, first_rows_as_centroids(table.read(), 4), build_id=table.build_id())
    before = table.read()
    halfway = spark.range(100).repartition(8).select(
        F.when(F.col("id") == 71, F.raise_error(F.lit("stopped")).cast("bigint")).otherwise(F.col("id")).alias("vec_id"),
        F.lit("new").alias("text"),
        F.array(*[F.lit(1.0)] * 3).alias("vec"),
    )
    with pytest.raises(Exception, match="stopped"):
        table.rebuild(halfway, dim=3)
    assert table.read().count() == before.count() == 50 and table.read().filter("text = 'new'").count() == 0
    assert table.open_index(path).vectors().count() == 50 and table.superseded() == []


def test_cleanup_keeps_one_row_for_each_text_and_vector(spark):
    nan = float("nan")
    vectors = {1: [0.0, 1.0, nan], 2: [-0.0, 1.0, nan], 3: [0.0, 1.0, 2.0], 4: [0.0, 1.0, nan], 5: [0.0, 1.0, 2.0]}
    texts = {1: "a", 2: "a", 3: "a", 4: "A", 5: None}
    rows = [(i, texts[i], v) for i, v in vectors.items()] + [(i, None, [0.0, 1.0, 2.0]) for i in range(6, 40)]
    table = made_up_table(spark, rows)
    old = table.build_id()
    assert {r.vec_id: r.n_rows for r in table.remove_repeats().collect()} == {1: 2, 3: 1, 4: 1, 5: 35}
    assert table.build_id() != old and [f.rsplit("/", 1)[1] for f in table.superseded()] == [old]
    assert {r.vec_id: r.n_rows for r in table.remove_repeats().collect()} == {1: 1, 3: 1, 4: 1, 5: 1}
    assert {r.vec_id for r in table.read().collect()} == {1, 3, 4, 5}


def test_indexed_searches_leave_the_table_alone(spark, monkeypatch):
    from starloom.plans import vectors
    from tests.conftest import data

    folder = data("sf0.001")
    row = vectors.valid_rows(vectors.read_vectors(spark, folder)).filter("length(text) between 1 and 50").orderBy(F.desc("vec_id")).first()
    exact = [tuple(r) for r in vectors.nearest_k(spark, folder, q=row.vec_id).collect()]
    words = [tuple(r) for r in vectors.semantic_search_stored(spark, folder, row.text).collect()]
    vectors.current_index(spark, folder)
    monkeypatch.setattr(vectors, "read_vectors", None)  # reading the table would fail
    assert [tuple(r) for r in vectors.nearest_k_indexed(spark, folder, q=row.vec_id, nprobe=16).collect()] == exact
    assert [tuple(r) for r in vectors.semantic_search_indexed(spark, folder, row.text, nprobe=16).collect()] == words
    assert vectors.nearest_k_indexed(spark, folder, q=-5).collect() == vectors.semantic_search_indexed(spark, folder, "no such word").collect() == []


def test_directory_finds_appended_rows(spark, monkeypatch):
    from starloom.operators import ivf

    monkeypatch.setattr(ivf, "DIRECTORY_ROWS", 10)
    rows = spark.createDataFrame([(i, f"w{i % 7}", [float(i), 1.0]) for i in range(40)], "vec_id bigint, text string, vec array<float>")
    index = IvfIndex.build(spark, rows.filter("vec_id < 30"), tempfile.mkdtemp(prefix="ivf-") + "/i", n_cells=3)
    index.append(rows)
    index = IvfIndex.open(spark, index.path)
    assert index.directory_parts == 4
    assert all(index.stored_vector(vec_id=i) == [float(i), 1.0] for i in (0, 17, 35))
    assert index.stored_vector(text="w5") == [5.0, 1.0] and index.stored_vector(text="w9") is None
    assert "PartitionFilters: [isnotnull(part" in index.located(text="w5")._jdf.queryExecution().toString()
