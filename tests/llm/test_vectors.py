"""Vector operators against brute force on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipwake.llm import near_vectors, pivots


def table(spark):
    r = np.random.default_rng(3)
    v = r.normal(size=(600, 16))
    v[100:160] = v[0] + r.normal(size=(60, 16)) * 0.05
    v[200:220] = v[1]
    v[230] = v[1] * 7
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    return v, spark.createDataFrame(rows + [(600 + i, x) for i, x in enumerate(odd)], "id long, vector array<double>")


def test_links_and_groups(spark):
    v, rows = table(spark)
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    close = u @ u.T >= 0.9
    np.fill_diagonal(close, False)
    got = {r.id: r for r in near_vectors.near_vector_groups(rows, near_vectors.NearVectors(cluster=300), block=32).collect()}
    assert [got[i].n_links for i in range(600)] == close.sum(axis=1).tolist()
    a, b = np.nonzero(close)
    assert [got[i].component for i in range(600)] == near_vectors.roots(a, b, 600).tolist()
    assert all((got[i].n_links, got[i].component) == (0, i) for i in range(600, 605))


def test_dense_groups_link_with_each_other(spark):
    r = np.random.default_rng(5)
    axes = np.linalg.qr(r.normal(size=(64, 3)))[0].T
    centres = [axes[0], 0.93 * axes[0] + np.sqrt(1 - 0.93**2) * axes[1], axes[2]]
    v = np.concatenate([c + r.normal(size=(n, 64)) * 1e-3 for c, n in zip(centres, (60, 60, 600))])
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id long, vector array<double>")
    got = {r.id: (r.n_links, r.component, r.kept) for r in near_vectors.near_vector_groups(rows).collect()}
    assert got == {i: (119, 0, i == 0) if i < 120 else (599, 120, i == 120) for i in range(720)}


def test_lone_pairs_are_found_across_clusters(spark):
    r = np.random.default_rng(6)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in r.normal(size=(2, 400, 64)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.905 * a + np.sqrt(1 - 0.905**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(np.r_[a, b])], "id long, vector array<double>")
    got = near_vectors.near_vector_groups(rows, near_vectors.NearVectors(cluster=25)).collect()
    assert {r.id: (r.n_links, r.component) for r in got} == {i: (1, i % 400) for i in range(800)}


def test_missing_links_are_noticed(spark, monkeypatch):
    _, rows = table(spark)
    groups = near_vectors.near_vector_groups(rows)
    assert near_vectors.recall(rows, groups) == 1
    with pytest.raises(ValueError, match="links"):
        near_vectors.audited(rows, groups.withColumn("n_links", F.col("n_links") - F.when(F.col("n_links") > 30, 5).otherwise(0)))
    monkeypatch.setattr(near_vectors, "close_pairs", lambda *_: iter(()))
    with pytest.raises(ValueError, match="links"):
        near_vectors.near_vector_groups(rows)


def nearest_by_hand(v, i, k):
    distance = np.sqrt(((v - v[i]) ** 2).sum(axis=1))
    return [int(j) for j in np.lexsort((np.arange(len(v)), distance)) if j != i][:k]


def test_nearest_vectors(spark):
    v, rows = table(spark)
    small = pivots.PivotIndex(pivots=64, lists=24, sample=300, least=60, part=0.2)
    found = pivots.nearest(rows, rows.filter("id % 50 = 0"), 10, small)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
        assert r.distance == pytest.approx(np.linalg.norm(v[r.id] - v[r.query_id]))
    assert sorted(got) == list(range(0, 600, 50)) and all(len(x) == 10 for x in got.values())
    assert got[200] == [1, *range(201, 210)]
    right = [len(set(x) & set(nearest_by_hand(v, i, 10))) for i, x in got.items()]
    assert sum(right) >= 0.9 * 10 * len(right)
    # however the table is split, the same vectors are measured
    again = pivots.nearest(rows.repartition(7), rows.filter("id % 50 = 0"), 10, small)
    assert again.exceptAll(found).isEmpty() and found.exceptAll(again).isEmpty()


def test_nearest_vectors_widens_until_enough_is_found(spark):
    v, rows = table(spark)
    narrow = pivots.PivotIndex(pivots=16, lists=2, least=1, part=0.001, recall=1.0)
    found = pivots.nearest(rows, rows.filter("id in (0, 7, 250)"), 5, narrow).orderBy("rank").collect()
    assert {i: [r.id for r in found if r.query_id == i] for i in (0, 7, 250)} == {i: nearest_by_hand(v, i, 5) for i in (0, 7, 250)}


def test_nearest_of_few_and_odd_rows(spark):
    _, rows = table(spark)
    few = rows.filter("id < 4")
    assert pivots.nearest(few, few).count() == 12
    assert pivots.nearest(rows.filter("id < 0"), few).count() == 0
    odd = [(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [9.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, None)]
    odd = spark.createDataFrame(odd, "id long, vector array<float>")
    assert sorted(pivots.nearest(odd, odd).collect()) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]


def test_links_of_odd_rows(spark):
    odd = [(None, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, None)]
    odd = spark.createDataFrame(odd, "id long, vector array<float>")
    got = {r.id: (r.n_links, r.component, r.kept) for r in near_vectors.near_vector_groups(odd).collect()}
    assert got == {None: (0, None, True), 1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True), 4: (0, 4, True)}
