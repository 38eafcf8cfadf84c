"""Clustering and recommendation: planted structure, local optimality, baselines."""

from __future__ import annotations

import random

import numpy as np
import pytest

from helpers import assert_same_rows, duck_rows
from plexus.operators import clustering as cl
from plexus.operators import recommend as rc
from plexus.operators.nearest import best_partners
from plexus.plans import learning


def _groups(rows):
    by_label = {}
    for movie_id, label in rows:
        by_label.setdefault(label, set()).add(movie_id)
    return sorted(sorted(g) for g in by_label.values())


def test_planted_clusters_with_and_without_id(spark):
    vectors = spark.createDataFrame(
        [(1, [5.0, 5.0, 0.0, 0.0]), (2, [0.0, 0.0, 5.0, 5.0]), (1000, [5.0, 4.0, 0.0, 0.0]), (1001, [0.0, 0.0, 4.0, 5.0])],
        "movie_id bigint, features array<double>",
    )
    plain = [tuple(r) for r in cl.cluster_items(vectors, k=2, seed=1).collect()]
    assert _groups(plain) == [[1, 1000], [2, 1001]]
    with_id = [tuple(r) for r in cl.cluster_items(vectors, k=2, seed=1, id_as_feature=True).collect()]
    assert _groups(with_id) == [[1, 2], [1000, 1001]]


def test_validity_filter(spark):
    vectors = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, [1.0]), (3, None), (4, [1.0, None]), (5, [3.0, 4.0])],
        "movie_id bigint, features array<double>",
    )
    assert cl.common_width(vectors) == 2
    assert sorted(r.movie_id for r in cl.valid_vectors(vectors, 2).collect()) == [1, 5]


def _assert_local_optimum(points: dict, labels: dict):
    ids = sorted(labels)
    x = np.array([points[i] for i in ids])
    lab = np.array([labels[i] for i in ids])
    means = {c: x[lab == c].mean(axis=0) for c in set(lab)}
    for row, c in zip(x, lab):
        own = ((row - means[c]) ** 2).sum()
        best = min(((row - m) ** 2).sum() for m in means.values())
        assert own <= best * (1 + 1e-6) + 1e-9


@pytest.mark.parametrize("with_id", [False, True])
def test_cluster_items_is_local_optimum(spark, data_root, with_id):
    tables = str(data_root / "sf0.01")
    job = learning.cluster_items_with_id if with_id else learning.cluster_items
    labels = {r.movie_id: r.cluster for r in job(spark, tables).collect()}
    rows = cl.valid_vectors(spark.read.parquet(f"{tables}/film_vectors.parquet"), 40).collect()
    points = {r.movie_id: ([float(r.movie_id)] if with_id else []) + list(r.features) for r in rows}
    assert set(labels) == set(points)
    assert len(set(labels.values())) <= 10
    _assert_local_optimum(points, labels)


def test_cluster_examples_take_smallest_ids(spark):
    assignments = spark.createDataFrame([(i, i % 2) for i in range(1, 21)], "movie_id bigint, cluster int")
    films = spark.createDataFrame([(i, f"t{i}", "g") for i in range(1, 21) if i != 3], "movie_id bigint, title string, genres string")
    got = sorted((r.cluster, r.movie_id) for r in cl.cluster_examples(assignments, films, 3).collect())
    assert got == [(0, 2), (0, 4), (0, 6), (1, 1), (1, 5)]


def test_als_beats_variance_on_planted_low_rank(spark):
    rng = random.Random(3)
    users = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(120)]
    items = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(60)]
    rows = []
    for u, uf in enumerate(users):
        for i, itf in enumerate(items):
            value = 3.0 + uf[0] * itf[0] + uf[1] * itf[1]
            rows.append((u, i, min(5.0, max(0.5, round(value * 2) / 2)), "train" if rng.random() < 0.7 else "test"))
    rows.append((999, 0, 3.0, "test"))  # a user seen only in testing gets no row
    split = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, split string")
    train, test = rc.train_test(split)
    preds = rc.als_predictions(train, test, rank=4, max_iter=15, reg=0.05)
    assert preds.where("user_id = 999").count() == 0
    got = preds.toPandas()
    assert np.isfinite(got.prediction).all()
    assert ((got.prediction - got.rating) ** 2).mean() < got.rating.var()


def test_prediction_mse(spark):
    df = spark.createDataFrame([(1, 1, 4.0, 3.5), (1, 2, 2.0, 3.0), (2, 1, 5.0, 5.0)], "user_id bigint, movie_id bigint, rating double, prediction double")
    row = rc.prediction_mse(df).first()
    assert row.n == 3 and row.mse == pytest.approx(1.25 / 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (learning.baseline_predictions, learning.BASELINE_PREDICTIONS_SQL),
        (learning.baseline_prediction_mse, learning.BASELINE_PREDICTION_MSE_SQL),
    ],
)
def test_baseline_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = str(data_root / folder)
    names, rows = duck_rows(tables, sql)
    assert_same_rows(job(spark, tables), names, rows)


def test_refinement_reaches_local_optimum_when_fit_stops_early(spark, data_root):
    vectors = cl.valid_vectors(spark.read.parquet(f"{data_root / 'sf0.01'}/film_vectors.parquet"), 40)
    labels = {r.movie_id: r.cluster for r in cl.cluster_items(vectors, k=10, seed=1, max_iter=1).collect()}
    points = {r.movie_id: list(r.features) for r in vectors.collect()}
    _assert_local_optimum(points, labels)


def test_baseline_with_a_popular_movie(spark):
    rows = [(u, 1, float(1 + u % 5), "train" if u % 3 else "test") for u in range(60)]
    rows += [(u, 2 + u % 4, 3.0, "train" if u % 2 else "test") for u in range(20)]
    split = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, split string")
    train, test = rc.train_test(split)
    plain = sorted(map(tuple, rc.mean_baseline_predictions(train, test).collect()))
    trained = {r[1] for r in rows if r[3] == "train"}
    mean = sum(r[2] for r in rows if r[1] == 1 and r[3] == "train") / sum(r[1] == 1 and r[3] == "train" for r in rows)
    assert all(p[3] == pytest.approx(mean) for p in plain if p[1] == 1)
    assert len(plain) == sum(1 for r in rows if r[3] == "test" and r[1] in trained)


def test_als_renumbers_ids_beyond_32_bits(spark):
    rng = random.Random(9)
    big = 10**12
    rows = []
    for u in range(40):
        for i in range(15):
            if rng.random() < 0.8:
                rows.append((big + u, big * 3 + i, float(1 + (u + i) % 5), "train" if rng.random() < 0.75 else "test"))
    split = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, split string")
    train, test = rc.train_test(split)
    preds = rc.als_predictions(train, test, rank=3, max_iter=5, reg=0.1)
    got = preds.collect()
    assert got and all(r.user_id >= big and r.movie_id >= 3 * big for r in got)
    test_pairs = {(r[0], r[1]) for r in rows if r[3] == "test"}
    assert {(r.user_id, r.movie_id) for r in got} <= test_pairs
    assert rc.dense_ids(train, "user_id").agg({"user_id_idx": "max"}).first()[0] == train.select("user_id").distinct().count() - 1


def test_similar_movies_match_all_pairs(spark, data_root):
    tables = str(data_root / "odd")
    assert_same_rows(learning.similar_movies(spark, tables), *duck_rows(tables, learning.SIMILAR_MOVIES_SQL))


def test_recommendations_rank_unrated_movies_by_prediction(spark):
    # Ids beyond 32 bits take the renumbered fit.
    for shift in (0, 1 << 40):
        rows = [(u + shift, m, float(1 + (u * m) % 5)) for u in range(12) for m in range(9) if (u + m) % 3]
        ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
        got = rc.recommend_movies(ratings, 2).collect()
        rated = {(u, m) for u, m, _ in rows}
        assert len(got) == 12 * 2 and not rated & {(r.user_id, r.movie_id) for r in got}
        members, movies = ({r.id: r.vector for r in side.collect()} for side in rc.rating_factors(ratings))
        for user in members:
            scores = {m: sum(a * b for a, b in zip(members[user], movies[m])) for m in movies if (user, m) not in rated}
            best = sorted(scores, key=lambda m: (-scores[m], m))[:2]
            assert [r.movie_id for r in sorted(got, key=lambda r: r.rank) if r.user_id == user] == best


@pytest.mark.parametrize("catalogue_rows", [700, 20_000])
def test_best_partners_equal_a_full_ranking(spark, catalogue_rows):
    """More entries than are ranked at first, many ties, and a row that may have its last entries only."""
    n, k = 10_000, 5
    offered = np.random.default_rng(3).integers(-9, 10, (n, 2)).astype(float)
    asking, excluded = offered[:6], [[], [0, 7, n], [1], [], list(range(n - 3)), [5]]
    rows = spark.createDataFrame([(i, v.tolist(), e) for i, (v, e) in enumerate(zip(asking, excluded))], "id long, vector array<double>, excluded array<long>")
    catalogue = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(offered)], "id long, vector array<double>")
    found = best_partners(rows, catalogue, k, lambda a, b: a @ b.T, catalogue_rows=catalogue_rows)
    expected = []
    for i, (own, without) in enumerate(zip(asking, map(set, excluded))):
        scores = offered @ own
        best = sorted((j for j in range(n) if j not in without), key=lambda j: (-scores[j], j))[:k]
        expected += [(i, place, j, scores[j]) for place, j in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
