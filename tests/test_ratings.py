"""Movie-rating operators: a hand-made catalogue and DuckDB statements."""

from __future__ import annotations

import random

import pytest

from helpers import assert_same_rows, duck_rows
from plexus.operators import ratings as rt
from plexus.plans import films

CATALOGUE = [
    (1, "Plain Run (1995)", "Action|Thriller"),
    (2, "Long Night, The (1996)", "Thriller"),
    (3, "Sunny (1997)", "Comedy"),
    (4, "Unrated (1998)", "Thriller"),
    (5, "Nothing (1999)", "(no genres listed)"),
]
# User 2 re-rates movie 1 later (4.0 wins), user 4's rating is out of range,
# user 5's is null, user 6 gives two ratings at one instant (the larger wins),
# and movie 99 is missing from the catalogue.
EVENTS = [
    (1, 1, 4.0, 1000), (2, 1, 3.0, 1001), (2, 1, 4.0, 1500), (1, 2, 2.5, 1002),
    (2, 3, 0.5, 1003), (3, 3, 4.5, 1004), (4, 3, 7.0, 1005), (5, 2, None, 1006),
    (6, 99, 1.0, 10), (6, 99, 2.0, 10), (1, 1, 4.0, 1000),
]
TAGS = [
    (1, 1, "action", 2000), (2, 1, "action", 2001), (1, 2, "action", 2002),
    (1, 3, "Action", 2003), (3, 4, "action", 2004), (1, 1, "action", 2000),
]


@pytest.fixture()
def frames(spark):
    f = spark.createDataFrame(CATALOGUE, "movie_id bigint, title string, genres string")
    r = spark.createDataFrame(EVENTS, "user_id bigint, movie_id bigint, rating double, ts bigint")
    t = spark.createDataFrame(TAGS, "user_id bigint, movie_id bigint, tag string, ts bigint")
    return rt.current_ratings(r), t, f


def test_current_ratings_and_means(frames):
    cur, _, _ = frames
    current = {(x.user_id, x.movie_id): (x.rating, x.ts) for x in cur.collect()}
    assert current[(2, 1)] == (4.0, 1500) and current[(6, 99)] == (2.0, 10)
    assert (4, 3) not in current and (5, 2) not in current
    means = {x.movie_id: (x.avg_rating, x.n_ratings) for x in rt.movie_avg_ratings(cur).collect()}
    assert means == {1: (4.0, 2), 2: (2.5, 1), 3: (2.5, 2), 99: (2.0, 1)}


def test_lowest_and_highest(frames):
    cur, _, f = frames
    low = [(x.movie_id, x.title) for x in rt.rated_movies_ranked(cur, f, 2, lowest=True).orderBy("avg_rating", "movie_id").collect()]
    assert low == [(99, None), (2, "Long Night, The (1996)")]
    high = [x.movie_id for x in rt.rated_movies_ranked(cur, f, 1, lowest=False).collect()]
    assert high == [1]
    assert [x.movie_id for x in rt.highest_rated_movies(cur, f, 1).collect()] == [1]
    assert sorted(x.movie_id for x in rt.lowest_rated_movies(cur, f, 2).collect()) == [2, 99]


def test_tags_and_genres(frames):
    cur, t, f = frames
    assert sorted(x.movie_id for x in rt.avg_rating_by_tag(cur, t).collect()) == [1, 2]
    per = sorted((x.user_id, x.movie_id) for x in rt.avg_rating_by_tag(cur, t, per_tagging=True).collect())
    assert per == [(1, 1), (1, 2), (2, 1)]
    assert sorted(x.movie_id for x in rt.avg_rating_by_tag_and_genre(cur, t, f).collect()) == [1, 2]
    assert [x.movie_id for x in rt.avg_rating_by_tag_and_genre(cur, t, f, genre="Action").collect()] == [1]
    genres = {x.genre: (x.n_ratings, x.avg_rating) for x in rt.genre_avg_ratings(cur, f).collect()}
    assert genres == {"Action": (2, 4.0), "Thriller": (3, pytest.approx(3.5)), "Comedy": (2, 2.5)}


def test_split_is_independent_of_partitioning(frames):
    cur, _, _ = frames
    one = sorted(tuple(x) for x in rt.split_ratings(cur.coalesce(1)).collect())
    many = sorted(tuple(x) for x in rt.split_ratings(cur.repartition(7)).collect())
    assert one == many


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (films.movie_avg_ratings, films.MOVIE_AVG_RATINGS_SQL),
        (films.lowest_rated_movies, films.LOWEST_RATED_MOVIES_SQL),
        (films.highest_rated_movies, films.HIGHEST_RATED_MOVIES_SQL),
        (films.avg_rating_by_tag, films.AVG_RATING_BY_TAG_SQL),
        (films.avg_rating_by_tag_per_tagging, films.AVG_RATING_BY_TAG_PER_TAGGING_SQL),
        (films.avg_rating_by_tag_and_genre, films.AVG_RATING_BY_TAG_AND_GENRE_SQL),
        (films.genre_avg_ratings, films.GENRE_AVG_RATINGS_SQL),
        (films.split_ratings, films.SPLIT_RATINGS_SQL),
    ],
)
def test_film_jobs_match_duckdb_statements(spark, data_root, folder, job, sql):
    tables = str(data_root / folder)
    names, rows = duck_rows(tables, sql)
    assert_same_rows(job(spark, tables), names, rows)


def test_movie_ratings_report_sections(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    out = films.movie_ratings_report(spark, tables, str(tmp_path / "report"))
    counts = {x.section: x["count"] for x in out.groupBy("section").count().collect()}
    assert counts["lowest"] == 10
    assert counts["movie_avg"] == films.movie_avg_ratings(spark, tables).count()


@pytest.mark.parametrize("unit", [1, 10**6, 10**9])
def test_current_rating_is_exact_in_any_unit_of_time(spark, unit):
    now = 1_700_000_000 * unit
    events = [(1, 1, 3.0, now), (1, 1, 3.5, now), (2, 1, 5.0, now), (2, 1, 0.5, now + 1)]
    for rows in (events, events[::-1]):
        df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long").coalesce(1)
        assert {(r.user_id, r.rating, r.ts) for r in rt.current_ratings(df).collect()} == {(1, 3.5, now), (2, 0.5, now + 1)}


def test_rating_when_tagged_equals_a_nested_loop(spark, data_root):
    draw = random.Random(2)
    some = lambda values: draw.choice(values)
    ratings = [(some([1, 2]), some([1, 2]), some([0.5, 3.0, 5.0, 5.5, 0.0, None]), draw.randint(0, 12)) for _ in range(60)]
    tags = [(some([1, 2, 3]), some([1, 2]), some(["a", "A ", None]), draw.randint(-1, 15)) for _ in range(60)]
    want = set()
    for user, movie, tag, ts in tags:
        before = [(t, r) for u, m, r, t in ratings if (u, m) == (user, movie) and t <= ts and r is not None and 0.5 <= r <= 5]
        rated, rating = max(before, default=(None, None))
        want |= {(user, movie, tag, ts, rating, rated)} if tag is not None else set()
    columns = "user_id bigint, movie_id bigint"
    got = rt.rating_when_tagged(
        spark.createDataFrame(ratings, f"{columns}, rating double, ts bigint"), spark.createDataFrame(tags, f"{columns}, tag string, ts bigint")
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    for folder in ("sf0.001", "odd"):
        tables = str(data_root / folder)
        assert_same_rows(films.rating_when_tagged(spark, tables), *duck_rows(tables, films.RATING_WHEN_TAGGED_SQL))


@pytest.mark.parametrize("per_tagging", [True, False])
def test_ratings_are_not_gathered_by_movie(spark, per_tagging):
    ratings = spark.range(9).selectExpr("id AS user_id", "id % 2 AS movie_id", "4.0D AS rating", "id AS ts")
    tags = spark.createDataFrame([(1, 1, "action", 5)], "user_id bigint, movie_id bigint, tag string, ts bigint")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as with tables too large for Spark to broadcast by itself
    try:
        found = rt.avg_rating_by_tag(ratings, tags, per_tagging=per_tagging)
        assert "BroadcastHashJoin [movie_id" in found._jdf.queryExecution().executedPlan().toString()
        assert [(r.movie_id, r.avg_rating) for r in found.collect()] == [(1, 4.0)]
    finally:
        spark.conf.set(limit, before)
