"""Physical plans: no Python row UDFs or products, hash-planned aggregates,
pruned and filtered scans, planned top-k."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st_

from plexus.operators import clustering as cl
from plexus.operators import reviews as rv
from plexus.plans import business, films, posts, social


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        social.mutual_friends, social.top_friend_pairs, social.member_triangle_counts,
        business.top_businesses, business.business_avg_stars, films.genre_avg_ratings,
        films.lowest_rated_movies, posts.sentence_sentiment, posts.sentiment_by_hashtag,
    ],
)
def test_no_python_rows_or_products(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython"):
        assert bad not in plan


@pytest.mark.parametrize(
    "job",
    [social.mutual_friends, business.business_avg_stars, business.top_businesses, films.movie_avg_ratings,
     films.genre_avg_ratings],
)
def test_aggregates_are_hash_planned(spark, data_root, job):
    assert "SortAggregate" not in _plan(job(spark, str(data_root / "sf0.001")))


def test_top_k_is_planned_as_take_ordered(spark, data_root):
    tables = str(data_root / "sf0.001")
    assert "TakeOrderedAndProject" in _plan(social.top_friend_pairs(spark, tables))
    assert "TakeOrderedAndProject" in _plan(films.lowest_rated_movies(spark, tables))


def test_scans_are_pruned_and_filtered(spark, data_root):
    tables = str(data_root / "sf0.001")
    counts = _plan(business.business_reviewer_counts(spark, tables))
    assert "ReadSchema: struct<user_id:string,business_id:string>" in counts
    reviews = spark.read.parquet(f"{tables}/business_reviews.parquet")
    directory = spark.read.parquet(f"{tables}/businesses.parquet")
    area = _plan(rv.user_avg_stars_in_area(reviews, directory, "Palo Alto"))
    assert "StringContains(address,Palo Alto)" in area
    tagged = _plan(films.avg_rating_by_tag(spark, tables))
    assert "EqualTo(tag,action)" in tagged


def test_cluster_examples_limit_before_shuffle(spark):
    assignments = spark.createDataFrame([(i, i % 3) for i in range(50)], "movie_id bigint, cluster int")
    catalogue = spark.createDataFrame([(i, f"t{i}", "g") for i in range(50)], "movie_id bigint, title string, genres string")
    assert "WindowGroupLimit" in _plan(cl.cluster_examples(assignments, catalogue, 5))


friend_lists = st_.lists(
    st_.tuples(st_.integers(0, 12), st_.lists(st_.one_of(st_.integers(0, 12), st_.none()), max_size=8)),
    max_size=25,
)
