"""Business-review operators: a hand-made directory and DuckDB statements."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_rows
from plexus.operators import reviews as rv
from plexus.operators.sketches import heavy_hitters
from plexus.plans import business

# b1 is listed twice, b4 differs in case from the area, b9 has no directory row,
# r4 is a repeated line and r10 has no stars.
DIRECTORY = [
    ("b1", "1 Elm StPalo Alto, CA 94301", "List(Food, Bakeries)"),
    ("b1", "1 Elm StPalo Alto, CA 94301", "List(Food, Bakeries)"),
    ("b2", "2 Oak StPalo Alto, CA 94304", "List(Thai (New), Cafes)"),
    ("b3", "3 Ash StBerkeley, CA 94704", "List(Noodles)"),
    ("b4", "4 palo alto RdAustin, TX 78701", "List()"),
]
REVIEWS = [
    ("r1", "u1", "b1", 5.0), ("r2", "u1", "b1", 4.0), ("r3", "u1", "b2", 1.5),
    ("r4", "u2", "b1", 3.0), ("r4", "u2", "b1", 3.0), ("r5", "u2", "b3", 1.0),
    ("r6", "u3", "b4", 2.0), ("r7", "u1", "b9", 1.0), ("r8", "u2", "b9", 1.0),
    ("r9", "u3", "b9", 1.0), ("r10", "u3", "b2", None),
]


@pytest.fixture()
def tables(spark):
    d = spark.createDataFrame(DIRECTORY, "business_id string, address string, categories string")
    r = spark.createDataFrame(REVIEWS, "review_id string, user_id string, business_id string, stars double")
    return r, d


def test_reviewer_counts_and_top(tables):
    r, d = tables
    counts = {x.business_id: x.n_reviewers for x in rv.business_reviewer_counts(r).collect()}
    assert counts == {"b9": 3, "b1": 2, "b2": 2, "b3": 1, "b4": 1}
    top = [x.business_id for x in rv.top_businesses(r, d, 2).orderBy("n_reviewers", "business_id").collect()]
    assert sorted(top) == ["b1", "b2"]
    first = [x.business_id for x in rv.top_businesses(r, d, 2, limit_first=True).collect()]
    assert first == ["b1"]


def test_area_means_count_each_review_once(tables):
    r, d = tables
    got = {x.user_id: x.avg_stars for x in rv.user_avg_stars_in_area(r, d, "Palo Alto").collect()}
    assert got == {"u1": pytest.approx(3.5), "u2": pytest.approx(3.0)}


def test_unknown_and_means(tables):
    r, d = tables
    unknown = sorted(x.review_id for x in rv.reviews_of_unknown_businesses(r, d).collect())
    assert unknown == ["r7", "r8", "r9"]
    means = {x.business_id: (x.n_reviews, x.avg_stars) for x in rv.business_avg_stars(r).collect()}
    assert means["b1"] == (3, pytest.approx(4.0)) and means["b2"] == (1, pytest.approx(1.5))


def test_heavy_hitters_bound(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 120 + [(f"k{i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "k string").repartition(4)
    est = {x.k: x.n_est for x in heavy_hitters(df, "k", capacity=20).collect()}
    n = len(rows)
    for key, true in (("hot", 300), ("warm", 120)):
        assert true - n / 21 <= est[key] <= true


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (business.business_reviewer_counts, business.BUSINESS_REVIEWER_COUNTS_SQL),
        (business.top_businesses_limit_first, business.TOP_BUSINESSES_LIMIT_FIRST_SQL),
        (business.business_avg_stars, business.BUSINESS_AVG_STARS_SQL),
        (business.reviews_of_unknown_businesses, business.REVIEWS_OF_UNKNOWN_BUSINESSES_SQL),
        (business.top_businesses, business.TOP_BUSINESSES_SQL),
        (business.area_business_reviewer_counts, business.AREA_BUSINESS_REVIEWER_COUNTS_SQL),
    ],
)
def test_business_jobs_match_duckdb_statements(spark, data_root, folder, job, sql):
    tables = str(data_root / folder)
    names, rows = duck_rows(tables, sql)
    assert_same_rows(job(spark, tables), names, rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_area_report_single_file(spark, data_root, folder, tmp_path):
    tables = str(data_root / folder)
    out = tmp_path / "area"
    result = business.area_user_stars_report(spark, tables, str(out))
    names, rows = duck_rows(tables, business.AREA_USER_STARS_SQL)
    assert_same_rows(result, names, rows)
    assert len(list(out.glob("part-*"))) == 1


def test_approx_counts_within_error(spark, data_root):
    tables = str(data_root / "sf0.01")
    exact = {x.business_id: x.n_reviewers for x in business.business_reviewer_counts(spark, tables).collect()}
    est = {x.business_id: x.n_reviewers_est for x in business.approx_business_reviewer_counts(spark, tables).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[b] - n) / n for b, n in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(est[b] - n) / n <= 0.10 for b, n in exact.items() if n >= 100)


def test_approx_top_businesses_within_error(spark, data_root):
    tables = str(data_root / "sf0.01")
    _, rows = duck_rows(
        tables,
        "SELECT business_id, count(DISTINCT review_id) FROM business_reviews GROUP BY 1 ORDER BY 2 DESC, 1",
    )
    total = sum(n for _, n in rows)
    exact = dict(rows)
    got = {x.business_id: x.n_reviews_est for x in business.approx_top_businesses(spark, tables).collect()}
    assert len(got) == 10
    for b, n in rows[:10]:
        if n > 0.01 * total:
            assert b in got
    for b, e in got.items():
        assert abs(e - exact[b]) <= 0.01 * total


def test_reviewers_of_two_areas(spark):
    reviews = spark.createDataFrame(
        [("1", "u", "a"), ("1", "u", "a"), ("2", "u", "b"), ("3", "v", "b"), ("4", "w", "both"), ("5", "x", "none"), ("6", "y", "?")],
        "review_id string, user_id string, business_id string",
    )
    businesses = spark.createDataFrame(
        [("a", "1 StNorth, CA"), ("b", "2 StSouth, CA"), ("both", "3 South StNorth, CA"), ("none", None), ("a", "1 StNorth, CA")],
        "business_id string, address string",
    )
    assert tuple(rv.area_reviewer_overlap(reviews, businesses, "North", "South").first()) == ("North", "South", 2, 3, 2)
    assert tuple(rv.area_reviewer_overlap(reviews, businesses, "East", "West").first()) == ("East", "West", 0, 0, 0)
