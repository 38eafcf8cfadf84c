"""Rules between liked movies against counting all sets, and quantile summaries against sorted stars."""

from __future__ import annotations

import random
from itertools import chain, combinations

import pytest

from plexus.operators import likes, spread
from plexus.plans import business


def plain_rules(rows, min_share, min_confidence):
    fans: dict[int, set[int]] = {}
    for user, movie, rating in rows:
        if rating >= 4:
            fans.setdefault(user, set()).add(movie)
    count = lambda movies: sum(set(movies) <= own for own in fans.values())
    movies = sorted(set(chain.from_iterable(fans.values())))
    found = set()
    for size in range(2, len(movies) + 1):
        for together in combinations(movies, size):
            n = count(together)
            for also in together if n / len(fans) >= min_share else ():
                rest = tuple(m for m in together if m != also)
                if n / count(rest) >= min_confidence:
                    found.add((rest, also, n, n / count(rest), n / count(rest) / (count([also]) / len(fans))))
    return found


@pytest.mark.parametrize("members", [40, 60])
def test_rules_equal_counts_of_all_sets(spark, members):
    draw = random.Random(members)
    rows = [(u, m, draw.choice([3.5, 4.0, 5.0])) for u in range(members) for m in range(7) if draw.random() < (0.9 if m == u % 3 else 0.35)]
    current = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    got = {(tuple(r.liked), r.also_liked, r.n_members): (r.confidence, r.lift) for r in likes.liked_together(current).collect()}
    want = {r[:3]: r[3:] for r in plain_rules(rows, 0.05, 0.5)}
    assert got.keys() == want.keys() and len(want) > 20
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert likes.liked_together(current.limit(0)).count() == 0


def within_bound(stars, fraction, value):
    share = lambda keep: sum(map(keep, stars)) / len(stars)
    return value in stars and share(lambda s: s < value) <= fraction + 0.01 and share(lambda s: s <= value) >= fraction - 0.01


def test_merged_summaries_keep_the_error_bound(spark):
    draw = random.Random(3)
    reviews = [(f"r{i}", draw.choice("abcd"), draw.gauss(3, 1) if i % 50 else None) for i in range(30_000)]
    places = [("a", "1 Oak StPalo Alto, CA"), ("a", "1 Oak StPalo Alto, CA"), ("b", "Palo Alto Rd, Brackenford"), ("c", None), ("d", "palo alto")]
    directory = spark.createDataFrame(places, "business_id string, address string")
    frame = lambda rows: spark.createDataFrame(rows + rows[:500], "review_id string, business_id string, stars double")
    parts = [spread.star_summaries(frame(reviews[i::7]), directory, business.COMPARED_AREAS) for i in range(7)]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    got = spread.star_quantiles(spread.merged_summaries(together), business.FRACTIONS).collect()
    stars = {"Palo Alto": [s for _, b, s in reviews if b in "ab" and s is not None], "Brackenford": [s for _, b, s in reviews if b == "b" and s is not None]}
    assert len(got) == 10
    for r in got:
        assert r.n_reviews == len(stars[r.area]) and within_bound(stars[r.area], r.fraction, r.stars), r


def test_later_reviews_are_added_to_stored_summaries(spark, data_root, tmp_path):
    tables, kept = str(data_root / "sf0.001"), str(tmp_path / "summaries")
    first = {(r.area, r.fraction): r for r in business.star_quantiles_by_area(spark, tables, kept).collect()}
    again = {(r.area, r.fraction): r for r in business.star_quantiles_by_area(spark, tables, kept).collect()}
    assert first and all(again[k].n_reviews == 2 * first[k].n_reviews for k in first)
