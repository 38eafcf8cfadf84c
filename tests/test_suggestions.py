"""Friend suggestions against plain counting on graphs with very popular members."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from helpers import assert_same_rows, duck_rows
from plexus.operators.suggestions import friend_suggestions
from plexus.plans import social


def plain_suggestions(lines, k):
    listed = {}
    for user, friends in lines:
        listed.setdefault(user, set()).update(f for f in friends or [] if f is not None and f != user)
    friends = {u: {f for f in fs if u in listed.get(f, ())} for u, fs in listed.items()}
    rows = []
    for u, own in friends.items():
        mutual = Counter(v for w in own for v in friends[w] if v != u and v not in own)
        best = sorted(mutual.items(), key=lambda c: (-c[1], c[0]))[:k]
        rows += [(u, rank, v, n) for rank, (v, n) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("popular,members,share,k", [(1, 60, 0.9, 10), (14, 80, 0.4, 3), (3, 150, 0.3, 10), (13, 40, 1.0, 10)])
def test_suggestions_equal_plain_counts(spark, popular, members, share, k):
    draw = random.Random(popular)
    edges = {(u, p) for p in range(popular) for u in range(popular, members) if draw.random() < share}
    edges |= {(draw.randrange(members), draw.randrange(members)) for _ in range(members)}
    lines = [(a, [b, None, a]) for a, b in edges] + [(b, [a, a]) for a, b in edges] + [(5, None), (7, []), (8, [9])]
    adj = spark.createDataFrame(lines, "user_id bigint, friends array<bigint>")
    got = [tuple(r) for r in friend_suggestions(adj, k).collect()]
    assert sorted(got) == sorted(plain_suggestions(lines, k))


@pytest.mark.parametrize("popular,members,share", [(3, 80, 0.5), (16, 90, 0.3), (11, 60, 0.9)])
def test_suggestions_through_many_popular_members(spark, popular, members, share):
    draw = random.Random(popular)
    edges = {(u, p) for p in range(popular) for u in range(members) if draw.random() < share}
    edges |= {(draw.randrange(members), draw.randrange(members)) for _ in range(members)}
    lines = [(a, [b]) for a, b in edges] + [(b, [a]) for a, b in edges]
    adj = spark.createDataFrame(lines, "user_id bigint, friends array<bigint>")
    got = [tuple(r) for r in friend_suggestions(adj, 4, popular=members // 5).collect()]
    assert sorted(got) == sorted(plain_suggestions(lines, 4))


def test_suggestions_without_friends(spark):
    adj = spark.createDataFrame([(1, [2]), (2, None)], "user_id bigint, friends array<bigint>")
    assert friend_suggestions(adj).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_suggestions_equal_sql(spark, data_root, folder):
    tables = str(data_root / folder)
    assert_same_rows(social.friend_suggestions(spark, tables), *duck_rows(tables, social.FRIEND_SUGGESTIONS_SQL))
