"""Cores, influence and communities against plain versions on whole small graphs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from plexus.operators import passing

Friends = dict[int, set[int]]


@pytest.fixture(scope="module")
def lists(spark, data_root):
    """The friend lists, the ids that each member lists, and the friendships."""
    lines = spark.read.parquet(f"{data_root}/sf0.001/friend_lists.parquet").select("user_id", "friends")
    listed: Friends = defaultdict(set)
    for user, friends in lines.collect():
        listed[user] |= {f for f in friends or [] if f is not None and f != user}
    friends = {u: {f for f in own if u in listed.get(f, ())} for u, own in listed.items()}
    return lines, dict(listed), {u: own for u, own in friends.items() if own}


def modularity(friends: Friends, community: dict[int, int]) -> float:
    ends, totals = sum(map(len, friends.values())), defaultdict(int)
    for u, own in friends.items():
        totals[community[u]] += len(own)
    inside = sum(community[u] == community[v] for u, own in friends.items() for v in own)
    return inside / ends - sum((t / ends) ** 2 for t in totals.values())


def moved_one_by_one(friends: Friends) -> dict[int, int]:
    """Communities from moving single members to the best friend's community until nobody moves."""
    community, totals = {u: u for u in friends}, {u: len(own) for u, own in friends.items()}
    ends, moved = sum(totals.values()), True
    while moved:
        moved = False
        for u in sorted(friends):
            toward: dict[int, int] = defaultdict(int)
            for v in friends[u]:
                toward[community[v]] += 1
            totals[community[u]] -= len(friends[u])
            value = lambda c: toward[c] - len(friends[u]) * totals[c] / ends
            best = max(list(toward), key=value)
            if value(best) > value(community[u]) + 1e-12:
                community[u], moved = best, True
            totals[community[u]] += len(friends[u])
    return community


def test_rounded_values_are_close_and_keep_their_sign():
    values = np.array([0.0, 1.0, -1.0, 0.3, -0.002, 1e-9])
    top, codes = passing.rounded(values * 7)
    assert passing.LEVELS[codes] * top == pytest.approx(values * 7, rel=0.045, abs=1e-6)
    assert passing.rounded(np.zeros(2))[1].tolist() == [0, 0]
