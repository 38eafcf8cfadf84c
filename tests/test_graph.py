"""Friend-graph operators: hand-made graphs, brute force, and DuckDB statements."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from plexus.plans import social

# User 0's entries are one-sided, user 12 lists nobody, user 3 repeats a friend
# and lists itself, user 9 is split over two lines and user 13 has a null list.
HAND_GRAPH = [
    (0, [1, 2]),
    (1, [2, 3, 9, 10]),
    (2, [1, 3, 9]),
    (3, [1, 2, 2, 3, None]),
    (9, [1, 2]),
    (9, [10]),
    (10, [1, 9, 11]),
    (11, [10]),
    (12, []),
    (13, None),
]


@pytest.fixture()
def hand_adj(spark):
    return spark.createDataFrame(HAND_GRAPH, "user_id bigint, friends array<bigint>")


def _brute_force(lines):
    listed = {}
    for user, friends in lines:
        listed.setdefault(user, set()).update(f for f in (friends or []) if f is not None and f != user)
    nbrs = {u: {f for f in fs if u in listed.get(f, set())} for u, fs in listed.items()}
    pairs = {}
    for u, fs in nbrs.items():
        for v in fs:
            if u < v:
                pairs[(u, v)] = sorted(nbrs[u] & nbrs[v])
    return pairs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (social.mutual_friends, social.MUTUAL_FRIENDS_SQL),
        (social.top_friend_pairs, social.TOP_FRIEND_PAIRS_SQL),
        (social.friend_triangle_count, social.FRIEND_TRIANGLE_COUNT_SQL),
        (social.member_triangle_counts, social.MEMBER_TRIANGLE_COUNTS_SQL),
        (social.one_sided_friendships, social.ONE_SIDED_FRIENDSHIPS_SQL),
        (social.mutual_friend_histogram, social.MUTUAL_FRIEND_HISTOGRAM_SQL),
        (social.top_friend_pairs_left_profiles, social.TOP_FRIEND_PAIRS_LEFT_PROFILES_SQL),
    ],
)
def test_graph_jobs_match_duckdb_statements(spark, data_root, folder, job, sql):
    tables = str(data_root / folder)
    names, rows = duck_rows(tables, sql)
    assert_same_rows(job(spark, tables), names, rows)


def test_counts_report_orders_rows(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    out = social.mutual_friend_counts_report(spark, tables, str(tmp_path / "counts"))
    rows = [tuple(r) for r in out.collect()]
    names, want = duck_rows(tables, social.MUTUAL_FRIEND_COUNTS_SQL)
    assert sorted(rows) == sorted(want)
    assert rows == sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    assert out.agg(F.sum("n_mutual")).first()[0] == 3 * social.friend_triangle_count(spark, tables).first()[0]
