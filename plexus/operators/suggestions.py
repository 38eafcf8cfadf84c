"""People a member may know: those with most mutual friends who aren't friends yet.

Two members with a common friend are a pair of that friend's friends, and a
member befriended by a large share of the graph has too many pairs to list. So
a member's friendships with the few most popular of their friends are kept
together as the member's circle, and two circles tell how many of those friends
two members share. All other pairs are listed. Popular members have no circle,
as there are few of them.

Circles complete the count of every listed pair. A pair that shares friends of
both circles only may also be among a member's best. The best of those depend on
the circle alone, but for the member and their friends, who are left out. So it
is enough to find, for each circle, as many best members as its owners have
friends and suggestions at most. A member who shares some part of a circle, and
no more, is among the best only if few members of smaller id have that part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plexus.operators import graph

POPULAR = 300  # friends that make a member popular
CIRCLE = 8  # friends in a circle at most, so it has at most 255 parts
TASK_PAIRS = 4_000_000  # pairs that a task counts
FRIENDS = -(1 << 40)  # added for friends: nobody has as many mutual friends


def _links(edges: DataFrame, popular: int) -> DataFrame:
    """``user_id, friend_id, via_popular, asks_popular, near, circle``: friendships both ways.

    ``near``: the friend is in the member's ``circle``.
    """
    both = edges.toDF("user_id", "friend_id").unionByName(edges.toDF("friend_id", "user_id"))
    stars = graph.degrees(edges).where(F.col("degree") > popular)
    known = both.join(stars.toDF("friend_id", "fame"), "friend_id")
    order = Window.partitionBy("user_id").orderBy(F.desc("fame"), "friend_id")
    circles = (
        known.join(stars, "user_id", "left_anti").withColumn("place", F.row_number().over(order)).where(F.col("place") <= CIRCLE)
        .groupBy("user_id").agg(F.array_sort(F.collect_list("friend_id")).alias("circle"))
    )
    flag = lambda name, column: stars.select(F.col("user_id").alias(name), F.lit(True).alias(column))
    return (
        both.join(flag("friend_id", "via_popular"), "friend_id", "left").join(flag("user_id", "asks_popular"), "user_id", "left")
        .join(circles, "user_id", "left").fillna(False, ["via_popular", "asks_popular"])
        .withColumn("near", F.coalesce(F.array_contains("circle", F.col("friend_id")), F.lit(False)))
    )


def _shared(x: str, y: str) -> Column:
    return F.coalesce(F.size(F.array_intersect(x, y)), F.lit(0))


def _listed(links: DataFrame) -> DataFrame:
    """``user_id, asks_popular, others, n, shared``: members met through a friend who isn't in both circles.

    Each of ``others`` has ``n`` more mutual friends, and ``shared`` in both circles.
    """
    # Friends of ordinary members: short lists.
    asking = F.struct("user_id", "asks_popular", "circle")
    lists = links.where("NOT via_popular").groupBy("friend_id").agg(
        F.collect_list("user_id").alias("others"), F.collect_list(F.struct("user_id", "asks_popular")).alias("asking"),
        F.collect_list(F.when(F.col("circle").isNotNull(), asking)).alias("circles"),
    )
    met = lists.select(F.inline("asking"), "others", F.lit(1).alias("n"), F.lit(0).alias("shared"))
    pairs = lists.where(F.size("circles") > 1).select(F.inline("circles"), "circles").select(
        "user_id", "asks_popular", "circle", F.inline("circles").alias("other", "_", "its_circle")
    )
    alike = pairs.select("user_id", "asks_popular", F.array("other").alias("others"), F.lit(0).alias("n"), _shared("circle", "its_circle").alias("shared"))

    # Friends of popular members, unless they have them in their circles on both sides.
    via = links.where("via_popular").select("friend_id", F.struct("user_id", "asks_popular", "circle", "near").alias("x"))
    apart = via.where("NOT x.near").join(via.withColumnRenamed("x", "y"), "friend_id").where("x.user_id != y.user_id")
    way = lambda x, y: F.struct(
        F.col(f"{x}.user_id"), F.col(f"{x}.asks_popular"), F.array(f"{y}.user_id").alias("others"), F.lit(1).alias("n"),
        _shared("x.circle", "y.circle").alias("shared"),
    )
    ways = F.when(F.col("y.near"), F.array(way("x", "y"), way("y", "x"))).otherwise(F.array(way("x", "y")))
    return met.unionByName(alike.where("shared > 0")).unionByName(apart.select(F.inline(ways)))


def _parts(circles: DataFrame) -> DataFrame:
    """A row for every ``part`` of each row's circle: its members in order, but for the empty one."""
    longer = lambda parts, friend: F.concat(parts, F.transform(parts, lambda part: F.array_append(part, friend)))
    every = F.aggregate("circle", F.array(F.array().cast("array<bigint>")), longer)
    return circles.withColumn("part", F.explode(every)).where(F.size("part") > 0)


def _best_by_circle(circles: DataFrame, k: int) -> DataFrame:
    """Like ``_listed``, for the members who share most of each member's circle.

    ``circles`` has ``user_id, circle, degree``.
    """
    needed = circles.groupBy("circle").agg((F.max("degree") + k + 1).alias("needed")).checkpoint()
    most = needed.agg(F.max("needed")).first()[0] or 0
    by_id = F.row_number().over(Window.partitionBy("part").orderBy("user_id"))
    first = _parts(circles.select("user_id", "circle")).select("part", "user_id").withColumn("place", by_id).where(F.col("place") <= most)
    met = _parts(needed).join(first, "part").where("place <= needed").groupBy("circle", "needed", "user_id").agg(F.max(F.size("part")).alias("shared"))
    place = F.row_number().over(Window.partitionBy("circle").orderBy(F.desc("shared"), "user_id"))
    best = met.withColumn("place", place).where("place <= needed").groupBy("circle", "shared").agg(
        F.array_sort(F.collect_list("user_id")).alias("best"), (F.min("place") - 1).alias("before")
    )
    left = F.greatest(F.col("degree") + k + 1 - F.col("before"), F.lit(0)).cast("int")
    return circles.join(best, "circle").select(
        "user_id", F.lit(False).alias("asks_popular"), F.slice("best", F.lit(1), left).alias("others"), F.lit(0).alias("n"), "shared"
    )


def _ranked(lists: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("user_id").orderBy(F.desc("n_mutual"), "suggested_id")
    return (
        lists.select("user_id", F.explode("others").alias("suggested_id"), "n", "shared").where("user_id != suggested_id")
        .groupBy("user_id", "suggested_id").agg((F.sum("n") + F.max("shared")).alias("n_mutual")).where("n_mutual > 0")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("user_id", "rank", "suggested_id", "n_mutual")
    )


def friend_suggestions(adj: DataFrame, k: int = 10, popular: int = POPULAR) -> DataFrame:
    """``user_id, rank, suggested_id, n_mutual``: up to ``k`` members who aren't friends yet, by mutual friends.

    Ties go to the smaller id. Members who share a friend with nobody but their
    friends give no row. Members with more than ``popular`` friends are popular.
    """
    edges = graph.friendships(adj)
    links, degrees = _links(edges, popular).checkpoint(), graph.degrees(edges)
    circles = links.where("near").select("user_id", "circle").distinct().join(degrees, "user_id").checkpoint()
    friends = links.select("user_id", "asks_popular", F.array("friend_id").alias("others"), F.lit(FRIENDS).alias("n"), F.lit(0).alias("shared"))
    lists = _listed(links).unionByName(_best_by_circle(circles, k)).unionByName(friends)

    # A member's lists meet in one task, and there are few enough pairs in each. Those of popular members are dealt pair by pair.
    pairs = degrees.where(F.col("degree") <= popular).agg(F.sum(F.col("degree") * F.col("degree"))).first()[0] or 0
    ordinary = lists.where("NOT asks_popular").repartition(pairs // TASK_PAIRS + 1, "user_id")
    return _ranked(ordinary, k).unionByName(_ranked(lists.where("asks_popular"), k))
