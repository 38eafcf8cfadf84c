"""Business-review analyses.

Reviews are ``review_id, user_id, business_id, stars``; repeated lines are
identical, and a review counts once. Businesses are ``business_id, address,
categories``; repeated lines are identical too. A few businesses carry a large
share of all reviews, so every per-business aggregate combines map-side before
its shuffle, and lookups of a few rows use broadcast joins of bounded inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.operators.sketches import heavy_hitters

def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id.

    Lines sharing a review id are identical copies, so whole-row ``distinct``
    gives one row per id; it plans as a hash aggregate keyed by the row, where
    keeping "any row per id" (``dropDuplicates``) over text columns would fall
    back to a sort-based aggregate.
    """
    return reviews.distinct()


def business_reviewer_counts(reviews: DataFrame) -> DataFrame:
    """``business_id, n_reviewers``: distinct reviewers per reviewed business.

    Spark plans the distinct count as an aggregate on (business, user) followed
    by one on business, so the first shuffle spreads a popular business over
    all partitions.
    """
    return reviews.groupBy("business_id").agg(F.count_distinct("user_id").alias("n_reviewers"))


def approx_business_reviewer_counts(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``business_id, n_reviewers_est`` from HyperLogLog++ sketches.

    One sketch per business and task, merged after a single shuffle; ``rsd`` is
    the relative standard deviation (2% puts about 99% of estimates within 5%).
    """
    return reviews.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_reviewers_est")
    )


def _details_of(top: DataFrame, businesses: DataFrame) -> DataFrame:
    """Attach directory rows to a top-k (broadcast: at most k ids)."""
    return (
        businesses.select("business_id", "address", "categories")
        .join(F.broadcast(top), "business_id")
        .distinct()
    )


def top_businesses(reviews: DataFrame, businesses: DataFrame, k: int = 10, limit_first: bool = False) -> DataFrame:
    """``business_id, address, categories, n_reviewers`` of the k most-reviewed businesses.

    Ties go to the smaller id. By default only businesses in the directory
    compete; with ``limit_first`` the top k are chosen among all reviewed ids
    and unknown ones then drop out, leaving fewer than k rows.
    """
    counts = business_reviewer_counts(reviews)
    if not limit_first:
        known = businesses.select("business_id").distinct()
        counts = counts.join(known, "business_id", "left_semi")
    top = counts.orderBy(F.desc("n_reviewers"), "business_id").limit(k)
    return _details_of(top, businesses).select("business_id", "address", "categories", "n_reviewers")


def approx_top_businesses(reviews: DataFrame, k: int = 10, capacity: int = 1000) -> DataFrame:
    """``business_id, n_reviews_est`` for the k businesses with most reviews.

    Reviews are first reduced to one row per review id; counts then come from
    mergeable Misra-Gries summaries of ``capacity`` counters per task, so no
    per-business table is ever built. Estimates are below the true count by at
    most n / (capacity + 1).
    """
    once = distinct_reviews(reviews.select("review_id", "business_id"))
    counts = heavy_hitters(once, "business_id", capacity)
    return counts.orderBy(F.desc("n_est"), "business_id").limit(k).select(
        "business_id", F.col("n_est").alias("n_reviews_est")
    )


def business_avg_stars(reviews: DataFrame) -> DataFrame:
    """``business_id, n_reviews, avg_stars`` over reviews with stars."""
    return (
        distinct_reviews(reviews.select("review_id", "business_id", "stars"))
        .where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.count("*").alias("n_reviews"), F.avg("stars").alias("avg_stars"))
    )


def businesses_in_area(businesses: DataFrame, area: str) -> DataFrame:
    """Ids of businesses whose address contains ``area`` (case-sensitive, literal)."""
    return businesses.where(F.col("address").contains(area)).select("business_id").distinct()


def user_avg_stars_in_area(reviews: DataFrame, businesses: DataFrame, area: str = "Palo Alto") -> DataFrame:
    """``user_id, avg_stars``: each reviewer's mean stars over businesses in ``area``.

    The area filter reaches the directory scan; the semi join keeps each review
    once however often its business is listed; Spark broadcasts the area's
    businesses or splits the partitions of popular ones. Repeated review lines are dropped after that
    filter, when far fewer rows remain.
    """
    in_area = businesses_in_area(businesses, area)
    rows = reviews.select("review_id", "user_id", "business_id", "stars")
    return (
        distinct_reviews(rows.join(in_area, "business_id", "left_semi"))
        .where(F.col("stars").isNotNull())
        .groupBy("user_id")
        .agg(F.avg("stars").alias("avg_stars"))
    )


def area_business_reviewer_counts(reviews: DataFrame, businesses: DataFrame, area: str = "Palo Alto") -> DataFrame:
    """``business_id, n_reviewers``: distinct reviewers of each reviewed business in ``area``.

    The reviewer-side view of an area: the same area filter and semi join as
    ``user_avg_stars_in_area``, then the two-level distinct count.
    """
    in_area = businesses_in_area(businesses, area)
    rows = reviews.select("user_id", "business_id")
    return business_reviewer_counts(rows.join(in_area, "business_id", "left_semi"))


def area_reviewer_overlap(reviews: DataFrame, businesses: DataFrame, area_a: str, area_b: str) -> DataFrame:
    """One row: ``area_a, area_b, n_reviewers_a, n_reviewers_b, n_both``.

    A reviewer belongs to an area when any of their reviews is of a business in
    it. One aggregate per reviewer notes both areas, so the reviews are read
    and shuffled once.
    """
    where = F.col("address").contains
    areas = businesses.where(where(area_a) | where(area_b)).groupBy("business_id").agg(
        F.max(where(area_a)).alias("in_a"), F.max(where(area_b)).alias("in_b")
    )
    reviewers = reviews.select("user_id", "business_id").join(areas, "business_id").groupBy("user_id").agg(
        F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b")
    )
    return reviewers.agg(
        F.lit(area_a).alias("area_a"), F.lit(area_b).alias("area_b"), F.count_if("in_a").alias("n_reviewers_a"),
        F.count_if("in_b").alias("n_reviewers_b"), F.count_if(F.col("in_a") & F.col("in_b")).alias("n_both"),
    )


def reviews_of_unknown_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``review_id, business_id`` of reviews whose business is not in the directory."""
    known = businesses.select("business_id").distinct()
    rows = reviews.select("review_id", "business_id")
    return (
        distinct_reviews(rows.join(known, "business_id", "left_anti"))
        .select("review_id", "business_id")
    )
