"""How stars are spread in areas, from summaries of fixed size that can be merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 1000  # ranks are off by about 0.003 of all reviews


def star_summaries(reviews: DataFrame, businesses: DataFrame, areas: Sequence[str]) -> DataFrame:
    """``area, n_reviews, summary``: one row for each of ``areas`` (parts of addresses) with reviews.

    The summary is a quantile sketch (KLL), built in every task and merged. A
    review counts once, however often its line or its business repeats.
    """
    named = F.filter(F.array(*map(F.lit, areas)), lambda area: F.col("address").contains(area))
    placed = businesses.select("business_id", F.explode(named).alias("area")).distinct()
    counted = reviews.where(F.col("stars").isNotNull()).select("review_id", "business_id", "stars").join(placed, "business_id")
    once = counted.groupBy("area", "review_id").agg(F.any_value("stars").alias("stars"))
    return once.groupBy("area").agg(F.count("*").alias("n_reviews"), F.kll_sketch_agg_double("stars", SKETCH_SIZE).alias("summary"))


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per area from those of separate parts of the reviews."""
    return summaries.groupBy("area").agg(F.sum("n_reviews").alias("n_reviews"), F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))


def star_quantiles(summaries: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """``area, fraction, n_reviews, stars``: the stars that the given share of an area's reviews don't exceed."""
    quantile = lambda f: F.struct(F.lit(f).alias("fraction"), F.kll_sketch_get_quantile_double("summary", F.lit(f)).alias("stars"))
    asked = summaries.select("area", "n_reviews", F.inline(F.array(*map(quantile, fractions))))
    return asked.select("area", "fraction", "n_reviews", "stars")
