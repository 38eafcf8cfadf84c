"""Movies that are liked together, as rules from frequent sets of them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIKED = 4.0


def liked_together(current: DataFrame, min_share: float = 0.05, min_confidence: float = 0.5, liked: float = LIKED) -> DataFrame:
    """``liked, also_liked, n_members, confidence, lift``: who likes all of ``liked`` often likes the other movie too.

    ``current`` holds one rating per member and movie; ``liked`` or more counts
    as liking it. ``n_members`` like every movie of the rule, at least
    ``min_share`` of the members who like any. A member's liked movies are one
    row, at most as long as the catalogue; the search for frequent sets divides
    them by movie, so a movie that most members like is no single group.
    """
    fans = current.where(F.col("rating") >= liked).groupBy("user_id").agg(F.collect_list("movie_id").alias("items")).checkpoint()
    n = fans.count()
    # A little below the share, which is then compared exactly.
    model = FPGrowth(minSupport=min_share * (1 - 1e-9), minConfidence=min_confidence * (1 - 1e-9)).fit(fans)
    members = F.round(F.col("support") * n).cast("bigint")
    rules = model.associationRules.select(
        F.sort_array("antecedent").alias("liked"), F.get("consequent", F.lit(0)).alias("also_liked"), members.alias("n_members"), "confidence", "lift"
    )
    return rules.where((F.col("n_members") / F.lit(max(n, 1)) >= min_share) & (F.col("confidence") >= min_confidence))
