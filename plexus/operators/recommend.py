"""Rating prediction: matrix factorisation (MLlib ALS) and a per-movie mean baseline.

Inputs are current ratings with a ``split`` column ('train' / 'test'), as
produced by ``plexus.operators.ratings.split_ratings``.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.operators.nearest import best_partners

PREDICTION_COLUMNS = ["user_id", "movie_id", "rating", "prediction"]


def train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    keep = ["user_id", "movie_id", "rating"]
    return (
        split.where(F.col("split") == "train").select(*keep),
        split.where(F.col("split") == "test").select(*keep),
    )


MOVIE_ROWS = 100_000  # movies that a task holds: their vectors are short, and members are sent once for so many
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _fits_int(df: DataFrame, cols: list[str]) -> bool:
    """Whether every id in ``cols`` fits a 32-bit integer (one aggregate row)."""
    bounds = df.agg(*[x for c in cols for x in (F.min(c), F.max(c))]).first()
    return all(v is None or INT_MIN <= v <= INT_MAX for v in bounds)


def dense_ids(ids: DataFrame, col: str) -> DataFrame:
    """``<col>, <col>_idx``: the distinct ids of ``col`` numbered 0..n-1.

    Each row's number is its partition's offset plus its position there: the
    per-partition counts (one small row per partition) give the offsets, and
    the numbering itself is a JVM-side projection, so no task sees more than
    its own rows.
    """
    distinct = (
        ids.select(col).where(F.col(col).isNotNull()).distinct()
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    ).persist()
    try:
        counts = sorted((r["_part"], r["count"]) for r in distinct.groupBy("_part").count().collect())
        starts = accumulate((n for _, n in counts), initial=0)
        offsets = ids.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(counts, starts)], "_part int, _start bigint")
        local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
        numbered = distinct.join(F.broadcast(offsets), "_part").select(col, (F.col("_start") + local).alias(f"{col}_idx"))
        return numbered.checkpoint(eager=True) if ids.sparkSession.sparkContext.getCheckpointDir() else numbered.cache()
    finally:
        distinct.unpersist()


def als_predictions(
    train: DataFrame,
    test: DataFrame,
    rank: int = 10,
    max_iter: int = 20,
    reg: float = 0.01,
    seed: int = 24,
    blocks: int = 10,
) -> DataFrame:
    """``user_id, movie_id, rating, prediction`` for test pairs the model can score.

    Explicit-feedback ALS; pairs whose user or movie is absent from training
    are dropped (``coldStartStrategy="drop"``), as is any non-finite
    prediction. Ids beyond 32 bits are renumbered densely for the fit and
    mapped back (``dense_ids``). ALS checkpoints its factors
    every ten iterations when the session has a checkpoint folder, which keeps
    lineage short and lets lost executors be recovered cheaply. Users and movies
    are each cut into ``blocks`` parts that are solved side by side; a task
    prepares a buffer per part, so a larger number costs memory.
    """
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
        userCol="user_id", itemCol="movie_id", ratingCol="rating",
        coldStartStrategy="drop", implicitPrefs=False, nonnegative=False,
        numUserBlocks=blocks, numItemBlocks=blocks,
    )
    if _fits_int(train.unionByName(test), ["user_id", "movie_id"]):
        model = als.fit(train)
        scored = model.transform(test)
    else:
        # ALS needs 32-bit ids: renumber both kinds densely, fit, and map back.
        users, movies = dense_ids(train, "user_id"), dense_ids(train, "movie_id")

        def renumbered(df: DataFrame) -> DataFrame:
            return (
                df.join(users, "user_id").join(movies, "movie_id")
                .select(
                    F.col("user_id").alias("orig_user"), F.col("movie_id").alias("orig_movie"),
                    F.col("user_id_idx").cast("int").alias("user_id"),
                    F.col("movie_id_idx").cast("int").alias("movie_id"), "rating",
                )
            )

        model = als.fit(renumbered(train))
        scored = (
            model.transform(renumbered(test))
            .drop("user_id", "movie_id")
            .withColumnRenamed("orig_user", "user_id")
            .withColumnRenamed("orig_movie", "movie_id")
        )
    scored = scored.withColumn("prediction", F.col("prediction").cast("double"))
    finite = ~F.isnan("prediction") & ~F.col("prediction").isin(float("inf"), float("-inf"))
    return scored.where(finite).select(*PREDICTION_COLUMNS)


def rating_factors(
    ratings: DataFrame, rank: int = 10, max_iter: int = 20, reg: float = 0.01, seed: int = 24, blocks: int = 10
) -> tuple[DataFrame, DataFrame]:
    """``id, vector`` of every member and of every movie, fitted as in ``als_predictions``.

    The product of two vectors predicts the member's rating of the movie.
    """
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks,
        userCol="user_id", itemCol="movie_id", ratingCol="rating",
    )
    vector = F.col("features").cast("array<double>").alias("vector")
    if _fits_int(ratings, ["user_id", "movie_id"]):
        model = als.fit(ratings)
        return tuple(side.select(F.col("id").cast("long"), vector) for side in (model.userFactors, model.itemFactors))
    users, movies = dense_ids(ratings, "user_id"), dense_ids(ratings, "movie_id")
    model = als.fit(
        ratings.join(users, "user_id").join(movies, "movie_id")
        .select(F.col("user_id_idx").cast("int").alias("user_id"), F.col("movie_id_idx").cast("int").alias("movie_id"), "rating")
    )
    return tuple(
        side.join(ids, F.col("id") == F.col(f"{name}_idx")).select(F.col(name).alias("id"), vector)
        for side, ids, name in ((model.userFactors, users, "user_id"), (model.itemFactors, movies, "movie_id"))
    )


def recommend_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, movie_id, prediction``: the ``k`` movies with the highest predictions that a member hasn't rated.

    ``ratings`` are current ratings, best read from a written table, since the
    fit passes over them many times. A member's list of rated movies is never
    longer than the catalogue.
    """
    members, movies = rating_factors(ratings)
    rated = ratings.groupBy(F.col("user_id").alias("id")).agg(F.collect_list("movie_id").alias("excluded"))
    found = best_partners(members.join(rated, "id"), movies, k, lambda member, movie: member @ movie.T, catalogue_rows=MOVIE_ROWS)
    return found.select(F.col("id").alias("user_id"), "rank", F.col("partner_id").alias("movie_id"), F.col("score").alias("prediction"))


def mean_baseline_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict each test rating by its movie's mean training rating.

    Movie means are one row per movie, combined map-side; test pairs whose
    movie has no training rating give no row.
    """
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("prediction"))
    return test.join(means, "movie_id").select(*PREDICTION_COLUMNS)


def prediction_mse(predictions: DataFrame) -> DataFrame:
    """One row: ``mse, n`` over scored rows."""
    return predictions.agg(
        F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)).alias("mse"),
        F.count("*").alias("n"),
    )
