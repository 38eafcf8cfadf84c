"""Clustering and recommendation jobs over ``film_vectors``, ``films`` and ``film_ratings``.

Item vectors are valid with exactly 40 non-null values; clusters are k-means
labels (k=10, seed 1) at a local optimum, arbitrary up to relabelling.
Recommendation works on current ratings split 60/40 by a hash of the
(user, movie) key, so the split never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import clustering as cl
from plexus.operators import likes
from plexus.operators import ratings as rt
from plexus.operators import recommend as rc
from plexus.operators.nearest import closest
from plexus.plans.films import current_ratings
from plexus.session import ship_package, work_dir
from plexus.sources import read_exact_text, read_item_matrix, read_table, write_table, write_text

VECTOR_WIDTH = 40


def _valid_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = read_table(spark, tables_dir, "film_vectors").select("movie_id", "features")
    return cl.valid_vectors(vectors, VECTOR_WIDTH)


def cluster_items(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """k-means cluster of every valid movie vector (id left out)."""
    return cl.cluster_items(_valid_vectors(spark, tables_dir), k=k, seed=seed)


def cluster_items_with_id(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """k-means with the movie id kept as the first coordinate."""
    return cl.cluster_items(_valid_vectors(spark, tables_dir), k=k, seed=seed, id_as_feature=True)


def liked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies that people like who also like certain others."""
    return likes.liked_together(current_ratings(spark, tables_dir))


def item_cluster_report(
    spark: SparkSession, matrix_path: str, films: DataFrame, out_dir: str, k: int = 10, seed: int = 1, n: int = 5
) -> DataFrame:
    """Parse the item matrix, cluster it and write up to n examples per cluster.

    Output is one tab-separated text file ordered by cluster and movie id:
    ``cluster, movie_id, title, genres``.
    """
    vectors = cl.valid_vectors(read_item_matrix(spark, matrix_path).dropna(subset=["movie_id"]), VECTOR_WIDTH)
    assignments = cl.cluster_items(vectors, k=k, seed=seed)
    examples = cl.cluster_examples(assignments, films, n)
    write_text(examples, out_dir, sep="\t", mode="errorifexists", single_file=True, order_by=["cluster", "movie_id"], exact=True)
    return read_exact_text(spark, out_dir, "cluster int, movie_id bigint, title string, genres string")


def _titles(spark: SparkSession, tables_dir: str, id_: str, title: str) -> DataFrame:
    return read_table(spark, tables_dir, "films").select(F.col("movie_id").alias(id_), F.col("title").alias(title))


def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k movies rated most alike for each movie, by distance of their rating vectors, with titles."""
    ship_package(spark)
    found = closest(_valid_vectors(spark, tables_dir).select(F.col("movie_id").alias("id"), F.col("features").alias("vector")), k)
    near = found.select(F.col("id").alias("movie_id"), "rank", F.col("partner_id").alias("similar_id"), "distance")
    titled = near.join(_titles(spark, tables_dir, "similar_id", "similar_title"), "similar_id", "left")
    return titled.select("movie_id", "rank", "similar_id", "similar_title", "distance")


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k movies that each member hasn't rated and is predicted to like most, with titles."""
    ship_package(spark)
    path = work_dir(spark, "current-ratings")
    write_table(current_ratings(spark, tables_dir).select("user_id", "movie_id", "rating"), path, mode="errorifexists")
    found = rc.recommend_movies(spark.read.parquet(path), k)
    titled = found.join(_titles(spark, tables_dir, "movie_id", "title"), "movie_id", "left")
    return titled.select("user_id", "rank", "movie_id", "title", "prediction")


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.split_ratings(current_ratings(spark, tables_dir))


def _staged_split(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Write the split once under the checkpoint folder; training reads it back.

    ALS passes over its input many times, and the split itself needs a
    de-duplicating shuffle, so the written table cuts that lineage.
    """
    path = work_dir(spark, name)
    write_table(_split(spark, tables_dir), path, mode="errorifexists")
    return rc.train_test(spark.read.parquet(path))


def als_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-10 ALS predictions of held-out current ratings."""
    train, test = _staged_split(spark, tables_dir, "als-split")
    return rc.als_predictions(train, test)


def als_evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out mean squared error of rank-10 ALS."""
    return rc.prediction_mse(als_predictions(spark, tables_dir)).select("mse", "n")


def baseline_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ratings predicted by each movie's mean training rating."""
    train, test = _staged_split(spark, tables_dir, "baseline-split")
    return rc.mean_baseline_predictions(train, test)


def baseline_prediction_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of the movie-mean baseline."""
    return rc.prediction_mse(baseline_predictions(spark, tables_dir)).select("mse", "n")


def _vector_reason() -> Column:
    reason = F.when(F.col("movie_id").isNull(), F.lit("id not a number"))
    return reason.when(F.col("features").isNull(), F.lit("no values")).otherwise(F.lit("wrong width or null value"))


def load_film_vectors(spark: SparkSession, matrix_path: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse item-matrix lines; keep rows of the common width, quarantine the rest."""
    parsed = read_item_matrix(spark, matrix_path).checkpoint()  # the lines are parsed once
    width = cl.common_width(parsed)
    ok = F.col("movie_id").isNotNull() & (cl.is_full_width(F.col("features"), width) if width is not None else F.lit(False))
    write_table(parsed.where(~ok).withColumn("reason", _vector_reason()), quarantine_dir, mode="errorifexists")
    write_table(parsed.where(ok), out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables as views of the same names.

BASELINE_PREDICTIONS_SQL = """
WITH cur AS (
    SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating
    FROM film_ratings WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
    GROUP BY user_id, movie_id
),
sp AS (
    SELECT *, ('0x' || substr(md5('24:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 10 < 6 AS is_train
    FROM cur
),
m AS (SELECT movie_id, avg(rating) AS prediction FROM sp WHERE is_train GROUP BY movie_id)
SELECT t.user_id, t.movie_id, t.rating, m.prediction
FROM sp t JOIN m USING (movie_id) WHERE NOT t.is_train
"""

BASELINE_PREDICTION_MSE_SQL = f"""
SELECT avg((prediction - rating) * (prediction - rating)) AS mse, count(*)::BIGINT AS n
FROM ({BASELINE_PREDICTIONS_SQL})
"""

LOAD_FILM_VECTORS_SQL = """
SELECT movie_id, features FROM film_vectors
WHERE features IS NOT NULL AND len(features) = 40 AND list_count(features) = 40
"""

SIMILAR_MOVIES_SQL = f"""
WITH v AS ({LOAD_FILM_VECTORS_SQL}),
near AS (
    SELECT a.movie_id, b.movie_id AS similar_id, list_distance(a.features, b.features) AS distance,
           row_number() OVER (PARTITION BY a.movie_id ORDER BY list_distance(a.features, b.features), b.movie_id)::INT AS rank
    FROM v a JOIN v b ON a.movie_id <> b.movie_id
    QUALIFY rank <= 10
)
SELECT near.movie_id, rank, similar_id, title AS similar_title, distance
FROM near LEFT JOIN films ON films.movie_id = similar_id
"""
