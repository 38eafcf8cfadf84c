"""Movie-rating analyses over rating events, tags and the catalogue.

Rating events are ``user_id, movie_id, rating, ts``. A member may rate a movie
again later, events repeat and some ratings are invalid, so every analysis
starts from *current ratings*: one valid rating per (user, movie), the one
with the largest ``ts`` (the larger rating on equal ``ts``). One movie can hold
a large share of all events; current ratings are found by an aggregate keyed
on (user, movie), which spreads it, and per-movie figures are then combined
map-side before their own shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.session import write_parquet_once

MIN_RATING = 0.5
MAX_RATING = 5.0
NO_GENRES = "(no genres listed)"


def is_valid_rating(col: Column) -> Column:
    return col.isNotNull() & (col >= MIN_RATING) & (col <= MAX_RATING)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_rating(F.col("rating")))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, ts``: the latest valid rating of each pair.

    The winner is picked by ``max_by`` over the decimal ``10 ts + rating``: valid
    ratings are at most 5.0, so they never reach the next ``ts`` and only break
    ties of equal ``ts`` in favour of the larger rating, exactly for times in
    any unit. Both aggregates have fixed-width buffers, so Spark plans a hash aggregate with map-side
    combining (a maximum over a struct would force a sort-based aggregate).
    """
    return valid_ratings(ratings).groupBy("user_id", "movie_id").agg(*_latest())


def _latest() -> list[Column]:
    order = F.col("ts").cast("decimal(19,0)") * 10 + F.col("rating").cast("decimal(10,9)")
    return [F.max_by("rating", order).alias("rating"), F.max("ts").alias("ts")]


def rating_when_tagged(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """``user_id, movie_id, tag, ts, rating, rated_ts``: each tag with the member's rating of the movie at that time.

    That is the latest valid rating given before the tag or together with it;
    without one, both columns are null. Repeated tag lines count once. Ratings
    meet only the moments at which their member tagged their movie, and one
    rating per moment is left before tags join, so a movie that holds a large
    share of ratings or tags is never one group.
    """
    tagged = tags.where(F.col("tag").isNotNull()).select("user_id", "movie_id", "tag", "ts").distinct()
    moments = tagged.select("user_id", "movie_id", F.col("ts").alias("tagged_ts")).distinct()
    in_force = (
        valid_ratings(ratings).join(moments, ["user_id", "movie_id"]).where("ts <= tagged_ts")
        .groupBy("user_id", "movie_id", "tagged_ts").agg(*_latest())
        .withColumnsRenamed({"ts": "rated_ts", "tagged_ts": "ts"})
    )
    return tagged.join(in_force, ["user_id", "movie_id", "ts"], "left").select("user_id", "movie_id", "tag", "ts", "rating", "rated_ts")


def movie_rating_sums(current: DataFrame) -> DataFrame:
    """``movie_id, rating_sum, n_ratings`` (partial sums, cheap to join and re-add)."""
    return current.groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("*").alias("n_ratings")
    )


def movie_avg_ratings(current: DataFrame) -> DataFrame:
    """``movie_id, avg_rating, n_ratings`` of every rated movie, with no minimum."""
    return current.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("*").alias("n_ratings")
    )


def rated_movies_ranked(current: DataFrame, films: DataFrame, k: int = 10, lowest: bool = True) -> DataFrame:
    """``movie_id, title, avg_rating`` of the k lowest (or highest) means.

    Ties go to the smaller id. Titles come from a broadcast semi join of the k
    chosen ids against the catalogue, so the catalogue is never shuffled;
    movies missing from it get a null title.
    """
    means = movie_avg_ratings(current)
    order = F.col("avg_rating").asc() if lowest else F.col("avg_rating").desc()
    top = means.orderBy(order, "movie_id").limit(k).select("movie_id", "avg_rating")
    titles = films.select("movie_id", "title").join(F.broadcast(top.select("movie_id")), "movie_id", "left_semi")
    return top.join(F.broadcast(titles), "movie_id", "left").select("movie_id", "title", "avg_rating")


def lowest_rated_movies(current: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """``movie_id, title, avg_rating`` of the k lowest mean ratings."""
    return rated_movies_ranked(current, films, k, lowest=True)


def highest_rated_movies(current: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """``movie_id, title, avg_rating`` of the k highest mean ratings."""
    return rated_movies_ranked(current, films, k, lowest=False)


def tagged_movies(tags: DataFrame, tag: str) -> DataFrame:
    """Ids of movies someone tagged exactly ``tag`` (case-sensitive, untrimmed)."""
    return tags.where(F.col("tag") == F.lit(tag)).select("movie_id").distinct()


def avg_rating_by_tag(ratings: DataFrame, tags: DataFrame, tag: str = "action", per_tagging: bool = False) -> DataFrame:
    """``movie_id, avg_rating, tag``: mean over all current ratings of tagged movies.

    ``ratings`` are rating events or current ratings.

    With ``per_tagging`` one row per distinct tagging event instead
    (``avg_rating_by_tag_per_tagging``).
    """
    if per_tagging:
        return avg_rating_by_tag_per_tagging(ratings, tags, tag)
    return _means_of(ratings, tagged_movies(tags, tag)).withColumn("tag", F.lit(tag))


def _means_of(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, avg_rating`` of the rated ones of ``movies``.

    Every task gets the ids of ``movies``, at most a catalogue's. So ratings of
    other movies are never shuffled, and a popular movie's never meet in one task.
    """
    wanted = ratings.join(F.broadcast(movies.select("movie_id")), "movie_id", "left_semi")
    return movie_avg_ratings(current_ratings(wanted)).select("movie_id", "avg_rating")


def avg_rating_by_tag_per_tagging(ratings: DataFrame, tags: DataFrame, tag: str = "action") -> DataFrame:
    """``user_id, movie_id, ts, avg_rating, tag``: one row per distinct tagging event."""
    events = tags.where(F.col("tag") == F.lit(tag)).select("user_id", "movie_id", "ts").distinct()
    return events.join(_means_of(ratings, tagged_movies(tags, tag)), "movie_id").select(
        "user_id", "movie_id", "ts", "avg_rating", F.lit(tag).alias("tag")
    )


def avg_rating_by_tag_and_genre(
    ratings: DataFrame, tags: DataFrame, films: DataFrame, tag: str = "action", genre: str = "Thriller"
) -> DataFrame:
    """``movie_id, avg_rating, tag, genres`` for tagged movies whose genres contain ``genre``."""
    in_genre = films.where(F.col("genres").contains(genre)).select("movie_id", "genres")
    chosen = tagged_movies(tags, tag).join(in_genre, "movie_id")
    return _means_of(ratings, chosen).join(chosen, "movie_id").select("movie_id", "avg_rating", F.lit(tag).alias("tag"), "genres")


def movie_genres(films: DataFrame) -> DataFrame:
    """``movie_id, genre``: the '|'-separated pieces of each movie's genres."""
    pieces = F.array_distinct(F.split(F.col("genres"), r"\|"))
    return (
        films.where(F.col("genres") != F.lit(NO_GENRES))
        .select("movie_id", F.explode(pieces).alias("genre"))
    )


def genre_avg_ratings(current: DataFrame, films: DataFrame) -> DataFrame:
    """``genre, n_ratings, avg_rating`` over movies in the catalogue.

    Ratings are summed per movie before the join, so the join moves one row
    per movie and genre, not one per rating.
    """
    sums = movie_rating_sums(current)
    return (
        sums.join(movie_genres(films), "movie_id")
        .groupBy("genre")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"))
        .select("genre", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"))
    )


def split_bucket(seed: int, buckets: int, *keys: str) -> Column:
    """Repeatable bucket of a key: first 8 hex digits of md5('seed:k1:k2') mod ``buckets``.

    Depends only on the key, never on partitioning or row order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def split_ratings(current: DataFrame, weights: tuple[int, int] = (6, 4), seed: int = 24) -> DataFrame:
    """Adds ``split`` = 'train' or 'test' by the hashed bucket of (user, movie)."""
    total = weights[0] + weights[1]
    bucket = split_bucket(seed, total, "user_id", "movie_id")
    return current.withColumn("split", F.when(bucket < weights[0], "train").otherwise("test"))


def merge_rating_events(events: DataFrame, table_root: str) -> DataFrame:
    """Upsert rating events into the current-ratings table stored at ``table_root``.

    Only the batch is reduced and written, as a new folder that appears whole or
    not at all; ``read_current_ratings`` reduces all folders. The reduction is
    associative, commutative and idempotent: the table is the same for any
    batching or order, merges may run side by side, and running a batch again
    changes nothing. ``compact_ratings`` keeps the number of folders low.
    """
    batch = current_ratings(events.select("user_id", "movie_id", "rating", "ts"))
    write_parquet_once(batch, f"{table_root}/merge={uuid.uuid4().hex}")
    return read_current_ratings(events.sparkSession, table_root)


def read_current_ratings(spark: SparkSession, table_root: str) -> DataFrame:
    """``user_id, movie_id, rating, ts``: the latest valid rating of each pair over all merges."""
    return current_ratings(spark.read.parquet(table_root).select("user_id", "movie_id", "rating", "ts"))


def compact_ratings(spark: SparkSession, table_root: str, new_root: str) -> DataFrame:
    """Write the table at ``table_root`` as one merge into ``new_root``, which later merges then use.

    The old folder stays, so that its readers can finish. Merges that reach it
    afterwards can be brought over by compacting again: nothing counts twice.
    """
    return merge_rating_events(read_current_ratings(spark, table_root), new_root)
