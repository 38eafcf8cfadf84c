"""Per-movie mean of current ratings, kept up to date as rating events stream in.

Two levels, neither of which gathers a movie's ratings in one place, and
neither of which runs Python per row or per key:

1. A streaming aggregation keyed by (user, movie) keeps, in the state store,
   the pair's distinct valid events, each stamped with the timestamp of the
   micro-batch that brought it (``current_timestamp()`` is fixed per batch and
   recorded in the offset log, so a replayed batch sees the same stamp). In
   update mode each batch emits only the pairs it touched.
2. For every touched pair the batch compares the current rating (largest
   ``ts``, then larger rating) with the one before this batch and, when it
   changed, emits a *delta* for the movie: the change in the rating sum and in
   the rating count (1 for a new pair, else 0). Late and repeated events that
   do not supersede emit nothing. Deltas are summed per movie (map-side, so a
   popular movie costs one row per task) and written under
   ``deltas/batch=<id>`` (a replayed batch whose output is complete is not
   written again); the movies' refreshed totals go under ``updates/batch=<id>``.

A movie's mean is the sum of all its deltas' rating changes over the sum of
their count changes, so the final table is independent of batching and order.
Every ``SNAPSHOT_EVERY`` batches the running totals are written out, so the
work per batch stays bounded however long the stream runs.
State and progress live in the checkpoint folder; after a restart the stream
continues from its last committed batch. A pair's state grows only with its
distinct events (re-ratings, and a redelivered event once per batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plexus.operators.ratings import valid_ratings
from plexus.session import write_parquet_once
from plexus.sources import schemas


def pair_histories(events: DataFrame) -> DataFrame:
    """Streaming ``user_id, movie_id, seen``: each touched pair's stamped events."""
    stamped = F.struct(F.col("ts"), F.col("rating"), F.current_timestamp().alias("arrived"))
    return (
        valid_ratings(events.select("user_id", "movie_id", "rating", "ts"))
        .select("user_id", "movie_id", stamped.alias("event"))
        .groupBy("user_id", "movie_id")
        .agg(F.collect_set("event").alias("seen"))
    )


def pair_deltas(histories: DataFrame) -> DataFrame:
    """``movie_id, d_sum, d_n`` for the pairs of one batch whose current rating changed."""
    now = F.array_max(F.transform("seen", lambda e: e["arrived"]))

    def value(e):
        return F.struct(e["ts"].alias("ts"), e["rating"].alias("rating"))

    new = F.array_max(F.transform("seen", value))
    before = F.filter("seen", lambda e: e["arrived"] < now)
    old = F.array_max(F.transform(before, value))
    return (
        histories.select("movie_id", new.alias("new"), old.alias("old"))
        .where(F.col("old").isNull() | (F.col("new") > F.col("old")))
        .select(
            "movie_id",
            (F.col("new.rating") - F.coalesce(F.col("old.rating"), F.lit(0.0))).alias("d_sum"),
            F.when(F.col("old").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("d_n"),
        )
    )


def movie_means_from_deltas(deltas: DataFrame) -> DataFrame:
    """``movie_id, avg_rating, n_ratings`` from accumulated deltas."""
    totals = deltas.groupBy("movie_id").agg(F.sum("d_sum").alias("s"), F.sum("d_n").alias("n"))
    return totals.where(F.col("n") > 0).select(
        "movie_id", (F.col("s") / F.col("n")).alias("avg_rating"), F.col("n").alias("n_ratings")
    )


def read_rating_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating events from a folder of parquet files, as a stream."""
    reader = spark.readStream.schema(schemas.RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# Every this many batches the running per-movie totals are written out, so a
# batch (and a reader) needs the latest totals plus at most this many deltas.
SNAPSHOT_EVERY = 50


def _totals_through(spark: SparkSession, out_dir: str, batch_id: int, every: int) -> DataFrame:
    """Rows of ``movie_id, d_sum, d_n`` whose per-movie sums are the totals
    through ``batch_id``: the last snapshot before it plus the deltas since."""
    deltas = spark.read.parquet(f"{out_dir}/deltas").where(F.col("batch") <= batch_id)
    cols = ["movie_id", "d_sum", "d_n"]
    if batch_id < 1:
        return deltas.select(*cols)
    snap = ((batch_id - 1) // every) * every
    base = spark.read.parquet(f"{out_dir}/totals/batch={snap}").select(*cols)
    return base.unionByName(deltas.where(F.col("batch") > snap).select(*cols))


def movie_avg_ratings_stream(
    events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Start the stream; deltas, snapshots of the totals and updated rows go under ``out_dir``.

    Per batch: its per-movie deltas go to ``deltas/batch=<id>``; the refreshed
    mean and count of every movie it changed to ``updates/batch=<id>``; and
    every ``snapshot_every`` batches the totals of all movies to
    ``totals/batch=<id>``, so no batch reads more than that many deltas.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        summed = pair_deltas(batch).groupBy("movie_id").agg(
            F.sum("d_sum").alias("d_sum"), F.sum("d_n").alias("d_n")
        )
        write_parquet_once(summed, f"{out_dir}/deltas/batch={batch_id}")
        running = _totals_through(spark, out_dir, batch_id, snapshot_every)
        changed = spark.read.parquet(f"{out_dir}/deltas/batch={batch_id}").select("movie_id")
        refreshed = movie_means_from_deltas(running.join(changed, "movie_id", "left_semi"))
        write_parquet_once(refreshed, f"{out_dir}/updates/batch={batch_id}")
        if batch_id % snapshot_every == 0:
            totals = running.groupBy("movie_id").agg(F.sum("d_sum").alias("d_sum"), F.sum("d_n").alias("d_n"))
            write_parquet_once(totals, f"{out_dir}/totals/batch={batch_id}")

    writer = pair_histories(events).writeStream.outputMode("update").foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_movie_avg_ratings(spark: SparkSession, out_dir: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """The current per-movie means written by ``movie_avg_ratings_stream``."""
    last = spark.read.parquet(f"{out_dir}/deltas").agg(F.max("batch")).first()[0]
    return movie_means_from_deltas(_totals_through(spark, out_dir, int(last), snapshot_every))
