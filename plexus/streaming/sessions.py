"""Sessions of each member's ratings, corrected as late ratings stream in.

A late rating can extend a session or join two, however late it is, so no
watermark may close one. A streaming aggregation keeps each member's distinct
valid ratings in the state store and emits the members that a batch touched.
Their sessions are built anew and stored under the batch; a member's latest
batch replaces all earlier ones. The result doesn't depend on order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from plexus.operators.ratings import valid_ratings
from plexus.session import write_parquet_once

GAP_SECONDS = 7 * 24 * 3600


def sessions(times: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """``user_id, first_ts, last_ts, n_ratings`` from ``user_id, ts``: stretches without a pause longer than ``gap``."""
    order = Window.partitionBy("user_id").orderBy("ts")
    pause = F.col("ts") - F.lag("ts").over(order)
    numbered = times.withColumn("starts", F.coalesce(pause > gap, F.lit(True)).cast("int")).withColumn("session", F.sum("starts").over(order))
    grouped = numbered.groupBy("user_id", "session")
    return grouped.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_ratings")).drop("session")


def rating_sessions_stream(
    events: DataFrame, out_dir: str, checkpoint: str, gap: int = GAP_SECONDS, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; the sessions of every member that a batch touched go to ``out_dir/batch=<id>``."""
    rating = F.struct("ts", "movie_id", "rating")
    histories = valid_ratings(events).groupBy("user_id").agg(F.collect_set(rating).alias("seen"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        times = batch.select("user_id", F.explode("seen.ts").alias("ts"))
        write_parquet_once(sessions(times, gap), f"{out_dir}/batch={batch_id}")

    writer = histories.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_rating_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current sessions: those that each member's latest batch stored."""
    stored = spark.read.parquet(out_dir)
    latest = stored.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return stored.join(latest, ["user_id", "batch"]).select("user_id", "first_ts", "last_ts", "n_ratings")
