"""Structured Streaming jobs over a stream of posts.

Posts arrive as messages: a UTF-8 payload (``value``) plus the source's
metadata (``post_id``, ``lang``, ``ts``). The message source is a parameter:
Kafka in production (``fmt="kafka"`` with the usual ``kafka.*`` options, when
the connector is on the classpath), or a folder of parquet message files.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Re-delivered copies of a post are dropped by the
streaming de-duplication operator keyed by ``post_id`` (optionally bounded by
a watermark on ``ts``), and results go to sinks that commit once per
micro-batch, so a replayed batch neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plexus.functions import text as tx
from plexus.operators import sentiment as st
from plexus.session import write_parquet_once
from plexus.sources import schemas


def posts_of_records(records: DataFrame) -> DataFrame:
    """``post_id, ts, value`` of topic records.

    Producers need not set a key, so partition and offset name a post: they are
    unique in a topic and the same whenever a record is read again.
    """
    return records.select(
        F.concat_ws("-", "partition", "offset").alias("post_id"), F.col("timestamp").alias("ts"), "value"
    )


def read_post_stream(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                     max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to post messages: ``post_id, lang, ts, value`` (value is bytes).

    Topic records (``fmt="kafka"``) become posts by ``posts_of_records``, without
    a ``lang`` column.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        return posts_of_records(reader.load())
    reader = reader.schema(schemas.POST_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Adds ``text`` (the payload as UTF-8, null when undecodable) and ``bad_payload``."""
    text = F.try_validate_utf8(F.col("value").cast("string"))
    return messages.withColumn("text", text).withColumn(
        "bad_payload", F.col("value").isNotNull() & F.col("text").isNull()
    )


def _dedupe(df: DataFrame, watermark: str | None, key: Sequence[str] = ("post_id",)) -> DataFrame:
    if watermark:
        return df.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(list(key))
    return df.dropDuplicates(list(key))


def ingest_posts(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                 dedupe_watermark: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Consume post messages into a posts table, exactly once per post.

    Decodable posts (null and empty text included) are appended to
    ``table_path`` once per ``post_id``; payloads that are not valid UTF-8 go
    to ``quarantine_path``. Both go through one ``foreachBatch`` writer that
    names its folders by batch id and skips a replayed batch whose output is
    already complete. A broken copy of a post doesn't stand in the way of a good
    one. Messages without ``lang`` get a null one. Without ``dedupe_watermark`` every seen post id stays in the
    de-duplication state; with it, state older than the watermark is dropped.
    """
    if "lang" not in messages.columns:
        messages = messages.withColumn("lang", F.lit(None).cast("string"))
    decoded = _dedupe(decode_messages(messages), dedupe_watermark, ("post_id", "bad_payload"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(~F.col("bad_payload")).select("post_id", "lang", "text", "ts")
            bad = batch.where(F.col("bad_payload")).select(
                "post_id", "lang", "ts", "value", F.lit("payload is not valid UTF-8").alias("reason")
            )
            write_parquet_once(good, f"{table_path}/batch={batch_id}")
            write_parquet_once(bad, f"{quarantine_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def sentiment_stream(messages: DataFrame, lexicon: DataFrame, sink_path: str | None, checkpoint: str,
                     tags: Sequence[str] = st.TRACKED_TAGS, languages: Sequence[str] | None = st.TRACKED_LANGUAGES,
                     dedupe_watermark: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Tracked posts -> one row per sentence with polarity and label, continuously.

    Filtering, splitting and scoring are the batch job's own transforms, run
    on each micro-batch of newly seen posts; rows are appended under
    ``sink_path/batch=<id>``, or printed to the console when ``sink_path`` is
    None (for watching a feed; nothing is kept). Messages without a ``lang``
    column are not filtered by language.
    """
    if "lang" not in messages.columns:
        messages, languages = messages.withColumn("lang", F.lit(None).cast("string")), None
    posts = decode_messages(messages).where(~F.col("bad_payload")).select("post_id", "lang", "text", "ts")
    tracked = _dedupe(st.track_posts(posts, tags, languages), dedupe_watermark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = st.sentence_sentiment(batch, lexicon)
        if sink_path is None:
            scored.show(truncate=False)
        else:
            write_parquet_once(scored, f"{sink_path}/batch={batch_id}")

    writer = tracked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def topic_sentiment_stream(messages: DataFrame, lexicon: DataFrame, sink_path: str, quarantine_path: str, checkpoint: str,
                           dedupe_watermark: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Sentence sentiment of every message of a topic, whatever its hashtags or language.

    ``messages`` come from ``posts_of_records``. Rows are ``partition, offset,
    sentence_no, sentence, polarity, label``; payloads that are not valid UTF-8
    go to ``quarantine_path``. A record that is delivered again counts once.
    """
    decoded = _dedupe(decode_messages(messages), dedupe_watermark, ("post_id", "bad_payload"))
    place = F.split("post_id", "-")
    named = [F.get(place, i).cast("long").alias(name) for i, name in enumerate(("partition", "offset"))]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            scored = st.sentence_sentiment(batch.where(~F.col("bad_payload")), lexicon)
            write_parquet_once(scored.select(*named, "sentence_no", "sentence", "polarity", "label"), f"{sink_path}/batch={batch_id}")
            write_parquet_once(batch.where("bad_payload").select(*named, "ts", "value"), f"{quarantine_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hashtag_hours_stream(messages: DataFrame, table_path: str, checkpoint: str,
                         dedupe_watermark: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Count posts per hashtag and UTC hour of the post; ``read_hashtag_hours`` gives the counts so far.

    Every batch appends the counts of its new posts, so late posts reach their
    own hour however late they are, and no count is kept in memory.
    """
    tags = F.array_distinct(tx.hashtags(F.col("text"), tx.ANY_SCRIPT_HASHTAG_PATTERN))
    tagged = decode_messages(messages).select("post_id", "ts", tags.alias("tags")).where(F.size("tags") > 0)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(F.explode("tags").alias("hashtag"), hour.alias("hour")).groupBy("hashtag", "hour")
        write_parquet_once(counts.agg(F.count("*").alias("n_posts")), f"{table_path}/batch={batch_id}")

    writer = _dedupe(tagged, dedupe_watermark).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hashtag_hours(spark: SparkSession, table_path: str) -> DataFrame:
    """``hashtag, hour, n_posts`` over all batches written so far."""
    return spark.read.parquet(table_path).groupBy("hashtag", "hour").agg(F.sum("n_posts").alias("n_posts"))


def publish_posts(payloads: DataFrame, fmt: str = "kafka", checkpoint: str | None = None, **options: str):
    """Send ``post_id, value`` payloads to a topic (Kafka) or a folder (other formats).

    Works on batch and streaming frames; for Kafka the post id becomes the
    record key. A failed write raises, failing the batch instead of dropping
    posts. Returns the streaming query for a stream, else None.
    """
    out = payloads.select(F.col("post_id").cast("string").alias("key"), "value") if fmt == "kafka" else payloads
    if payloads.isStreaming:
        writer = out.writeStream.format(fmt).options(**options)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    out.write.format(fmt).mode("append" if fmt == "kafka" else "errorifexists").options(**options).save()
    return None
