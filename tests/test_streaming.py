"""Streams equal their batch forms, survive restarts, and never repeat rows."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

import pytest

from pyspark.sql import functions as F

from plexus.operators import ratings as rt
from plexus.operators import sentiment as st
from plexus.sources import schemas
from plexus.streaming import posts as ps
from plexus.session import write_parquet_once
from plexus.streaming import ratings as rs

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)

# Posts and lexicon are made up for the test; message "9" carries bytes that
# are deliberately not valid UTF-8.
POSTS_A = [
    ("1", "en", "#alpha Good day. Bad night!"),
    ("2", "en", "#beta fine. meh."),
    ("3", "fr", "#alpha good."),
    ("4", "en", ""),
    ("5", "en", None),
]
POSTS_B = [
    ("1", "en", "#alpha Good day. Bad night!"),
    ("6", "en", "#Alpha not good. Nothing here"),
    ("7", "en", "#alphabet good."),
]
LEXICON = [("good", 70), ("bad", -70), ("fine", 35), ("meh", -35)]


def _messages(spark, rows, bad=()):
    data = [(pid, lang, T0, None if text is None else text.encode("utf-8")) for pid, lang, text in rows]
    data += [(pid, "en", T0, payload) for pid, payload in bad]
    return spark.createDataFrame(data, schemas.POST_MESSAGES)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    source, table, quarantine, ck = (str(tmp_path / n) for n in ("src", "posts", "bad", "ck"))
    _messages(spark, POSTS_A, bad=[("9", b"\xff\xfe broken")]).write.mode("append").parquet(source)
    _run(ps.ingest_posts(ps.read_post_stream(spark, path=source), table, quarantine, ck))
    _messages(spark, POSTS_B).write.mode("append").parquet(source)
    _run(ps.ingest_posts(ps.read_post_stream(spark, path=source), table, quarantine, ck))
    # A third start with nothing new adds nothing.
    _run(ps.ingest_posts(ps.read_post_stream(spark, path=source), table, quarantine, ck))
    got = sorted((r.post_id, r.text) for r in spark.read.parquet(table).collect())
    want = sorted({(p, t) for p, _, t in POSTS_A + POSTS_B})
    assert got == want
    assert [r.post_id for r in spark.read.parquet(quarantine).collect()] == ["9"]


def test_sentiment_stream_equals_batch(spark, tmp_path):
    source, sink, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    lexicon = spark.createDataFrame(LEXICON, schemas.LEXICON)
    tags = ["#alpha", "#beta"]
    _messages(spark, POSTS_A).write.mode("append").parquet(source)
    _run(ps.sentiment_stream(ps.read_post_stream(spark, path=source), lexicon, sink, ck, tags=tags))
    _messages(spark, POSTS_B).write.mode("append").parquet(source)
    _run(ps.sentiment_stream(ps.read_post_stream(spark, path=source), lexicon, sink, ck, tags=tags))
    streamed = sorted(tuple(r) for r in spark.read.parquet(sink).select(*st.OUTPUT_COLUMNS).collect())
    posts = spark.createDataFrame(POSTS_A + POSTS_B, "post_id string, lang string, text string")
    batch = sorted(tuple(r) for r in st.tracked_sentence_sentiment(posts, lexicon, tags).collect())
    assert streamed == batch
    assert {r[0] for r in streamed} == {"1", "2", "6"}


# Re-ratings, an exact repeat, a late event that must not win, an invalid rating,
# and a tie on ts where the larger rating wins.
EVENTS_1 = [(1, 10, 3.0, 100), (2, 10, 4.0, 100), (1, 20, 2.0, 50), (3, 10, 9.0, 120)]
EVENTS_2 = [(1, 10, 5.0, 200), (2, 10, 4.0, 100), (1, 20, 1.0, 40), (4, 20, 2.0, 300), (4, 20, 2.5, 300)]
EVENTS_3 = [(1, 10, 1.0, 150), (5, 30, None, 10), (5, 30, 0.5, 11)]


@pytest.mark.parametrize("every", [50, 2])
def test_movie_means_stream_matches_batch_after_restart(spark, tmp_path, every):
    source, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    for part in (EVENTS_1, EVENTS_2, EVENTS_3):
        spark.createDataFrame(part, schemas.RATINGS).write.mode("append").parquet(source)
        _run(rs.movie_avg_ratings_stream(rs.read_rating_stream(spark, source, 1), out, ck, snapshot_every=every))
    streamed = {
        r.movie_id: (r.avg_rating, r.n_ratings) for r in rs.read_movie_avg_ratings(spark, out, every).collect()
    }
    all_events = spark.createDataFrame(EVENTS_1 + EVENTS_2 + EVENTS_3, schemas.RATINGS)
    batch = {r.movie_id: (r.avg_rating, r.n_ratings) for r in rt.movie_avg_ratings(rt.current_ratings(all_events)).collect()}
    assert streamed == batch == {10: (4.5, 2), 20: (2.25, 2), 30: (0.5, 1)}
    updates = spark.read.parquet(f"{out}/updates")
    assert updates.agg(F.max("batch")).first()[0] >= 2


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [spark.createDataFrame(b, schemas.RATINGS) for b in (EVENTS_1, EVENTS_2, EVENTS_3)]
    forward, backward = str(tmp_path / "f"), str(tmp_path / "b")
    for b in batches:
        rt.merge_rating_events(b, forward)
    for b in reversed(batches):
        rt.merge_rating_events(b, backward)
    rt.merge_rating_events(batches[1], backward)
    one = sorted(tuple(r) for r in rt.read_current_ratings(spark, forward).collect())
    two = sorted(tuple(r) for r in rt.read_current_ratings(spark, backward).collect())
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert one == two == sorted(tuple(r) for r in rt.current_ratings(everything).collect())

    compacted = rt.compact_ratings(spark, forward, str(tmp_path / "compacted"))
    assert sorted(tuple(r) for r in compacted.collect()) == one


def test_merges_side_by_side_both_count(spark, tmp_path):
    root = str(tmp_path / "ratings")
    batches = [spark.createDataFrame(b, schemas.RATINGS) for b in (EVENTS_1, EVENTS_2)]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda b: rt.merge_rating_events(b, root), batches))
    merged = sorted(tuple(r) for r in rt.read_current_ratings(spark, root).collect())
    assert merged == sorted(tuple(r) for r in rt.current_ratings(batches[0].unionByName(batches[1])).collect())


def test_publish_to_folder(spark, tmp_path):
    posts = spark.createDataFrame(POSTS_A + POSTS_B, "post_id string, lang string, text string")
    payloads = st.distinct_posts(st.track_posts(posts, ["#alpha", "#beta"])).select(
        "post_id", F.encode("text", "UTF-8").alias("value")
    )
    ps.publish_posts(payloads, fmt="parquet", path=str(tmp_path / "topic"))
    got = {r.post_id: bytes(r.value).decode("utf-8") for r in spark.read.parquet(str(tmp_path / "topic")).collect()}
    assert got == {"1": POSTS_A[0][2], "2": POSTS_A[1][2], "6": POSTS_B[1][2]}


def test_publish_from_a_stream(spark, tmp_path):
    source = str(tmp_path / "src")
    _messages(spark, POSTS_A + POSTS_B).write.mode("append").parquet(source)
    posts = ps.decode_messages(ps.read_post_stream(spark, path=source)).select("post_id", "lang", "text")
    payloads = st.track_posts(posts, ["#alpha", "#beta"]).dropDuplicates(["post_id"]).select(
        "post_id", F.encode("text", "UTF-8").alias("value")
    )
    query = ps.publish_posts(payloads, fmt="parquet", checkpoint=str(tmp_path / "ck"), path=str(tmp_path / "topic"))
    query.processAllAvailable()
    query.stop()
    got = sorted(r.post_id for r in spark.read.parquet(str(tmp_path / "topic")).collect())
    assert got == ["1", "2", "6"]


def test_sentiment_stream_to_console(spark, tmp_path, capfd):
    source, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    lexicon = spark.createDataFrame(LEXICON, schemas.LEXICON)
    _messages(spark, POSTS_A).write.mode("append").parquet(source)
    _run(ps.sentiment_stream(ps.read_post_stream(spark, path=source), lexicon, None, ck, tags=["#alpha"]))
    assert "Good day." in capfd.readouterr().out


def test_a_broken_copy_does_not_hide_a_good_one(spark, tmp_path):
    source, table, quarantine, ck = (str(tmp_path / n) for n in ("src", "posts", "bad", "ck"))
    # Made up for the test: the first copy of message "1" is not valid UTF-8.
    _messages(spark, [], bad=[("1", b"\xff\xfe broken")]).write.parquet(source)
    _messages(spark, POSTS_A[:1]).write.mode("append").parquet(source)
    _run(ps.ingest_posts(ps.read_post_stream(spark, path=source, max_files_per_trigger=1), table, quarantine, ck))
    assert [r.post_id for r in spark.read.parquet(table).collect()] == ["1"]
    assert [r.post_id for r in spark.read.parquet(quarantine).collect()] == ["1"]


def test_replayed_batches_replace_nothing_and_repeat_nothing(spark, tmp_path):
    target = f"{tmp_path}/out/batch=0"
    write_parquet_once(spark.range(10), target)
    (tmp_path / "out" / "batch=0" / "_SUCCESS").unlink()  # as if the write had died just before its marker
    write_parquet_once(spark.range(10), target)
    # An attempt that died half-way is never read.
    spark.range(5).write.parquet(f"{tmp_path}/out/_attempts/batch=1-dead")
    write_parquet_once(spark.range(3), f"{tmp_path}/out/batch=1")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 13


def test_topic_records_without_keys_become_posts(spark):
    records = spark.createDataFrame(
        [(None, b"a", 0, 7, T0), (None, b"a", 1, 7, T0)], "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    posts = ps.posts_of_records(records)
    assert posts.columns == ["post_id", "ts", "value"]
    assert {r.post_id for r in posts.collect()} == {"0-7", "1-7"}


def test_topic_messages_count_once_and_broken_ones_are_set_aside(spark, tmp_path):
    source, sink, bad, ck = (str(tmp_path / n) for n in ("src", "out", "bad", "ck"))
    # Made-up records; the payload at offset 2 is deliberately not valid UTF-8.
    rows = [(0, 0, b"Good day. Hm"), (1, 0, b"Good day. Hm"), (2, 0, b"\xff\xfe"), (3, 0, None), (0, 0, b"Good day. Hm")]
    schema = "offset long, partition long, value binary, timestamp timestamp"
    lexicon = spark.createDataFrame(LEXICON, schemas.LEXICON)
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame([(*r, T0) for r in part], schema).write.mode("append").parquet(source)
        messages = ps.posts_of_records(spark.readStream.schema(schema).parquet(source))
        _run(ps.topic_sentiment_stream(messages, lexicon, sink, bad, ck))
    got = sorted((r.partition, r.offset, r.sentence_no, r.label) for r in spark.read.parquet(sink).collect())
    assert got == [(0, o, n, label) for o in (0, 1) for n, label in enumerate(("positive", "neutral"))]
    assert [r.offset for r in spark.read.parquet(bad).collect()] == [2]


def test_hashtag_hours_take_late_and_repeated_posts(spark, tmp_path):
    source, table, ck = (str(tmp_path / n) for n in ("src", "counts", "ck"))
    for rows in (POSTS_A, POSTS_B):
        _messages(spark, rows).write.mode("append").parquet(source)
        _run(ps.hashtag_hours_stream(ps.read_post_stream(spark, path=source), table, ck))
    counts = {r.hashtag: r.n_posts for r in ps.read_hashtag_hours(spark, table).where(F.col("hour") == F.lit(T0)).collect()}
    assert counts == {"#alpha": 3, "#beta": 1, "#alphabet": 1}
