"""Sentence sentiment: hand-made posts, both lexicon paths, DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from plexus.functions import text as tx
from plexus.operators import sentiment as st
from plexus.plans import posts

# Posts and lexicon are made up for the test. Post 6 is a re-delivered copy
# of post 1; post 7 has no text; post 8's tag is not a tracked one.
POSTS = [
    ("1", "en", "#alpha Good day. Bad night!"),
    ("2", "en", "#Beta fine. meh."),
    ("3", "en", "#alpha not good. Nothing here"),
    ("4", "en", "#alphabet good."),
    ("5", "fr", "#alpha good."),
    ("1", "en", "#alpha Good day. Bad night!"),
    ("7", "en", None),
    ("8", "en", "  don't   bad\n\nbad good...  "),
]
LEXICON = [("good", 70), ("bad", -70), ("fine", 35), ("meh", -35)]


@pytest.fixture()
def frames(spark):
    p = spark.createDataFrame(POSTS, "post_id string, lang string, text string")
    lex = spark.createDataFrame(LEXICON, "word string, score int")
    return p, lex


def test_functions_split_and_tokenise(spark):
    df = spark.createDataFrame([("  A b. C?! \n d\te...  ", "#Tag x #tag_2 #tagé")], "t string, h string")
    row = df.select(tx.sentences(F.col("t")).alias("s"), tx.hashtags(F.col("h")).alias("h")).first()
    assert row.s == ["A b.", "C?!", "d\te..."]
    assert row.h == ["#tag", "#tag_2", "#tagé"]


def test_tracked_sentences(frames):
    p, lex = frames
    scored = st.track_posts(p, ["#alpha", "#beta"], ["en"])
    rows = st.score_sentences(st.sentence_rows(st.distinct_posts(scored)), lex)
    got = {(r.post_id, r.sentence_no): (round(r.polarity, 9), r.label) for r in rows.collect()}
    assert got == {
        ("1", 0): (0.7, "positive"), ("1", 1): (-0.7, "negative"),
        ("2", 0): (0.35, "neutral"), ("2", 1): (-0.35, "neutral"),
        ("3", 0): (-0.35, "neutral"), ("3", 1): (0.0, "neutral"),
    }


def test_negation_after_nt_and_all_posts(frames):
    p, lex = frames
    rows = {(r.post_id, r.sentence_no): r for r in st.sentence_sentiment(p, lex).collect()}
    assert ("7", 0) not in rows
    first = rows[("8", 0)]
    assert first.sentence == "don't   bad"
    assert first.polarity == pytest.approx(0.35) and first.label == "neutral"
    second = rows[("8", 1)]
    assert second.sentence == "bad good..." and second.polarity == 0.0
    assert sum(1 for k in rows if k[0] == "1") == 2


def test_hashtag_counts(frames):
    p, lex = frames
    got = {(r.hashtag, r.label): r.n_sentences for r in st.sentiment_by_hashtag(p, lex, ["#alpha", "#beta"]).collect()}
    assert got == {("#alpha", "positive"): 1, ("#alpha", "negative"): 1, ("#alpha", "neutral"): 2, ("#beta", "neutral"): 2}


def test_unused_words_change_nothing(frames, spark):
    p, lex = frames
    tags = ["#alpha", "#beta"]
    more = lex.unionByName(spark.range(40_000).selectExpr("concat('unused', id) AS word", "1 AS score"))
    for words in (lex, more):
        counts = {(r.label, r.n_sentences) for r in st.tracked_label_counts(p, words, tags).collect()}
        assert counts == {("positive", 1), ("negative", 1), ("neutral", 4)}
    rows = [sorted(map(tuple, st.sentence_sentiment(p, words).collect())) for words in (lex, more)]
    assert rows[0] == rows[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (posts.sentence_sentiment, posts.SENTENCE_SENTIMENT_SQL),
        (posts.sentiment_label_counts, posts.SENTIMENT_LABEL_COUNTS_SQL),
        (posts.sentiment_by_hashtag, posts.SENTIMENT_BY_HASHTAG_SQL),
    ],
)
def test_post_jobs_match_duckdb_statements(spark, data_root, folder, job, sql):
    tables = str(data_root / folder)
    names, rows = duck_rows(tables, sql)
    assert_same_rows(job(spark, tables), names, rows)


def test_publish_payloads(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    got = posts.publish_tracked_posts(spark, tables, str(tmp_path / "topic"))
    names, rows = duck_rows(tables, posts.PUBLISH_TRACKED_POSTS_SQL)
    assert_same_rows(got, names, rows)


def test_threshold_parameter(frames):
    p, lex = frames
    strict = {(r.post_id, r.sentence_no): r.label for r in st.sentence_sentiment(p, lex, threshold=0.3).collect()}
    assert strict[("2", 0)] == "positive" and strict[("2", 1)] == "negative"
