"""Post sentiment jobs over ``feed_posts`` and ``word_scores`` (batch form).

A post counts once however often it was delivered. A post is *tracked* when
its language is listed (``en`` by default) and its lower-cased text holds one
of the tracked hashtags as a whole token (``#harborlights``, ``#nightmarket``).
Sentences, tokens, negation and labels follow ``plexus.functions.text``.

The streaming forms of the same jobs are in ``plexus.streaming.posts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import sentiment as st
from plexus.session import work_dir
from plexus.sources import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_posts").select("post_id", "lang", "text", "ts")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_scores").select("word", "score")


def sentence_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence of every post with text, with polarity and label."""
    return st.sentence_sentiment(_posts(spark, tables_dir), _lexicon(spark, tables_dir))


def tracked_sentence_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence sentiment of tracked English posts."""
    return st.tracked_sentence_sentiment(_posts(spark, tables_dir), _lexicon(spark, tables_dir))


def sentiment_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of tracked English posts per label."""
    return st.tracked_label_counts(_posts(spark, tables_dir), _lexicon(spark, tables_dir))


def sentiment_by_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence counts and mean polarity per tracked hashtag and label."""
    return st.sentiment_by_hashtag(_posts(spark, tables_dir), _lexicon(spark, tables_dir))


def tracked_payloads(posts: DataFrame) -> DataFrame:
    """``post_id, value``: the UTF-8 bytes of each tracked post's text, unchanged."""
    once = st.distinct_posts(st.track_posts(posts))
    return once.select("post_id", F.encode(F.col("text"), "UTF-8").alias("value"))


def publish_tracked_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish tracked posts' payloads to a folder standing in for a topic.

    ``plexus.streaming.posts.publish_posts`` writes the same payloads to a
    message topic; a failed write fails the batch.
    """
    from plexus.streaming.posts import publish_posts

    out_dir = out_dir or work_dir(spark, "published-posts")
    publish_posts(tracked_payloads(_posts(spark, tables_dir)), fmt="parquet", path=out_dir)
    return spark.read.parquet(out_dir).select("post_id", "value")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables as views of the same names. Polarity is
# computed here as a plain mean of weighted scores, independently of the
# integer arithmetic used by the Spark job.

_SENTENCES_CTE = """
s AS (
    SELECT post_id,
           list_filter(
               list_transform(regexp_extract_all(text, '[^.!?\\n]+[.!?]*'),
                              lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
               lambda x: x <> '') AS sents
    FROM p
),
sr AS (
    SELECT post_id, unnest(range(len(sents)))::INT AS sentence_no, unnest(sents) AS sentence FROM s
),
tk AS (
    SELECT post_id, sentence_no, regexp_extract_all(lower(sentence), '[a-z'']+') AS toks FROM sr
),
t AS (
    SELECT post_id, sentence_no, unnest(toks) AS tok, unnest(range(len(toks))) AS i, toks FROM tk
),
sc AS (
    SELECT t.post_id, t.sentence_no,
           avg(CASE WHEN t.i > 0 AND (t.toks[t.i] IN ('not', 'no', 'never') OR suffix(t.toks[t.i], 'n''t'))
                    THEN -0.5 * w.score ELSE w.score END) / 100.0 AS polarity
    FROM t JOIN word_scores w ON w.word = t.tok
    GROUP BY t.post_id, t.sentence_no
),
scored AS (
    SELECT sr.post_id, sr.sentence_no, sr.sentence, coalesce(sc.polarity, 0.0) AS polarity,
           CASE WHEN sc.polarity > 0.35 THEN 'positive'
                WHEN sc.polarity < -0.35 THEN 'negative' ELSE 'neutral' END AS label
    FROM sr LEFT JOIN sc USING (post_id, sentence_no)
)"""

_TRACKED_POSTS = """
p AS (
    SELECT post_id, any_value(text) AS text FROM feed_posts
    WHERE lang = 'en' AND text IS NOT NULL
      AND list_has_any(regexp_extract_all(lower(text), '#[\\p{L}\\p{N}_]+'), ['#harborlights', '#nightmarket'])
    GROUP BY post_id
)"""

SENTENCE_SENTIMENT_SQL = f"""
WITH p AS (SELECT post_id, any_value(text) AS text FROM feed_posts WHERE text IS NOT NULL GROUP BY post_id),
{_SENTENCES_CTE}
SELECT post_id, sentence_no, sentence, polarity, label FROM scored
"""

SENTIMENT_LABEL_COUNTS_SQL = f"""
WITH {_TRACKED_POSTS},
{_SENTENCES_CTE}
SELECT label, count(*)::BIGINT AS n_sentences FROM scored GROUP BY label
"""

SENTIMENT_BY_HASHTAG_SQL = f"""
WITH {_TRACKED_POSTS},
{_SENTENCES_CTE},
pt AS (
    SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(text), '#[\\p{{L}}\\p{{N}}_]+')) AS hashtag FROM p
)
SELECT pt.hashtag, scored.label, count(*)::BIGINT AS n_sentences, avg(scored.polarity) AS avg_polarity
FROM scored JOIN pt USING (post_id)
WHERE pt.hashtag IN ('#harborlights', '#nightmarket')
GROUP BY pt.hashtag, scored.label
"""

PUBLISH_TRACKED_POSTS_SQL = f"""
WITH {_TRACKED_POSTS}
SELECT post_id, encode(text) AS value FROM p
"""

INGEST_POST_STREAM_SQL = "SELECT DISTINCT post_id, lang, text, ts FROM feed_posts"

TRACKED_SENTENCE_SENTIMENT_SQL = f"""
WITH {_TRACKED_POSTS},
{_SENTENCES_CTE}
SELECT post_id, sentence_no, sentence, polarity, label FROM scored
"""

POST_SENTIMENT_STREAM_SQL = TRACKED_SENTENCE_SENTIMENT_SQL

HASHTAG_HOURS_SQL = """
WITH p AS (SELECT post_id, any_value(ts) AS ts, any_value(text) AS text FROM feed_posts GROUP BY post_id),
h AS (SELECT post_id, ts, unnest(list_distinct(regexp_extract_all(lower(text), '#[\\p{L}\\p{M}\\p{Nd}_]+'))) AS hashtag FROM p)
SELECT hashtag, date_trunc('hour', ts) AS hour, count(*)::BIGINT AS n_posts FROM h GROUP BY ALL
"""
