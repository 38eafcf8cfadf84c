"""Sentence-level sentiment of posts against a word-score lexicon.

A post is split into sentences, each sentence into tokens; tokens found in the
lexicon score their value (times -0.5 right after a negator), and a sentence's
polarity is the mean found score over 100, labelled positive or negative past
+-0.35.

Tokens are exploded and joined to the lexicon, which Spark broadcasts or shuffles
by its size. Rows stay partitioned by post between the removal of repeated posts
and the sums per sentence, so a broadcast lexicon adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.functions import text as tx

TRACKED_TAGS = ("#harborlights", "#nightmarket")
TRACKED_LANGUAGES = ("en",)


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id (re-delivered copies are identical).

    Keyed by the id alone: hashing whole rows would hash every text (and
    every score array), which measured slower than sorting by id.
    """
    return posts.dropDuplicates(["post_id"])


def is_tracked(text: Column, lang: Column, tags: Sequence[str], languages: Sequence[str] | None) -> Column:
    """A post is tracked when it holds a tracked hashtag token and, if
    ``languages`` is given, its language is one of them exactly."""
    wanted = F.array(*[F.lit(t.lower()) for t in tags])
    cond = F.coalesce(F.arrays_overlap(tx.hashtags(text), wanted), F.lit(False))
    if languages is not None:
        cond = cond & F.coalesce(lang.isin(*languages), F.lit(False))
    return cond


def track_posts(posts: DataFrame, tags: Sequence[str] = TRACKED_TAGS, languages: Sequence[str] | None = TRACKED_LANGUAGES) -> DataFrame:
    """Posts with a tracked hashtag in a listed language (input columns kept)."""
    return posts.where(is_tracked(F.col("text"), F.col("lang"), tags, languages))


def sentence_rows(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``post_id, sentence_no, sentence`` (plus ``keep`` columns), numbered from 0."""
    return posts.select(
        "post_id", *keep,
        F.posexplode(tx.sentences(F.col("text"))).alias("sentence_no", "sentence"),
    ).withColumn("sentence_no", F.col("sentence_no").cast("int"))


def score_sentences(rows: DataFrame, lexicon: DataFrame, threshold: float = tx.LABEL_THRESHOLD) -> DataFrame:
    """Add ``polarity`` and ``label`` to sentence rows.

    ``threshold`` is the polarity a sentence must pass to be labelled.
    """
    toks = tx.tokens(F.col("sentence"))
    words = rows.select(
        *rows.columns,
        F.explode_outer(F.arrays_zip(toks.alias("word"), tx.negated_flags(toks).alias("negated"))).alias("_token"),
    ).select(*rows.columns, F.col("_token.word").alias("word"), F.col("_token.negated").alias("_negated"))
    doubled = (
        F.when(F.col("_negated"), F.lit(2 * tx.NEGATION_WEIGHT) * F.col("score"))
        .otherwise(2 * F.col("score"))
        .cast("bigint")
    )
    sums = words.join(lexicon.select("word", "score"), "word", "left").groupBy(*rows.columns).agg(
        F.coalesce(F.sum(doubled), F.lit(0).cast("bigint")).alias("_s2"), F.count("score").alias("_n")
    )
    return (
        sums.withColumn("polarity", tx.polarity_from_sums(F.col("_s2"), F.col("_n")))
        .withColumn("label", tx.label_from_sums(F.col("_s2"), F.col("_n"), threshold))
        .drop("_s2", "_n")
    )


OUTPUT_COLUMNS = ["post_id", "sentence_no", "sentence", "polarity", "label"]


def sentence_sentiment(
    posts: DataFrame, lexicon: DataFrame, threshold: float = tx.LABEL_THRESHOLD
) -> DataFrame:
    """``post_id, sentence_no, sentence, polarity, label`` for every post with text."""
    once = distinct_posts(posts.where(F.col("text").isNotNull()))
    return score_sentences(sentence_rows(once), lexicon, threshold).select(*OUTPUT_COLUMNS)


def tracked_sentence_sentiment(
    posts: DataFrame,
    lexicon: DataFrame,
    tags: Sequence[str] = TRACKED_TAGS,
    languages: Sequence[str] | None = TRACKED_LANGUAGES,
    threshold: float = tx.LABEL_THRESHOLD,
) -> DataFrame:
    """Sentence sentiment of tracked posts only (the filter runs before splitting)."""
    return sentence_sentiment(track_posts(posts, tags, languages), lexicon, threshold)


def sentiment_label_counts(sentences: DataFrame) -> DataFrame:
    """``label, n_sentences`` over sentence rows."""
    return sentences.groupBy("label").agg(F.count("*").alias("n_sentences"))


def tracked_label_counts(
    posts: DataFrame,
    lexicon: DataFrame,
    tags: Sequence[str] = TRACKED_TAGS,
    languages: Sequence[str] | None = TRACKED_LANGUAGES,
) -> DataFrame:
    """``label, n_sentences`` for the sentences of tracked posts."""
    return sentiment_label_counts(tracked_sentence_sentiment(posts, lexicon, tags, languages))


def sentiment_by_hashtag(
    posts: DataFrame,
    lexicon: DataFrame,
    tags: Sequence[str] = TRACKED_TAGS,
    languages: Sequence[str] | None = TRACKED_LANGUAGES,
) -> DataFrame:
    """``hashtag, label, n_sentences, avg_polarity``: each sentence counts under
    every tracked tag of its post (each tag once per post).
    """
    wanted = [t.lower() for t in tags]
    tracked = track_posts(posts, tags, languages)
    post_tags = F.array_distinct(F.filter(tx.hashtags(F.col("text")), lambda h: h.isin(*wanted)))
    once = distinct_posts(tracked).withColumn("tags", post_tags)
    scored = score_sentences(sentence_rows(once, keep=["tags"]), lexicon)
    rows = scored.select(F.explode("tags").alias("hashtag"), "label", "polarity")
    return rows.groupBy("hashtag", "label").agg(
        F.count("*").alias("n_sentences"), F.avg("polarity").alias("avg_polarity")
    )
