"""Typed schemas of every input, fixed so no reader ever infers types."""

from pyspark.sql import types as T

ADJACENCY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.ArrayType(T.LongType())),
])

PROFILES = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "first_name", "last_name", "address", "city", "state",
            "zipcode", "country", "username", "date_of_birth",
        )
    ]
)

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("categories", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

FILMS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
])

VECTORS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

POSTS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# A post as a message: the payload bytes plus the source's metadata.
POST_MESSAGES = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("score", T.IntegerType()),
])
