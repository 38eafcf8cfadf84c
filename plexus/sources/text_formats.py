"""Readers for the raw line formats the jobs receive.

Every reader applies a fixed schema and parses with built-in column functions,
so parsing runs in the JVM, splits across files and keeps bad values as nulls
for the caller to quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.sources import schemas

# CSV options shared by readers and writers: keep white space as stored, and
# double a quote inside a quoted field (RFC 4180).
CSV_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# '::'-separated files carry no quoting at all: a field starting with '"'
# must not swallow the next separator.
DOUBLE_COLON_OPTIONS = {
    "sep": "::",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _all_strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``id<TAB>id,id,...`` lines -> ``user_id long, friends array<long>``.

    A line with no tab has a null list; blank or malformed ids become null
    elements, which the graph operators drop. Lines whose own id does not
    parse are skipped.
    """
    parts = F.split(F.col("value"), "\t", 2)
    friends_text = F.get(parts, 1)
    return (
        spark.read.text(path)
        .select(
            F.trim(F.get(parts, 0)).try_cast("bigint").alias("user_id"),
            F.when(
                friends_text.isNotNull(),
                F.transform(F.split(friends_text, ","), lambda x: F.trim(x).try_cast("bigint")),
            ).alias("friends"),
        )
        .where(F.col("user_id").isNotNull())
    )


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated member profiles, ten fields, no header.

    Every field after the id stays text exactly as stored (zip codes keep
    their leading zeros, dates are not parsed, padding is kept).
    """
    return spark.read.options(**CSV_TEXT_OPTIONS).csv(path, schema=schemas.PROFILES, header=False)


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    """``business_id::address::categories`` lines, all text, quoting off."""
    return spark.read.options(**DOUBLE_COLON_OPTIONS).csv(path, schema=schemas.BUSINESSES, header=False)


def read_reviews(spark: SparkSession, path: str, keep_raw: bool = False) -> DataFrame:
    """``review_id::user_id::business_id::stars`` lines.

    Stars are parsed as a number; text that does not parse becomes null.
    ``keep_raw`` adds ``stars_text`` with the field as written, for quarantine
    reports.
    """
    raw = spark.read.options(**DOUBLE_COLON_OPTIONS).csv(
        path, schema=_all_strings(schemas.REVIEWS), header=False
    )
    cols = [
        "review_id", "user_id", "business_id",
        F.trim("stars").try_cast("double").alias("stars"),
    ]
    if keep_raw:
        cols.append(F.col("stars").alias("stars_text"))
    return raw.select(*cols)


def _read_header_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # enforceSchema applies our names and types by position; the file's own
    # header line (userId, movieId, ...) is skipped, not trusted.
    return (
        spark.read.options(**CSV_TEXT_OPTIONS)
        .option("enforceSchema", "true")
        .csv(path, schema=schema, header=True)
    )


def _read_double_colon_fields(spark: SparkSession, path: str, names_types: list[tuple[str, str]]) -> DataFrame:
    parts = F.split(F.col("value"), "::")
    cols = []
    for i, (name, type_name) in enumerate(names_types):
        field = F.get(parts, i)
        cols.append((field if type_name == "string" else F.trim(field).try_cast(type_name)).alias(name))
    return spark.read.text(path).select(*cols)


def read_ratings(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Rating events: header CSV, or ``user::movie::rating[::ts]`` lines (``fmt="dat"``)."""
    if fmt == "csv":
        raw = _read_header_csv(spark, path, _all_strings(schemas.RATINGS))
        return raw.select(
            F.trim("user_id").try_cast("bigint").alias("user_id"),
            F.trim("movie_id").try_cast("bigint").alias("movie_id"),
            F.trim("rating").try_cast("double").alias("rating"),
            F.trim("ts").try_cast("bigint").alias("ts"),
        )
    if fmt == "dat":
        return _read_double_colon_fields(
            spark, path,
            [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"), ("ts", "bigint")],
        )
    raise ValueError(f"unknown ratings format {fmt!r}")


def read_tags(spark: SparkSession, path: str) -> DataFrame:
    """Free-text tag events from header CSV; tag text kept exactly."""
    raw = _read_header_csv(spark, path, _all_strings(schemas.TAGS))
    return raw.select(
        F.trim("user_id").try_cast("bigint").alias("user_id"),
        F.trim("movie_id").try_cast("bigint").alias("movie_id"),
        "tag",
        F.trim("ts").try_cast("bigint").alias("ts"),
    )


# user,movie,tag,time: numbers may be quoted, a quoted tag may hold commas and
# doubled quotes, and quotes inside a plain tag are ordinary text.
TAG_LINE = (
    r'^("?)([0-9]+)\1,("?)([0-9]+)\3,'
    r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",][^,]*+)),'
    r'("?)([0-9]+)\7\z'
)


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    """``user_id, movie_id, tag, ts`` of the raw CSV lines in ``line`` that hold a tag event.

    Other lines (headers, blank or broken ones, ids or times that are missing,
    not numbers or too large, empty tags) give no row.
    """
    group = lambda i: F.regexp_extract("line", TAG_LINE, i)
    return lines.where(F.col("line").rlike(TAG_LINE)).select(
        group(2).try_cast("bigint").alias("user_id"),
        group(4).try_cast("bigint").alias("movie_id"),
        F.concat(F.replace(group(5), F.lit('""'), F.lit('"')), group(6)).alias("tag"),
        group(8).try_cast("bigint").alias("ts"),
    ).dropna().where("tag <> ''")


def _archive_lines(lines: DataFrame, names: list[str], reason: Column) -> DataFrame:
    """``line_no, line``, the fields between double colons as texts, and ``reason``: why the line is no record, or null."""
    fields = F.split("line", "::")
    split = lines.select("line_no", "line", F.size(fields).alias("n"), *(F.get(fields, F.lit(i)).alias(name) for i, name in enumerate(names)))
    return split.withColumn("reason", F.when(F.col("n") != len(names), f"not {len(names)} fields").otherwise(reason)).drop("n")


def _is_number(field: str) -> Column:
    return F.col(field).rlike(r"^[0-9]+\z") & F.col(field).try_cast("bigint").isNotNull()


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``line_no, line, user_id, movie_id, rating, ts, reason`` of ``user::movie::rating::time`` lines.

    Broken lines have a ``reason``; their other columns mean nothing.
    """
    value = F.col("rating").try_cast("double")
    reason = F.when(~(_is_number("user_id") & _is_number("movie_id") & _is_number("ts")), "an id or the time is no number")
    reason = reason.when(~(F.col("rating").rlike(r"^[0-9]+(\.[0-9]+)?\z") & value.between(0.5, 5.0)), "no rating from 0.5 to 5")
    parsed = _archive_lines(lines, ["user_id", "movie_id", "rating", "ts"], reason)
    number = lambda name: F.col(name).try_cast("bigint").alias(name)
    return parsed.select("line_no", "line", number("user_id"), number("movie_id"), value.alias("rating"), number("ts"), "reason")


def parse_film_lines(lines: DataFrame) -> DataFrame:
    """``line_no, line, movie_id, title, genres, reason`` of ``id::title::genres`` lines, as ``parse_rating_lines``."""
    parsed = _archive_lines(lines, ["movie_id", "title", "genres"], F.when(~_is_number("movie_id"), "the id is no number"))
    return parsed.withColumn("movie_id", F.col("movie_id").try_cast("bigint"))


def read_movies(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Movie catalogue: header CSV with quoted titles, or ``id::title::genres`` lines."""
    if fmt == "csv":
        raw = _read_header_csv(spark, path, _all_strings(schemas.FILMS))
        return raw.select(F.trim("movie_id").try_cast("bigint").alias("movie_id"), "title", "genres")
    if fmt == "dat":
        return _read_double_colon_fields(
            spark, path, [("movie_id", "bigint"), ("title", "string"), ("genres", "string")]
        )
    raise ValueError(f"unknown movies format {fmt!r}")


def read_item_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated integer lines, movie id first -> ``movie_id, features array<double>``.

    A line holding only the id has a null vector; an empty or malformed value
    becomes a null element and a malformed id a null one, so short and broken
    rows can be quarantined.
    """
    parts = F.split(F.col("value"), " ")
    return spark.read.text(path).select(
        F.get(parts, 0).try_cast("bigint").alias("movie_id"),
        F.when(
            F.size(parts) > 1,
            F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda x: x.try_cast("double")),
        ).alias("features"),
    )
