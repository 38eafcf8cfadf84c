"""Business-review jobs over the ``business_reviews`` and ``businesses`` tables.

A review counts once however often its line repeats; reviewer counts are of
distinct reviewer ids whatever the stars; means are over reviews with stars.
Business ids compare exactly. An area is a case-sensitive substring of the
directory address, which runs street and town together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.operators import reviews as rv
from plexus.operators import spread
from plexus.session import work_dir
from plexus.sources import read_businesses, read_reviews, read_table, write_csv, write_table
from plexus.sources.text_formats import CSV_TEXT_OPTIONS

DEFAULT_AREA = "Palo Alto"
COMPARED_AREAS = (DEFAULT_AREA, "Brackenford")
FRACTIONS = (0.1, 0.25, 0.5, 0.75, 0.9)


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "business_reviews")


def _businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "businesses")


def business_reviewer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviewers of every reviewed business, known or not."""
    return rv.business_reviewer_counts(_reviews(spark, tables_dir))


def approx_business_reviewer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct reviewer counts per business."""
    return rv.approx_business_reviewer_counts(_reviews(spark, tables_dir))


def top_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k businesses of the directory by distinct reviewers."""
    return rv.top_businesses(_reviews(spark, tables_dir), _businesses(spark, tables_dir), k)


def star_quantiles_by_area(
    spark: SparkSession,
    tables_dir: str,
    summaries_dir: str | None = None,
    areas: tuple[str, ...] = COMPARED_AREAS,
    fractions: tuple[float, ...] = FRACTIONS,
) -> DataFrame:
    """How the stars of businesses are spread in each of ``areas``.

    The areas' summaries of these reviews are added to the table at
    ``summaries_dir``, and the result covers all that lie there. Later reviews
    in a folder of their own need the same ``summaries_dir`` only; the earlier
    ones aren't read again.
    """
    summaries_dir = summaries_dir or work_dir(spark, "star-summaries")
    spread.star_summaries(_reviews(spark, tables_dir), _businesses(spark, tables_dir), areas).write.mode("append").parquet(summaries_dir)
    return spread.star_quantiles(spread.merged_summaries(spark.read.parquet(summaries_dir)), fractions)


def top_businesses_limit_first(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k reviewed ids first, then only those found in the directory."""
    return rv.top_businesses(_reviews(spark, tables_dir), _businesses(spark, tables_dir), k, limit_first=True)


def approx_top_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate top k businesses by review count from mergeable summaries."""
    return rv.approx_top_businesses(_reviews(spark, tables_dir), k)


def business_avg_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars and review count per business."""
    return rv.business_avg_stars(_reviews(spark, tables_dir))


def area_business_reviewer_counts(spark: SparkSession, tables_dir: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Distinct reviewers of each reviewed business located in ``area``."""
    return rv.area_business_reviewer_counts(_reviews(spark, tables_dir), _businesses(spark, tables_dir), area)


def reviews_of_unknown_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews pointing at businesses missing from the directory."""
    return rv.reviews_of_unknown_businesses(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


AREA_STARS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("avg_stars", T.DoubleType()),
])


def area_user_stars_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, area: str = DEFAULT_AREA
) -> DataFrame:
    """Each reviewer's mean stars in ``area``, written as one headerless CSV file."""
    out_dir = out_dir or work_dir(spark, "area-user-stars")
    result = rv.user_avg_stars_in_area(_reviews(spark, tables_dir), _businesses(spark, tables_dir), area)
    write_csv(result, out_dir, mode="errorifexists", single_file=True, order_by=["user_id"])
    return spark.read.csv(out_dir, schema=AREA_STARS_SCHEMA)


TOP_BUSINESSES_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("n_reviewers", T.LongType()),
])


def area_reviewer_overlap(
    spark: SparkSession, tables_dir: str, area_a: str = "Palo Alto", area_b: str = "Brackenford"
) -> DataFrame:
    """Reviewers of two areas and those who review businesses in both, to compare local audiences."""
    reviews, businesses = read_table(spark, tables_dir, "business_reviews"), read_table(spark, tables_dir, "businesses")
    return rv.area_reviewer_overlap(reviews, businesses, area_a, area_b)


AREA_REVIEWER_OVERLAP_SQL = """
WITH areas AS (
    SELECT DISTINCT business_id, contains(address, 'Palo Alto') AS in_a, contains(address, 'Brackenford') AS in_b
    FROM businesses WHERE address IS NOT NULL
), reviewers AS (
    SELECT user_id, bool_or(in_a) AS a, bool_or(in_b) AS b
    FROM business_reviews JOIN areas USING (business_id) GROUP BY user_id
)
SELECT 'Palo Alto' AS area_a, 'Brackenford' AS area_b, count(*) FILTER (a) AS n_reviewers_a,
       count(*) FILTER (b) AS n_reviewers_b, count(*) FILTER (a AND b) AS n_both
FROM reviewers
"""


def top_businesses_report(
    spark: SparkSession, reviews_path: str, businesses_path: str, out_dir: str, k: int = 10
) -> DataFrame:
    """Read '::' review and business lines and write the top k as headerless CSV."""
    reviews = read_reviews(spark, reviews_path)
    businesses = read_businesses(spark, businesses_path)
    top = rv.top_businesses(reviews, businesses, k)
    write_csv(top, out_dir, mode="errorifexists", single_file=True, order_by=[F.desc("n_reviewers"), "business_id"])
    return spark.read.options(**CSV_TEXT_OPTIONS).csv(out_dir, schema=TOP_BUSINESSES_SCHEMA)


def load_businesses(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Read the '::' directory, drop repeated lines and write one row per business."""
    directory = read_businesses(spark, raw_path).distinct()
    write_table(directory, out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def load_business_reviews(spark: SparkSession, raw_path: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Read '::' reviews, quarantine those without valid stars, write the rest.

    A review is valid with stars from 1.0 to 5.0. Each review id is kept once;
    the quarantine holds one row per invalid review with its reason.
    """
    raw = rv.distinct_reviews(read_reviews(spark, raw_path, keep_raw=True))
    reason = (
        F.when(F.col("stars_text").isNull(), F.lit("missing stars"))
        .when(F.col("stars").isNull(), F.lit("stars not a number"))
        .when((F.col("stars") < 1.0) | (F.col("stars") > 5.0), F.lit("stars out of range"))
    )
    checked = raw.withColumn("reason", reason).checkpoint()  # both outputs come from one read
    write_table(checked.where(F.col("reason").isNotNull()), quarantine_dir, mode="errorifexists")
    valid = checked.where(F.col("reason").isNull()).select("review_id", "user_id", "business_id", "stars")
    write_table(valid, out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables as views of the same names.

BUSINESS_REVIEWER_COUNTS_SQL = """
SELECT business_id, count(DISTINCT user_id)::BIGINT AS n_reviewers
FROM business_reviews GROUP BY business_id
"""

TOP_BUSINESSES_SQL = """
WITH counts AS (
    SELECT business_id, count(DISTINCT user_id)::BIGINT AS n_reviewers
    FROM business_reviews GROUP BY business_id
),
dir AS (SELECT DISTINCT business_id, address, categories FROM businesses),
top AS (
    SELECT business_id, n_reviewers FROM counts
    WHERE business_id IN (SELECT business_id FROM dir)
    ORDER BY n_reviewers DESC, business_id LIMIT 10
)
SELECT d.business_id, d.address, d.categories, t.n_reviewers
FROM top t JOIN dir d USING (business_id)
"""

TOP_BUSINESSES_LIMIT_FIRST_SQL = """
WITH counts AS (
    SELECT business_id, count(DISTINCT user_id)::BIGINT AS n_reviewers
    FROM business_reviews GROUP BY business_id
),
top AS (SELECT * FROM counts ORDER BY n_reviewers DESC, business_id LIMIT 10),
dir AS (SELECT DISTINCT business_id, address, categories FROM businesses)
SELECT d.business_id, d.address, d.categories, t.n_reviewers
FROM top t JOIN dir d USING (business_id)
"""

BUSINESS_AVG_STARS_SQL = """
WITH once AS (SELECT DISTINCT review_id, business_id, stars FROM business_reviews)
SELECT business_id, count(*)::BIGINT AS n_reviews, avg(stars) AS avg_stars
FROM once WHERE stars IS NOT NULL GROUP BY business_id
"""

AREA_USER_STARS_SQL = """
WITH once AS (
    SELECT DISTINCT review_id, user_id, business_id, stars FROM business_reviews
    WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(address, 'Palo Alto'))
)
SELECT user_id, avg(stars) AS avg_stars FROM once WHERE stars IS NOT NULL GROUP BY user_id
"""

AREA_BUSINESS_REVIEWER_COUNTS_SQL = """
SELECT business_id, count(DISTINCT user_id)::BIGINT AS n_reviewers
FROM business_reviews
WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(address, 'Palo Alto'))
GROUP BY business_id
"""

REVIEWS_OF_UNKNOWN_BUSINESSES_SQL = """
SELECT DISTINCT review_id, business_id FROM business_reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses)
"""

LOAD_BUSINESSES_SQL = "SELECT DISTINCT business_id, address, categories FROM businesses"

LOAD_BUSINESS_REVIEWS_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars FROM business_reviews
WHERE stars IS NOT NULL AND stars BETWEEN 1.0 AND 5.0
"""
