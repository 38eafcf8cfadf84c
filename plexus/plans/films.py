"""Movie-rating jobs over ``film_ratings``, ``film_tags`` and ``films``.

Every figure is computed over *current ratings*: rating events with a rating
from 0.5 to 5.0, reduced to one per member and movie, the one with the latest
``ts`` (the larger rating on a tie). Movies missing from the catalogue still
count wherever a title is not needed. Tags match exactly (case-sensitive, not
trimmed) and genres match as case-sensitive substrings of the catalogue's
'|'-joined genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import ratings as rt
from plexus.session import work_dir
from plexus.sources import parse_film_lines, parse_rating_lines, parse_tag_lines, read_movies, read_ratings, read_table, read_tags, write_table

DEFAULT_TAG = "action"
DEFAULT_GENRE = "Thriller"


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film_ratings").select("user_id", "movie_id", "rating", "ts")


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.current_ratings(_ratings(spark, tables_dir))


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


def _tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film_tags")


def movie_avg_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean current rating and rating count of every rated movie."""
    return rt.movie_avg_ratings(current_ratings(spark, tables_dir))


def lowest_rated_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the lowest mean current rating, with titles."""
    return rt.rated_movies_ranked(current_ratings(spark, tables_dir), _films(spark, tables_dir), k, lowest=True)


def highest_rated_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the highest mean current rating, with titles."""
    return rt.rated_movies_ranked(current_ratings(spark, tables_dir), _films(spark, tables_dir), k, lowest=False)


def avg_rating_by_tag(spark: SparkSession, tables_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Mean current rating of each movie someone tagged ``tag``."""
    return rt.avg_rating_by_tag(_ratings(spark, tables_dir), _tags(spark, tables_dir), tag)


def rating_when_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag with the rating that its member had given the movie by then."""
    return rt.rating_when_tagged(_ratings(spark, tables_dir), _tags(spark, tables_dir))


def avg_rating_by_tag_per_tagging(spark: SparkSession, tables_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """As ``avg_rating_by_tag``, one row per tagging event."""
    return rt.avg_rating_by_tag_per_tagging(_ratings(spark, tables_dir), _tags(spark, tables_dir), tag)


def avg_rating_by_tag_and_genre(
    spark: SparkSession, tables_dir: str, tag: str = DEFAULT_TAG, genre: str = DEFAULT_GENRE
) -> DataFrame:
    """Mean current rating of tagged movies whose genres contain ``genre``."""
    return rt.avg_rating_by_tag_and_genre(
        _ratings(spark, tables_dir), _tags(spark, tables_dir), _films(spark, tables_dir), tag, genre
    )


def genre_avg_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean current rating and rating count per genre."""
    return rt.genre_avg_ratings(current_ratings(spark, tables_dir), _films(spark, tables_dir))


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings with a repeatable 60/40 train/test split."""
    return rt.split_ratings(current_ratings(spark, tables_dir))


def movie_ratings_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    tag: str = DEFAULT_TAG,
    genre: str = DEFAULT_GENRE,
) -> DataFrame:
    """The movie-ratings job: four outputs from one pass over current ratings.

    Writes ``current`` (current ratings, cutting the lineage of the costly
    de-duplication), then ``movie_avg``, ``lowest``, ``by_tag`` and
    ``by_tag_genre`` under ``out_dir``, all computed from the written table.
    Returns the four results as one table with a ``section`` column.
    """
    out_dir = out_dir or work_dir(spark, "movie-ratings")
    write_table(current_ratings(spark, tables_dir), f"{out_dir}/current", mode="errorifexists")
    current = spark.read.parquet(f"{out_dir}/current")
    films, tags = _films(spark, tables_dir), _tags(spark, tables_dir)
    sections = {
        "movie_avg": rt.movie_avg_ratings(current),
        "lowest": rt.rated_movies_ranked(current, films, k, lowest=True),
        "by_tag": rt.avg_rating_by_tag(current, tags, tag),
        "by_tag_genre": rt.avg_rating_by_tag_and_genre(current, tags, films, tag, genre),
    }
    for name, df in sections.items():
        write_table(df, f"{out_dir}/{name}", mode="errorifexists")
    columns = {
        "movie_id": "bigint", "title": "string", "avg_rating": "double",
        "n_ratings": "bigint", "tag": "string", "genres": "string",
    }
    parts = []
    for name in sections:
        df = spark.read.parquet(f"{out_dir}/{name}")
        parts.append(df.select(
            F.lit(name).alias("section"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()],
        ))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def load_films(spark: SparkSession, path: str, out_dir: str, fmt: str = "csv") -> DataFrame:
    """Read the catalogue (header CSV with quoted titles), validate ids, write it.

    A missing or repeated ``movie_id`` fails the job before anything is written.
    """
    catalogue = read_movies(spark, path, fmt)
    check = catalogue.agg(
        F.count("*").alias("rows"),
        F.count("movie_id").alias("with_id"),
        F.count_distinct("movie_id").alias("distinct_ids"),
    ).first()
    if check.with_id != check.rows:
        raise ValueError(f"films: {check.rows - check.with_id} rows without a valid movie_id")
    if check.distinct_ids != check.with_id:
        raise ValueError(f"films: {check.with_id - check.distinct_ids} repeated movie_id values")
    write_table(catalogue, out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def load_film_ratings(spark: SparkSession, path: str, out_dir: str, quarantine_dir: str, fmt: str = "csv") -> DataFrame:
    """Read rating events, drop repeated lines, quarantine invalid ratings, write the rest.

    Re-ratings at another ``ts`` are separate events and stay.
    """
    events = read_ratings(spark, path, fmt).distinct()
    reason = (
        F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), F.lit("missing id"))
        .when(F.col("rating").isNull(), F.lit("missing rating"))
        .when(~rt.is_valid_rating(F.col("rating")), F.lit("rating out of range"))
    )
    checked = events.withColumn("reason", reason).checkpoint()  # both outputs come from one read
    write_table(checked.where(F.col("reason").isNotNull()), quarantine_dir, mode="errorifexists")
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def load_film_tags(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read tag events, drop repeated lines, null tags and lines without numeric ids, keep tag text exactly."""
    tags = read_tags(spark, path).dropna(subset=["user_id", "movie_id", "tag"]).distinct()
    write_table(tags, out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def load_tag_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw lines of tag files and write each tag event once.

    Headers, blank and broken lines, and those without numeric ids and time are
    dropped, wherever they stand.
    """
    out_dir = out_dir or work_dir(spark, "tag-events")
    write_table(parse_tag_lines(read_table(spark, tables_dir, "tag_lines")).distinct(), out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def load_rating_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import archived ratings and movies; return each rating event once with its movie's title and genres.

    Writes ``ratings``, ``movies`` (of several lines with the same id the last
    one) and ``broken_lines``, with the reason for each, under ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "rating-archive")
    parsed = {
        "rating": parse_rating_lines(read_table(spark, tables_dir, "rating_lines")),
        "film": parse_film_lines(read_table(spark, tables_dir, "film_lines")),
    }
    broken = [lines.where("reason IS NOT NULL").select(F.lit(kind).alias("file"), "line_no", "line", "reason") for kind, lines in parsed.items()]
    write_table(broken[0].unionByName(broken[1]), f"{out_dir}/broken_lines")
    events, films = (lines.where("reason IS NULL") for lines in parsed.values())
    write_table(events.select("user_id", "movie_id", "rating", "ts").distinct(), f"{out_dir}/ratings")
    last = F.max_by(F.struct("title", "genres"), "line_no").alias("last")
    write_table(films.groupBy("movie_id").agg(last).select("movie_id", "last.*"), f"{out_dir}/movies")
    return spark.read.parquet(f"{out_dir}/ratings").join(spark.read.parquet(f"{out_dir}/movies"), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "title", "genres"
    )


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables as views of the same names.

_CURRENT_CTE = """
cur AS (
    SELECT user_id, movie_id,
           arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
    FROM film_ratings
    WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
    GROUP BY user_id, movie_id
)"""

MOVIE_AVG_RATINGS_SQL = f"""
WITH {_CURRENT_CTE}
SELECT movie_id, avg(rating) AS avg_rating, count(*)::BIGINT AS n_ratings FROM cur GROUP BY movie_id
"""

_RANKED = """
WITH {cte},
m AS (SELECT movie_id, avg(rating) AS avg_rating FROM cur GROUP BY movie_id),
top AS (SELECT * FROM m ORDER BY avg_rating {direction}, movie_id LIMIT 10)
SELECT t.movie_id, f.title, t.avg_rating FROM top t LEFT JOIN films f USING (movie_id)
"""

LOWEST_RATED_MOVIES_SQL = _RANKED.format(cte=_CURRENT_CTE, direction="ASC")
HIGHEST_RATED_MOVIES_SQL = _RANKED.format(cte=_CURRENT_CTE, direction="DESC")

AVG_RATING_BY_TAG_SQL = f"""
WITH {_CURRENT_CTE}
SELECT movie_id, avg(rating) AS avg_rating, 'action' AS tag FROM cur
WHERE movie_id IN (SELECT movie_id FROM film_tags WHERE tag = 'action')
GROUP BY movie_id
"""

AVG_RATING_BY_TAG_PER_TAGGING_SQL = f"""
WITH {_CURRENT_CTE},
m AS (SELECT movie_id, avg(rating) AS avg_rating FROM cur GROUP BY movie_id),
ev AS (SELECT DISTINCT user_id, movie_id, ts FROM film_tags WHERE tag = 'action')
SELECT ev.user_id, ev.movie_id, ev.ts, m.avg_rating, 'action' AS tag FROM ev JOIN m USING (movie_id)
"""

AVG_RATING_BY_TAG_AND_GENRE_SQL = f"""
WITH {_CURRENT_CTE}
SELECT c.movie_id, avg(c.rating) AS avg_rating, 'action' AS tag, f.genres
FROM cur c JOIN films f USING (movie_id)
WHERE c.movie_id IN (SELECT movie_id FROM film_tags WHERE tag = 'action')
  AND contains(f.genres, 'Thriller')
GROUP BY c.movie_id, f.genres
"""

GENRE_AVG_RATINGS_SQL = f"""
WITH {_CURRENT_CTE},
g AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
    FROM films WHERE genres <> '(no genres listed)'
)
SELECT g.genre, count(*)::BIGINT AS n_ratings, avg(c.rating) AS avg_rating
FROM cur c JOIN g USING (movie_id) GROUP BY g.genre
"""

SPLIT_RATINGS_SQL = f"""
WITH {_CURRENT_CTE}
SELECT user_id, movie_id, rating, ts,
       CASE WHEN ('0x' || substr(md5('24:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 10 < 6
            THEN 'train' ELSE 'test' END AS split
FROM cur
"""


LOAD_FILMS_SQL = "SELECT movie_id, title, genres FROM films"

LOAD_FILM_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, ts FROM film_ratings
WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
"""

LOAD_FILM_TAGS_SQL = "SELECT DISTINCT user_id, movie_id, tag, ts FROM film_tags WHERE tag IS NOT NULL"

LOAD_TAG_LINES_SQL = r"""
WITH fields AS (
    SELECT regexp_extract(
        line,
        '^(?:"([0-9]+)"|([0-9]+)),(?:"([0-9]+)"|([0-9]+)),(?:"((?:[^"]|"")+)"|([^",][^,]*)),(?:"([0-9]+)"|([0-9]+))$',
        ['u1', 'u2', 'm1', 'm2', 'quoted', 'plain', 't1', 't2']
    ) AS f FROM tag_lines
)
SELECT DISTINCT TRY_CAST(f.u1 || f.u2 AS BIGINT) AS user_id, TRY_CAST(f.m1 || f.m2 AS BIGINT) AS movie_id,
       replace(f.quoted, '""', '"') || f.plain AS tag, TRY_CAST(f.t1 || f.t2 AS BIGINT) AS ts
FROM fields
WHERE TRY_CAST(f.u1 || f.u2 AS BIGINT) IS NOT NULL AND TRY_CAST(f.m1 || f.m2 AS BIGINT) IS NOT NULL
  AND TRY_CAST(f.t1 || f.t2 AS BIGINT) IS NOT NULL
"""

MERGE_LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
FROM film_ratings WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
GROUP BY user_id, movie_id
"""

RATING_WHEN_TAGGED_SQL = """
WITH tags AS (SELECT DISTINCT user_id, movie_id, tag, ts FROM film_tags WHERE tag IS NOT NULL)
SELECT t.user_id, t.movie_id, t.tag, t.ts, r.rating, r.ts AS rated_ts
FROM tags t LEFT JOIN LATERAL (
    SELECT rating, ts FROM film_ratings f
    WHERE f.user_id = t.user_id AND f.movie_id = t.movie_id AND f.ts <= t.ts AND f.rating BETWEEN 0.5 AND 5.0
    ORDER BY f.ts DESC, f.rating DESC LIMIT 1
) r ON TRUE
"""

RATING_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM film_ratings WHERE rating BETWEEN 0.5 AND 5.0),
marked AS (
    SELECT user_id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 604800, TRUE)::INTEGER AS starts FROM events
),
numbered AS (SELECT user_id, ts, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS n_ratings FROM numbered GROUP BY user_id, session
"""

LOAD_RATING_ARCHIVE_SQL = """
WITH r AS (SELECT string_split(line, '::') AS f FROM rating_lines),
events AS (
    SELECT DISTINCT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::DOUBLE AS rating, f[4]::BIGINT AS ts FROM r
    WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
      AND regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5
),
m AS (SELECT line_no, string_split(line, '::') AS f FROM film_lines),
movies AS (
    SELECT f[1]::BIGINT AS movie_id, arg_max(f[2], line_no) AS title, arg_max(f[3], line_no) AS genres FROM m
    WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL GROUP BY 1
)
SELECT user_id, movie_id, rating, ts, title, genres FROM events LEFT JOIN movies USING (movie_id)
"""
