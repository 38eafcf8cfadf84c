"""Friend-graph jobs over the ``friend_lists`` and ``profiles`` tables.

A member's friends are the union, over all of the member's lines, of the
listed ids other than the member's own; two members are friends only when
each lists the other. Mutual friends of a pair are members who are friends of
both. Pairs are reported as ``user_a < user_b``.

Each job takes ``(spark, tables_dir)`` and returns its result; report jobs also
write their output and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.operators import graph, network, people, suggestions
from plexus.session import work_dir
from plexus.sources import read_adjacency, read_exact_text, read_profiles, read_table, write_csv, write_table, write_text

# Pairs asked for by default in the pair report: the specification's examples,
# including a reversed repeat and a member paired with itself.
DEFAULT_PAIRS = [(1, 2), (1, 100), (100, 101), (101, 100), (2, 100), (100, 100)]


def _friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_lists").select("user_id", "friends")


def mutual_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every friend pair with its sorted mutual friends, empty lists kept."""
    return graph.mutual_friends(_friend_lists(spark, tables_dir), keep_empty=True)


def top_friend_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k friend pairs with most mutual friends."""
    return graph.top_friend_pairs(_friend_lists(spark, tables_dir), k)


def top_friend_pairs_left_profiles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top pairs with both sides' names and addresses; missing profiles give nulls."""
    top = graph.top_friend_pairs(_friend_lists(spark, tables_dir), k)
    profiles = read_table(spark, tables_dir, "profiles")
    return graph.attach_profiles(top, profiles, how="left")


def mutual_friend_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of friend pairs per mutual-friend count (0 included)."""
    return graph.mutual_friend_histogram(_friend_lists(spark, tables_dir))


def friend_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of friendship triangles."""
    return graph.triangle_count(graph.friendships(_friend_lists(spark, tables_dir)))


def member_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles per member, for members in at least one."""
    return graph.member_triangle_counts(graph.friendships(_friend_lists(spark, tables_dir)))


def approx_friend_triangle_count(
    spark: SparkSession, tables_dir: str, keep_fraction: float = graph.KEEP_FRACTION, seed: int = 0
) -> DataFrame:
    """Sampled-edge estimate of the triangle count."""
    edges = graph.friendships(_friend_lists(spark, tables_dir))
    return graph.approx_triangle_count(edges, keep_fraction=keep_fraction, seed=seed)


def one_sided_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend entries that are not returned."""
    return graph.one_sided_friendships(_friend_lists(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each member up to k people they may know, by number of mutual friends."""
    return suggestions.friend_suggestions(_friend_lists(spark, tables_dir), k)


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community of every member with a friend."""
    return network.friend_communities(_friend_lists(spark, tables_dir))


def friend_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How densely connected a group each member belongs to."""
    return network.friend_cores(_friend_lists(spark, tables_dir))


def member_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every member, passed on along friend lists."""
    return network.member_influence(_friend_lists(spark, tables_dir))


def same_person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the partner site who have a profile here, up to two typing errors apart."""
    return people.same_people(read_table(spark, tables_dir, "profiles"), read_table(spark, tables_dir, "partner_members"))


MUTUAL_COUNTS_SCHEMA = T.StructType([
    T.StructField("user_a", T.LongType()),
    T.StructField("user_b", T.LongType()),
    T.StructField("n_mutual", T.LongType()),
])


def mutual_friend_counts_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write mutual-friend counts as headerless CSV, most mutual friends first.

    The global sort range-partitions the rows, so part files are written in
    order by many tasks at once. Replacing any earlier output at ``out_dir`` is
    part of this report's definition; every other job refuses to write into an
    existing folder.
    """
    out_dir = out_dir or work_dir(spark, "mutual-friend-counts")
    counts = graph.mutual_friend_counts(_friend_lists(spark, tables_dir))
    ordered = counts.orderBy(F.desc("n_mutual"), "user_a", "user_b")
    write_csv(ordered, out_dir, mode="overwrite")
    # A folder's files are read in no certain order.
    return spark.read.csv(out_dir, schema=MUTUAL_COUNTS_SCHEMA).orderBy(F.desc("n_mutual"), "user_a", "user_b")


def mutual_friends_for_pairs_report(
    spark: SparkSession,
    adjacency_path: str,
    out_dir: str,
    pairs: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Parse adjacency lines and write ``user_a<TAB>user_b<TAB>mutual`` for requested pairs.

    The requested pairs are a short parameter list turned into a table; the
    graph work is limited to the requested members.
    """
    pair_rows = pairs if pairs is not None else DEFAULT_PAIRS
    wanted = spark.createDataFrame(pair_rows, "x bigint, y bigint")
    result = graph.mutual_friends_for_pairs(read_adjacency(spark, adjacency_path), wanted)
    write_text(result, out_dir, sep="\t", mode="errorifexists")
    lines = spark.read.text(out_dir)
    parts = F.split("value", "\t")
    return lines.select(
        F.get(parts, 0).cast("bigint").alias("user_a"),
        F.get(parts, 1).cast("bigint").alias("user_b"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("mutual"),
    )


PAIR_PROFILES = (
    "n_mutual bigint, user_a bigint, first_name_a string, last_name_a string, address_a string, "
    "user_b bigint, first_name_b string, last_name_b string, address_b string"
)


def top_friend_pairs_report(
    spark: SparkSession,
    adjacency_path: str,
    profiles_path: str,
    out_dir: str,
    k: int = 10,
) -> DataFrame:
    """Top pairs with both members' names and addresses, as tab-separated text.

    Pairs where either side has no profile are dropped after the top k are
    chosen. Output lines are ordered by mutual-friend count, descending.
    """
    top = graph.top_friend_pairs(read_adjacency(spark, adjacency_path), k)
    report = graph.attach_profiles(top, read_profiles(spark, profiles_path), how="inner")
    write_text(
        report, out_dir, sep="\t", mode="errorifexists", single_file=True,
        order_by=[F.desc("n_mutual"), "user_a", "user_b"], exact=True,
    )
    return read_exact_text(spark, out_dir, PAIR_PROFILES)


def load_friend_lists(spark: SparkSession, adjacency_path: str, out_dir: str) -> DataFrame:
    """Parse adjacency lines into one clean row per member and write the table.

    Friends are the distinct non-null ids other than the member's own, over
    all of the member's lines, ascending; one-sided entries stay.
    """
    write_table(graph.clean_adjacency(read_adjacency(spark, adjacency_path)), out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def load_profiles(spark: SparkSession, profiles_path: str, out_dir: str) -> DataFrame:
    """Read ten-field profile lines, drop repeated lines and write the table."""
    write_table(read_profiles(spark, profiles_path).distinct(), out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables as views of the same names; the tests run
# them beside the Spark jobs and compare results.

_FRIENDSHIPS_CTE = """
entries AS (
    SELECT DISTINCT user_id AS u, f
    FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
    WHERE f IS NOT NULL AND f <> user_id
),
edges AS (
    SELECT a.u AS user_a, a.f AS user_b
    FROM entries a JOIN entries b ON a.u = b.f AND a.f = b.u
    WHERE a.u < a.f
),
half AS (
    SELECT user_a AS u, user_b AS v FROM edges
    UNION ALL SELECT user_b, user_a FROM edges
),
common AS (
    SELECT e.user_a, e.user_b, h1.v AS m
    FROM edges e
    JOIN half h1 ON h1.u = e.user_a
    JOIN half h2 ON h2.u = e.user_b AND h2.v = h1.v
)"""

MUTUAL_FRIENDS_SQL = f"""
WITH {_FRIENDSHIPS_CTE}
SELECT e.user_a, e.user_b,
       coalesce(list_sort(list(c.m) FILTER (WHERE c.m IS NOT NULL)), []::BIGINT[]) AS mutual
FROM edges e LEFT JOIN common c USING (user_a, user_b)
GROUP BY e.user_a, e.user_b
"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH {_FRIENDSHIPS_CTE}
SELECT user_a, user_b, count(*)::BIGINT AS n_mutual FROM common GROUP BY user_a, user_b
"""

TOP_FRIEND_PAIRS_SQL = f"""
{MUTUAL_FRIEND_COUNTS_SQL}
ORDER BY n_mutual DESC, user_a, user_b LIMIT 10
"""

MUTUAL_FRIENDS_FOR_PAIRS_REPORT_SQL = f"""
WITH {_FRIENDSHIPS_CTE},
req AS (
    SELECT DISTINCT least(x, y) AS user_a, greatest(x, y) AS user_b
    FROM (VALUES (1, 2), (1, 100), (100, 101), (101, 100), (2, 100), (100, 100)) AS t(x, y)
    WHERE x <> y
)
SELECT e.user_a, e.user_b, coalesce(string_agg(c.m::VARCHAR, ',' ORDER BY c.m), '') AS mutual
FROM edges e JOIN req USING (user_a, user_b) LEFT JOIN common c USING (user_a, user_b)
GROUP BY e.user_a, e.user_b
"""

MUTUAL_FRIEND_HISTOGRAM_SQL = f"""
WITH {_FRIENDSHIPS_CTE},
per_pair AS (
    SELECT e.user_a, e.user_b, count(c.m)::BIGINT AS n_mutual
    FROM edges e LEFT JOIN common c USING (user_a, user_b)
    GROUP BY e.user_a, e.user_b
)
SELECT n_mutual, count(*)::BIGINT AS n_pairs FROM per_pair GROUP BY n_mutual
"""

FRIEND_TRIANGLE_COUNT_SQL = f"""
WITH {_FRIENDSHIPS_CTE}
SELECT (count(*) // 3)::BIGINT AS n_triangles FROM common
"""

MEMBER_TRIANGLE_COUNTS_SQL = f"""
WITH {_FRIENDSHIPS_CTE},
tri AS (SELECT user_a AS x, user_b AS y, m AS z FROM common WHERE m > user_b)
SELECT user_id, count(*)::BIGINT AS n_triangles FROM (
    SELECT x AS user_id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri
) GROUP BY user_id
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH {_FRIENDSHIPS_CTE},
candidates AS (
    SELECT a.u AS user_id, b.v AS suggested_id, count(*)::BIGINT AS n_mutual
    FROM half a JOIN half b ON a.v = b.u AND b.v <> a.u
    WHERE NOT EXISTS (SELECT 1 FROM half f WHERE f.u = a.u AND f.v = b.v)
    GROUP BY 1, 2
)
SELECT user_id, (row_number() OVER best)::INTEGER AS rank, suggested_id, n_mutual FROM candidates
WINDOW best AS (PARTITION BY user_id ORDER BY n_mutual DESC, suggested_id)
QUALIFY rank <= 10
"""

ONE_SIDED_FRIENDSHIPS_SQL = """
WITH entries AS (
    SELECT DISTINCT user_id, f AS friend_id
    FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
    WHERE f IS NOT NULL AND f <> user_id
)
SELECT a.user_id, a.friend_id FROM entries a
WHERE NOT EXISTS (SELECT 1 FROM entries b WHERE b.user_id = a.friend_id AND b.friend_id = a.user_id)
"""

_PROFILE_SIDES = """
prof AS (SELECT DISTINCT user_id, first_name, last_name, address FROM profiles)"""

TOP_FRIEND_PAIRS_LEFT_PROFILES_SQL = f"""
WITH {_FRIENDSHIPS_CTE},
top AS (
    SELECT user_a, user_b, count(*)::BIGINT AS n_mutual FROM common GROUP BY user_a, user_b
    ORDER BY n_mutual DESC, user_a, user_b LIMIT 10
),
{_PROFILE_SIDES}
SELECT t.n_mutual, t.user_a, pa.first_name AS first_name_a, pa.last_name AS last_name_a,
       pa.address AS address_a, t.user_b, pb.first_name AS first_name_b,
       pb.last_name AS last_name_b, pb.address AS address_b
FROM top t
LEFT JOIN prof pa ON pa.user_id = t.user_a
LEFT JOIN prof pb ON pb.user_id = t.user_b
"""

TOP_FRIEND_PAIRS_REPORT_SQL = TOP_FRIEND_PAIRS_LEFT_PROFILES_SQL.replace("LEFT JOIN prof", "JOIN prof")


LOAD_FRIEND_LISTS_SQL = """
WITH entries AS (
    SELECT DISTINCT user_id, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
    WHERE f IS NOT NULL AND f <> user_id
),
members AS (SELECT DISTINCT user_id FROM friend_lists)
SELECT m.user_id, coalesce(list_sort(list(e.f) FILTER (WHERE e.f IS NOT NULL)), []::BIGINT[]) AS friends
FROM members m LEFT JOIN entries e USING (user_id) GROUP BY m.user_id
"""

LOAD_PROFILES_SQL = "SELECT DISTINCT * FROM profiles"
