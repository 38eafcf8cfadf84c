"""Readers and writers: raw lines with odd rows, and exact round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from plexus.plans import business, films, learning, social
from plexus.sources import (
    parse_tag_lines,
    read_adjacency,
    read_businesses,
    read_exact_text,
    read_item_matrix,
    read_movies,
    read_profiles,
    read_ratings,
    read_reviews,
    read_tags,
    write_csv,
    write_text,
)


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_adjacency_lines(spark, tmp_path):
    # A line without a tab, blank and malformed ids, a trailing comma, a blank line.
    path = _write(tmp_path, "adj.txt", "1\t2,3\n2\t1,,3,\n3\n4\t\nx\t1\n\n5\t 1 , 2x ,6\n")
    rows = {r.user_id: r.friends for r in read_adjacency(spark, path).collect()}
    assert rows == {1: [2, 3], 2: [1, None, 3, None], 3: None, 4: [None], 5: [1, None, 6]}


def test_load_friend_lists_cleans_lines(spark, tmp_path):
    path = _write(tmp_path, "adj.txt", "1\t2,3,3,1\n1\t4\n2\t1\n3\n4\t\n")
    out = social.load_friend_lists(spark, path, str(tmp_path / "table"))
    assert {r.user_id: list(r.friends) for r in out.collect()} == {1: [2, 3, 4], 2: [1], 3: [], 4: []}


def test_profiles_keep_text_exactly(spark, tmp_path):
    # Made-up members; the second has a quoted address holding a comma and padding.
    text = (
        "1,Ada,Stone,1 Elm St,Springfield,OH,04501,US,ada1,1/2/1990\n"
        '2,  Bé ,Reed,"2 Oak St, Apt 5",Town,CA,00123,US,ben2,1985-03-04\n'
        "3,Cy,Low,,,,,,,\n"
        "1,Ada,Stone,1 Elm St,Springfield,OH,04501,US,ada1,1/2/1990\n"
    )
    out = social.load_profiles(spark, _write(tmp_path, "users.txt", text), str(tmp_path / "table"))
    rows = {r.user_id: r for r in out.collect()}
    assert len(rows) == 3 and out.count() == 3
    assert rows[2].first_name == "  Bé " and rows[2].address == "2 Oak St, Apt 5" and rows[2].zipcode == "00123"
    assert rows[3].address is None and rows[3].date_of_birth is None


def test_double_colon_lines_have_no_quoting(spark, tmp_path):
    # A field starting with a quote must not swallow the separator after it.
    path = _write(tmp_path, "b.txt", 'b1::"Quoted StTown, CA 1::List(Food)\nb2::::List()\n')
    rows = {r.business_id: (r.address, r.categories) for r in read_businesses(spark, path).collect()}
    assert rows == {"b1": ('"Quoted StTown, CA 1', "List(Food)"), "b2": (None, "List()")}


def test_review_loader_quarantines(spark, tmp_path):
    text = "r1::u1::b1::5.0\nr1::u1::b1::5.0\nr2::u2::b1::\nr3::u3::b2::abc\nr4::u4::b2::7.5\nr5::u5::b9::1.0\n"
    path = _write(tmp_path, "r.txt", text)
    out = business.load_business_reviews(spark, path, str(tmp_path / "ok"), str(tmp_path / "bad"))
    assert sorted(r.review_id for r in out.collect()) == ["r1", "r5"]
    bad = {r.review_id: r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {"r2": "missing stars", "r3": "stars not a number", "r4": "stars out of range"}
    parsed = {r.review_id: r.stars for r in read_reviews(spark, path).collect()}
    assert parsed["r1"] == 5.0 and parsed["r3"] is None


def test_movie_csv_with_quoted_titles(spark, tmp_path):
    text = 'movieId,title,genres\n1,"Long Night, The (1996)",Thriller\n2,"Say ""Hi"" (2001)",Comedy|Drama\n3,Trail  ,(no genres listed)\n'
    path = _write(tmp_path, "movies.csv", text)
    out = films.load_films(spark, path, str(tmp_path / "table"))
    rows = {r.movie_id: (r.title, r.genres) for r in out.collect()}
    assert rows == {
        1: ("Long Night, The (1996)", "Thriller"),
        2: ('Say "Hi" (2001)', "Comedy|Drama"),
        3: ("Trail  ", "(no genres listed)"),
    }


@pytest.mark.parametrize("text", ["movieId,title,genres\n1,A,B\n1,C,D\n", "movieId,title,genres\nx,A,B\n"])
def test_movie_loader_fails_on_bad_ids(spark, tmp_path, text):
    with pytest.raises(ValueError):
        films.load_films(spark, _write(tmp_path, "movies.csv", text), str(tmp_path / "table"))


def test_dat_formats(spark, tmp_path):
    ratings = read_ratings(spark, _write(tmp_path, "r.dat", "1::10::4.5::100\n2::10::3::\n"), fmt="dat")
    assert [tuple(r) for r in ratings.orderBy("user_id").collect()] == [(1, 10, 4.5, 100), (2, 10, 3.0, None)]
    movies = read_movies(spark, _write(tmp_path, "m.dat", "10::Run, The (1999)::Action|Drama\n"), fmt="dat")
    assert [tuple(r) for r in movies.collect()] == [(10, "Run, The (1999)", "Action|Drama")]


def test_rating_loader_quarantine_and_repeats(spark, tmp_path):
    text = "userId,movieId,rating,timestamp\n1,10,4.0,5\n1,10,4.0,5\n1,10,3.5,9\n2,10,,6\n3,10,9.0,7\n"
    out = films.load_film_ratings(spark, _write(tmp_path, "r.csv", text), str(tmp_path / "ok"), str(tmp_path / "bad"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, 3.5, 9), (1, 10, 4.0, 5)]
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect())
    assert reasons == ["missing rating", "rating out of range"]


def test_tag_loader_keeps_text(spark, tmp_path):
    text = 'userId,movieId,tag,timestamp\n1,10,action,5\n1,10, Action ,6\n1,10,action,5\n2,10,,7\n3,10,"a, ""b""",8\n'
    out = films.load_film_tags(spark, _write(tmp_path, "t.csv", text), str(tmp_path / "ok"))
    assert sorted(r.tag for r in out.collect()) == [" Action ", 'a, "b"', "action"]
    assert read_tags(spark, str(tmp_path / "t.csv")).count() == 5


def test_item_matrix_and_vector_loader(spark, tmp_path):
    text = "1 5 0 3\n2 1 1\n3\n4 0  2\n5 1 2 3\nx 1 2 3\n"
    parsed = {r.movie_id: r.features for r in read_item_matrix(spark, _write(tmp_path, "m.txt", text)).collect()}
    assert parsed[1] == [5.0, 0.0, 3.0] and parsed[3] is None and parsed[4] == [0.0, None, 2.0]
    out = learning.load_film_vectors(spark, str(tmp_path / "m.txt"), str(tmp_path / "ok"), str(tmp_path / "bad"))
    assert sorted(r.movie_id for r in out.collect()) == [1, 5]
    bad = {r.movie_id: r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad.keys() == {2, 3, 4, None} and bad[None] == "id not a number"


def test_text_and_csv_writers_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(2, 1, [3, 9], "x"), (1, 2, [], None), (3, 3, None, "a,b")],
        "user_a bigint, user_b bigint, mutual array<bigint>, note string",
    )
    write_text(df, str(tmp_path / "t"), single_file=True, order_by=["user_a"])
    lines = [r.value for r in spark.read.text(str(tmp_path / "t")).collect()]
    assert lines == ["1\t2\t\t", "2\t1\t3,9\tx", "3\t3\t\ta,b"]
    assert len(list((tmp_path / "t").glob("part-*"))) == 1
    flat = df.select("user_a", "user_b", F.array_join("mutual", ",").alias("m"), "note")
    write_csv(flat, str(tmp_path / "c"))
    back = spark.read.options(quote='"', escape='"').csv(str(tmp_path / "c"), schema=flat.schema)
    # CSV has one spelling for empty and missing text, so an empty string comes back null.
    want = [tuple(None if v == "" else v for v in r) for r in flat.collect()]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)


def test_profile_reader_schema(spark, tmp_path):
    df = read_profiles(spark, _write(tmp_path, "u.txt", "7,A,B,C,D,E,00007,F,G,H\n"))
    assert df.schema.simpleString().startswith("struct<user_id:bigint,first_name:string")
    assert df.first().zipcode == "00007"


def test_tag_lines_keep_only_whole_events(spark):
    good = {
        "1,2,funny,3": (1, 2, "funny", 3),
        '1,2,"a, ""b""",3': (1, 2, 'a, "b"', 3),
        '"1",2, 5" disk ,"3"': (1, 2, ' 5" disk ', 3),
        '1,2,"""",007': (1, 2, '"', 7),
    }
    bad = [
        "userId,movieId,tag,timestamp", "", "1,2,,3", '1,2,"",3', "1,2,x", "1,2,x,3,4", "a,2,x,3", "1,2,x,-3", '1,2,"open,3',
        '1,2,"a"b,3', "1,2,x,99999999999999999999", '"1,2,x,3', "1,2,x,3\n", "\u0661,2,x,3",
    ]
    lines = spark.createDataFrame([(line,) for line in [*good, *bad]], "line string")
    assert sorted(map(tuple, parse_tag_lines(lines).collect())) == sorted(good.values())


def test_tag_lines_match_sql(spark, data_root):
    tables = data_root / "sf0.001"
    assert_same_rows(films.load_tag_lines(spark, str(tables)), *duck_rows(tables, films.LOAD_TAG_LINES_SQL))


def test_exact_text_comes_back_as_it_was(spark, tmp_path):
    texts = ["a\tb", "a\nb\r", "", None, "\\t", "\\\t\\", "\\N", "N", "\\\\n\n"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i bigint, a string, b string")
    write_text(df, str(tmp_path / "exact"), exact=True)
    back = read_exact_text(spark, str(tmp_path / "exact"), "i bigint, a string, b string")
    assert sorted(map(tuple, back.collect())) == [(i, t, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rating_archive_matches_sql(spark, data_root, tmp_path, folder):
    tables, out = str(data_root / folder), str(tmp_path / folder)
    assert_same_rows(films.load_rating_archive(spark, tables, out), *duck_rows(tables, films.LOAD_RATING_ARCHIVE_SQL))
    broken = spark.read.parquet(f"{out}/broken_lines")
    assert broken.where("file = 'rating'").count() > 0 and broken.where("reason IS NULL").count() == 0
