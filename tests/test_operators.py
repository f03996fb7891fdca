"""Operators and sources on small rows made up for these tests, odd and malformed ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinerank.functions import tags as T
from cinerank.functions import titles as TT
from cinerank.operators import aggregates as A
from cinerank.operators import filters as P
from cinerank.operators import joins as J
from cinerank.operators import ordering as O
from cinerank.operators.sessions import sessions
from cinerank.sources import lines as L
from cinerank.sources import text as TX


def test_tokens_skip_empty_keep_repeats_and_case(spark):
    df = spark.createDataFrame([("War||War",), ("|Drama| Drama",), (None,), ("",)], "g string")
    got = [r[0] for r in df.select(T.tokens("g")).collect()]
    assert got == [["War", "War"], ["Drama", " Drama"], [], []]


def test_all_tags_ignores_case_any_tag_does_not(spark):
    df = spark.createDataFrame([(1, "Action|Comedy"), (2, "action"), (3, None)], "id int, g string")
    assert [r.id for r in P.filter_all_tags(df, "g", ["ACTION"]).collect()] == [1, 2]
    assert [r.id for r in P.filter_any_tag(df, "g", ["action"]).collect()] == [2]
    assert [r.id for r in P.filter_all_tags(df, "g", []).collect()] == [1, 2, 3]


def test_as_written_counts_pieces_like_java(spark):
    # trailing empty pieces do not count; inner empty ones do
    df = spark.createDataFrame([(1, "A|B||"), (2, "A||B"), (3, "||")], "id int, g string")
    got = {r.id for r in P.filter_all_tags_as_written(df, "g", ["x", "y"]).collect()}
    assert got == {2}


def test_contains_reads_null_as_empty(spark):
    df = spark.createDataFrame([(1, "Direct Action (1990)", "Drama"), (2, "Calm", None)], "id int, t string, g string")
    assert [r.id for r in P.filter_contains(df, ["t", "g"], "Action").collect()] == [1]
    assert [r.id for r in P.filter_contains(df, ["t", "g"], "Calm::").collect()] == [2]


def test_band_edges_are_inclusive(spark):
    # seven 5s and three 4s average exactly 4.7
    df = spark.createDataFrame([(1, 5.0)] * 7 + [(1, 4.0)] * 3 + [(2, 4.4)], "m int, r double")
    got = {r.m for r in P.filter_between(A.average_by(df, "m", "r", "avg"), "avg", 4.4, 4.7).collect()}
    assert got == {1, 2}


def test_mean_of_means_differs_from_mean(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 1, 5.0), (1, 1, 5.0), (1, 2, 1.0)], "m int, b int, r double")
    assert A.mean_of_means(df, "m", "b", "r").first().avg_rating == 3.0
    assert A.average_by(df, "m", "r").first().avg_rating == 4.0


def test_last_per_key_takes_highest_order(spark):
    df = spark.createDataFrame([(7, 1, "old"), (7, 5, "new"), (8, 2, "only")], "k int, o int, v string")
    assert sorted((r.k, r.v) for r in A.last_per_key(df, "k", "o").collect()) == [(7, "new"), (8, "only")]


def test_semi_join_never_fans_out(spark):
    facts = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 3.0), (9, 1.0)], "u int, r double")
    cohort = spark.createDataFrame([(1,), (1,), (2,)], "u int")
    assert J.cohort_semi_join(facts, cohort, "u").count() == 3
    assert [r.u for r in J.unmatched_keys(facts, cohort, "u").collect()] == [9]


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    assert J.fits_broadcast(small, 10) and not J.fits_broadcast(small, 9)


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 5.0), (2, 2.0), (2, 3.0), (2, 9.0), (3, None)], "k int, v double")
    got = {r.k: r.median for r in A.exact_median_by(df, "k", "v").collect()}
    assert got == {1: 3.0, 2: 3.0}


def test_nth_smallest_counts_equal_values(spark):
    df = spark.createDataFrame([(1, t) for t in [5, 1, 1, 3]] + [(2, 7)], "k int, t long")
    got = {r.k: r.third for r in A.nth_smallest_by(df, "k", "t", 3, "third").collect()}
    assert got == {1: 3, 2: None}


def test_global_position_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    rows = O.global_position(df, [F.col("v").desc()]).collect()
    assert sorted((r.position, r.v) for r in rows) == [(i + 1, 999 - i) for i in range(1000)]


def test_group_head_skips_null_order(spark):
    df = spark.createDataFrame([(1, 10, None), (1, 20, 5), (1, 30, 5), (2, 40, None)], "u int, m int, ts long")
    got = {(r.u, r.m): (r.first_m, r.first_ts) for r in O.with_group_head(df, "u", ["ts", "m"], []).collect()}
    assert got[(1, 10)] == (20, 5) and got[(2, 40)] == (None, None)


def test_sessions_split_on_gap_and_bucket_edges(spark):
    # made-up events crossing bucket edges: gaps of exactly 1800 stay, 1801 splits
    ts = [0, 1800, 3600, 5401, 7200, 10000, 10000, 20000]
    df = spark.createDataFrame([(1, t, t % 3) for t in ts], "u int, ts long, m int")
    got = sorted((r.session_start, r.session_end, r.n_rows) for r in
                 sessions(df, "u", "ts", 1800, bucket_seconds=1000).collect())
    assert got == [(0, 3600, 3), (5401, 7200, 2), (10000, 10000, 2), (20000, 20000, 1)]


def test_union_tagged_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "M")], "user_id long, gender string")
    b = spark.createDataFrame([(1, 2, 4.0)], "user_id long, movie_id long, rating double")
    from cinerank.operators.sets import union_tagged
    rows = union_tagged({"users": a, "ratings": b}, columns=["user_id", "source", "gender", "movie_id"]).collect()
    assert [tuple(r) for r in rows] == [(1, "users", "M", None), (1, "ratings", None, 2)]


def test_title_years(spark):
    df = spark.createDataFrame([("Cold Street, The (1997)",), ("Ghost  (1999)  ",), ("No Year",),
                                ("Tight(2001)",), ("Spaced ( 1978)",)], "t string")
    got = [tuple(r) for r in df.select(TT.release_year("t"), TT.base_title("t"), TT.has_well_formed_year("t")).collect()]
    assert got == [(1997, "Cold Street, The", True), (1999, "Ghost", False), (None, "No Year", False),
                   (2001, "Tight", False), (None, "Spaced ( 1978)", False)]


def test_rating_line_rules(spark):
    # made-up delivery lines covering the malformed kinds
    values = ["1::2::4::100", " 3::4::3.5::200 ", "5::6::4", "7::8::4::x", "1::2::4::5::extra", "9::9::2::7\r",
              "", "   ", "1::2", "1::2::four::1", "u1::2::3::4", "1:2:3:4", "1::2::4,0::3", "1::2::3::4::"]
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    rows = {r.line_id: r for r in L.parse_rating_lines(df).collect()}
    assert [i for i, r in rows.items() if r.is_valid] == [0, 1, 2, 3, 4, 5, 13]
    assert (rows[1].user_id, rows[1].rating, rows[1].ts) == (3, 3.5, 200)
    assert rows[2].ts is None and rows[3].ts is None and rows[5].ts == 7
    assert rows[6].reason == "blank line" and rows[8].reason == "fewer than three fields"


def test_movie_and_user_line_rules(spark):
    movies = spark.createDataFrame([(1, "8::T::"), (2, "9::A::B::C"), (3, "x::T::Drama"), (4, "10::T::War||War\r")],
                                   "line_id long, value string")
    rows = {r.line_id: r for r in L.with_genres(L.parse_movie_lines(movies)).collect()}
    assert [i for i, r in rows.items() if r.is_valid] == [2, 4]
    assert rows[2].genres_raw == "B" and rows[4].genres == ["War", "War"]
    users = spark.createDataFrame([(1, "5"), (2, "5::m::25.0:: 7 ::01234::extra"), (3, "6::F")],
                                  "line_id long, value string")
    rows = {r.line_id: r for r in L.parse_user_lines(users).collect()}
    assert not rows[1].is_valid
    assert (rows[2].gender, rows[2].age, rows[2].occupation, rows[2].zip) == ("m", None, 7, "01234")
    assert (rows[3].age, rows[3].zip) == (None, None)


def test_dat_files_strict_lenient_and_text_round_trip(spark, tmp_path):
    good = tmp_path / "ratings.dat"
    good.write_text("1::10::5::1\n2::10::4::2\n3::11::3\n")
    df = TX.read_ratings(spark, str(good))
    assert sorted(tuple(r) for r in df.collect()) == [(1, 10, 5.0, 1), (2, 10, 4.0, 2), (3, 11, 3.0, None)]
    bad = tmp_path / "bad.dat"
    bad.write_text("1::10::5::1\n\n1::2\n")
    with pytest.raises(Exception, match="malformed"):
        TX.read_ratings(spark, str(bad)).collect()
    rows, skipped = TX.read_lenient(spark, str(bad), "ratings")
    assert rows.count() == 1 and skipped.count() == 2
    out = str(tmp_path / "out")
    TX.write_tsv(df.orderBy("user_id"), out)
    back = TX.read_tsv(spark, out, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    with pytest.raises(Exception):
        TX.write_tsv(df, out)


def test_latin1_movies(spark, tmp_path):
    path = tmp_path / "movies.dat"
    path.write_bytes("1::Café (1990)::Drama\n".encode("latin-1"))
    row = TX.read_movies(spark, str(path), encoding="latin-1").first()
    assert row.title == "Café (1990)" and row.genres == ["Drama"]


def test_materialize_round_trip(spark, tmp_path):
    df = spark.range(5)
    back = TX.materialize(df, str(tmp_path / "kept"))
    assert sorted(r.id for r in back.collect()) == [0, 1, 2, 3, 4]
