"""Properties that hold for any input: partitioning never changes answers, filters nest."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinerank.functions import tags as T
from cinerank.operators import aggregates as A
from cinerank.operators import filters as P
from cinerank.operators.sessions import sessions
from cinerank.sources import archive as src


def test_results_do_not_depend_on_partitioning(spark, root):
    ratings = src.ratings(spark, os.path.join(root, "odd"))
    a = sorted(A.average_by(ratings, "movie_id").collect())
    b = sorted(A.average_by(ratings.repartition(13, "user_id"), "movie_id").collect())
    assert a == b


def test_stated_titles_are_a_subset_of_as_written(spark, root):
    movies = src.movies(spark, os.path.join(root, "odd"))
    stated = {r.movie_id for r in P.filter_all_tags(movies, "genres_raw", ["Comedy", "Romance"]).collect()}
    written = {r.movie_id for r in P.filter_all_tags_as_written(movies, "genres_raw", ["Comedy", "Romance"]).collect()}
    assert stated <= written


def test_genre_counts_sum_to_token_count(spark, root):
    movies = src.movies(spark, os.path.join(root, "odd"))
    total = movies.select(F.sum(F.size(T.tokens("genres_raw")))).first()[0]
    counts = A.count_by(P.explode_tags(movies, "genres_raw", "genre"), "genre").agg(F.sum("n")).first()[0]
    assert total == counts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20000)), min_size=1, max_size=60),
       st.sampled_from([300, 1000, 7000]))
def test_bucketed_sessions_equal_a_single_ordered_pass(spark, events, bucket):
    expected = []
    for user in sorted({u for u, _ in events}):
        times = sorted(t for u, t in events if u == user)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > 1800:
                expected.append((user, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        expected.append((user, start, prev, n))
    df = spark.createDataFrame(events, "u long, ts long")
    got = sorted(tuple(r) for r in sessions(df, "u", "ts", 1800, bucket_seconds=bucket)
                 .select("u", "session_start", "session_end", "n_rows").collect())
    assert got == sorted(expected)


def test_stored_tables_match_the_declared_schemas(spark, root):
    from cinerank import schemas
    for name, ddl in schemas.BY_TABLE.items():
        stored = src.read_table(spark, os.path.join(root, "sf0.001"), name).schema
        declared = spark.createDataFrame([], ddl).schema
        assert [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in declared], name


def test_semi_and_anti_joins_partition_their_input(spark, root):
    from cinerank.operators import joins as J
    d = os.path.join(root, "odd")
    ratings, users = src.ratings(spark, d), src.users(spark, d)
    kept = J.matched_keys(ratings, users, "user_id")
    dropped = J.unmatched_keys(ratings, users, "user_id")
    assert kept.count() + dropped.count() == ratings.count()
    assert kept.join(dropped, ["user_id"], "left_semi").count() == 0
