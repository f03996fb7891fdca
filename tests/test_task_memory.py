"""Plans that keep the memory of a task small on large tables."""

from __future__ import annotations

import os

import pytest

from cinerank.operators import graph
from cinerank.operators.ordering import with_group_head
from cinerank.operators.sessions import sessions
from cinerank.plans import activity, audience, timelines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [activity.user_activity_summary, activity.user_genre_profile, audience.audience_cube])
def test_ratings_are_dealt_out_before_they_are_summed_per_user_and_movie(spark, root, query):
    plan = plan_of(query(spark, os.path.join(root, "sf0.001")))
    assert "REPARTITION_BY_NUM" in plan


def test_chart_counts_users_after_dealing_out(spark):
    ratings = spark.range(9).selectExpr("id % 3 AS movie_id", "id AS user_id", "1.0D AS rating", "86400 * id AS ts")
    counts = timelines.users_per_month(ratings)
    assert "REPARTITION_BY_NUM" in plan_of(counts)
    assert sorted(r.n_users for r in counts.collect()) == [3, 3, 3]


@pytest.mark.parametrize("item", [None, "m"])
def test_sessions_are_summed_in_all_partitions(spark, item):
    df = spark.createDataFrame([(1, 5, 0), (1, 5, 10), (1, 6, 3601), (1, 6, 9000), (None, 7, 4)], "u INT, m INT, ts LONG")
    got = sessions(df, "u", "ts", 3600, item)
    assert plan_of(got).count("REPARTITION_BY_NUM") >= 3
    assert sorted(tuple(r)[:4] for r in got.where("u = 1").collect()) == (
        [(1, 0, 3601, 3), (1, 9000, 9000, 1)])


def test_group_heads_are_joined_without_sorting_the_rows(spark):
    df = spark.range(50).selectExpr("id % 3 AS u", "id AS m", "id % 7 AS ts")
    assert "SortMergeJoin" not in plan_of(with_group_head(df, "u", ["ts", "m"], []))


def test_components_are_searched_among_right_nodes_only(spark, monkeypatch):
    seen, search = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda e, a, b: seen.extend(e.collect()) or search(e, a, b))
    edges = spark.createDataFrame([(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (4, None)], "u LONG, m LONG")
    users, movies = graph.bipartite_components(edges, "u", "m")
    assert {tuple(r) for r in seen} == {(11, 10), (12, 11)}
    assert sorted(map(tuple, users.collect())) == [(1, 10), (2, 10), (3, 20)]
    assert sorted(map(tuple, movies.collect())) == [(10, 10), (11, 10), (12, 10), (20, 20)]
