"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os

import pytest

from cinerank.plans import estimates
from tests.conftest import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, root):
    return os.path.join(root, request.param)


def test_distinct_raters_within_error(spark, data_dir):
    est = {r[0]: r[1] for r in estimates.approx_distinct_raters_per_movie(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY movie_id").fetchall())
    assert set(est) == set(exact)
    close = sum(abs(est[m] - exact[m]) <= max(0.05 * exact[m], 1) for m in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[m] - exact[m]) <= 0.2 * exact[m] for m in exact)


def test_monthly_distinct_users_within_error(spark, data_dir):
    est = {r[0]: r[1] for r in estimates.approx_monthly_distinct_users(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE), count(DISTINCT user_id) "
        "FROM ratings WHERE ts IS NOT NULL GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.03 * exact[m] for m in exact)


def test_quantile_ranks_within_error(spark, data_dir):
    rows = estimates.approx_rating_quantiles_per_movie(spark, data_dir).collect()
    values = {}
    for movie_id, rating in duck(data_dir).execute(
            "SELECT movie_id, rating FROM ratings WHERE rating IS NOT NULL").fetchall():
        values.setdefault(movie_id, []).append(rating)
    assert {r.movie_id for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r.movie_id])
        assert r.n == len(vals)
        for q, est in ((0.5, r.median_est), (0.9, r.p90_est)):
            target = math.ceil(q * len(vals))
            lo = vals.index(est) + 1
            hi = len(vals) - vals[::-1].index(est)
            tol = max(0.01 * len(vals), 1)
            assert lo - tol <= target <= hi + tol


def test_heavy_hitters_bounds(spark, data_dir):
    got = {r[0]: r[1] for r in estimates.approx_heavy_hitter_users(spark, data_dir).collect()}
    con = duck(data_dir)
    n = con.execute("SELECT count(*) FROM ratings").fetchall()[0][0]
    exact = dict(con.execute("SELECT user_id, count(*) FROM ratings GROUP BY user_id").fetchall())
    assert all(u in got for u, c in exact.items() if c >= 0.01 * n)
    assert all(exact[u] >= 0.005 * n for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def test_heavy_hitters_small_counter_budget(spark):
    # made-up rows: one hot key among many rare ones, with a tiny counter budget
    rows = [(1,)] * 300 + [(k,) for k in range(2, 700)]
    df = spark.createDataFrame(rows, "user_id long").repartition(3)
    from cinerank.operators.sketches import heavy_hitters
    got = {r[0]: r[1] for r in heavy_hitters(df, "user_id", 0.2, counters=9).collect()}
    assert set(got) == {1}
    assert 300 - len(rows) / 10 <= got[1] <= 300
