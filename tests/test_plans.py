"""Physical plans have the intended shape: pruned scans, map-side reduction, bounded top-k."""

from __future__ import annotations

import contextlib
import io
import os

from cinerank.plans import activity, reports


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_rated_is_one_shuffle_and_take_ordered(spark, root):
    text = plan(reports.top_rated_movies(spark, os.path.join(root, "sf0.01")))
    assert "TakeOrderedAndProject" in text
    assert "partial_avg" in text
    assert text.count("+- Exchange") == 1
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in text


def test_no_python_in_core_reports(spark, root):
    d = os.path.join(root, "sf0.01")
    for fn in (reports.top_rated_movies, reports.genre_counts, reports.titles_with_genres,
               reports.top_rated_in_genre, reports.cohort_rating_band, activity.top_k_per_genre):
        text = plan(fn(spark, d))
        assert "Python" not in text and "ArrowEval" not in text, fn.__name__


def test_top_k_per_group_is_limited_before_the_shuffle(spark, root):
    text = plan(activity.movie_time_to_ten_ratings(spark, os.path.join(root, "sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_catalogue_lookups_broadcast_the_checked_side(spark, root):
    d = os.path.join(root, "sf0.01")
    assert "BroadcastHashJoin" in plan(reports.movie_averages_with_details(spark, d))
    assert "BroadcastHashJoin" in plan(reports.movies_with_default_average(spark, d))
