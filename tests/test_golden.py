"""Hand-worked answers on the small made-up fixture, stated and as-written behaviour."""

from __future__ import annotations

import pytest

from cinerank.plans import jobs, reports
from tests.fixture_tables import write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("fixture")))


def pairs(df, key="movie_id", value="avg_rating"):
    return [(r[key], r[value]) for r in df.collect()]


THIRD = 3.3333333333333335


def test_top_rated_movies(spark, folder):
    assert pairs(reports.top_rated_movies(spark, folder)) == [
        (2, 5.0), (3, 5.0), (10, 4.4), (4, 4.0), (5, 4.0), (1, THIRD), (99, 2.0)]


def test_top_rated_movies_cuts_a_tie(spark, folder):
    assert pairs(reports.top_rated_movies(spark, folder, k=4)) == [(2, 5.0), (3, 5.0), (10, 4.4), (4, 4.0)]


def test_genre_counts(spark, folder):
    got = {r.genre: r.n_movies for r in reports.genre_counts(spark, folder).collect()}
    assert got == {"Action": 3, "Comedy": 2, "Drama": 4, "ROMANCE": 1, "Romance": 2, "Sci-Fi": 1, "War": 1,
                   "comedy": 1}


def test_titles_with_genres_stated_and_as_written(spark, folder):
    stated = sorted(r.title for r in reports.titles_with_genres(spark, folder).collect())
    assert stated == ["Beta (1991)", "Eta: Part II (1996)", "Gamma (1992)"]
    job = [r.title for r in jobs.titles_with_genres_job(spark, folder, strict=True).collect()]
    assert job == stated
    as_written = [r.title for r in jobs.titles_with_genres_as_written_job(spark, folder).collect()]
    assert as_written == ["Beta (1991)", "Delta (1993)", "Eta: Part II (1996)", "Gamma (1992)"]


def test_survey_options_on_archive_reports(spark, folder):
    as_written = sorted(r.title for r in reports.titles_with_genres(spark, folder, as_written=True).collect())
    assert as_written == ["Beta (1991)", "Delta (1993)", "Eta: Part II (1996)", "Gamma (1992)"]
    assert pairs(reports.top_rated_in_genre(spark, folder, match="substring")) == [(4, 4.0), (5, 4.0), (1, THIRD)]
    assert pairs(reports.top_rated_in_genre(spark, folder, match="substring", unrated=1.1)) == [
        (4, 4.0), (5, 4.0), (1, THIRD), (6, 1.1)]


def test_top_rated_in_genre(spark, folder):
    assert pairs(reports.top_rated_in_genre(spark, folder)) == [(4, 4.0), (1, THIRD)]
    assert pairs(jobs.top_action_movies_job(spark, folder)) == [(4, 4.0), (1, THIRD)]


def test_top_action_movies_as_written(spark, folder):
    got = pairs(jobs.top_action_movies_as_written_job(spark, folder))
    assert got == [(4, 4.0), (5, 4.0), (1, THIRD), (6, 1.1)]


def test_cohort_rating_band(spark, folder):
    assert sorted(pairs(reports.cohort_rating_band(spark, folder))) == [(1, 4.5), (10, 4.4)]
    assert pairs(jobs.male_rating_band_job(spark, folder)) == [(1, 4.5), (10, 4.4)]


def test_top_rated_job_writes_text_and_refuses_existing_folder(spark, folder, tmp_path):
    out = str(tmp_path / "job1")
    jobs.top_rated_movies_job(spark, folder, out_dir=out, strict=True)
    lines = [r.value for r in spark.read.text(out + "/top").collect()]
    assert lines[:3] == ["2\t5.0", "3\t5.0", "10\t4.4"]
    with pytest.raises(Exception):
        jobs.top_rated_movies_job(spark, folder, out_dir=out, strict=True)


def test_band_job_writes_double_colon_lines(spark, folder, tmp_path):
    out = str(tmp_path / "job5")
    jobs.male_rating_band_job(spark, folder, out_dir=out)
    assert [r.value for r in spark.read.text(out + "/band").collect()] == [
        "1::Alpha (1990)::Action|Drama::4.5", "10::Theta (1997)::Drama::4.4"]


def test_unknowns_and_unrated(spark, folder):
    assert [r.movie_id for r in reports.unrated_movies(spark, folder).collect()] in ([6, 7], [7, 6])
    assert [(r.user_id, r.movie_id) for r in reports.ratings_of_unknown_movies(spark, folder).collect()] == [(3, 99)]
    assert [(r.user_id, r.movie_id) for r in reports.ratings_of_unknown_users(spark, folder).collect()] == [(9, 4)]


def test_default_and_zero_averages(spark, folder):
    defaults = {r.movie_id: (r.avg_rating, r.rated) for r in reports.movies_with_default_average(spark, folder).collect()}
    assert defaults[6] == (1.1, False) and defaults[2] == (5.0, True)
    zero = {r.movie_id: (r.avg_rating, r.n_ratings) for r in reports.movie_average_or_zero(spark, folder).collect()}
    assert zero[7] == (0.0, 0) and zero[10] == (4.4, 5)


def test_split_means_job_is_mean_of_delivery_means(spark, folder):
    # movie 4: delivery 1 has [3], delivery 2 has [5] -> 4.0; movie 1 sits in one delivery -> 10/3
    got = dict(pairs(jobs.top_rated_split_means_job(spark, folder)))
    assert got[4] == 4.0 and got[1] == pytest.approx(10 / 3)
