"""Catalogue jobs and the reports from .dat files on small made-up inputs."""

import pytest

from cinerank.plans import audience, catalogue, data_folder
from cinerank.sources.releases import Release, read_published


def store(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


MOVIES = "movie_id long, title string, genres_raw string"
RATINGS = "user_id long, movie_id long, rating double, ts long"


def test_a_release_is_seen_whole_or_not_at_all(spark, tmp_path):
    root = str(tmp_path)
    assert read_published(spark, root, "a") is None
    for n in (1, 2):
        release = Release(spark, root)
        release.write("a", spark.range(n))
        release.write("b", spark.range(10 * n))
        release.publish()
    Release(spark, root).write("a", spark.range(99))  # stops before it is published
    assert (read_published(spark, root, "a").count(), read_published(spark, root, "b").count()) == (2, 20)


def test_films_are_united_and_their_genres_cleaned(spark, tmp_path):
    store(spark, tmp_path, movies=([(5, "Rain (1999)", " drama|War||IMAX"), (3, "Rain  (1999)  ", "WAR|Comedy"), (4, "Rain (2000)", None),
                                    (6, "Rain", "War"), (7, "Rain", "War")], MOVIES),
          ratings=([(1, 5, 4.0, 1), (1, 3, 1.0, 2), (2, 3, None, 3), (2, 9, 5.0, 4)], RATINGS))
    out = str(tmp_path / "out")
    films = {r.film_id: tuple(r)[1:] for r in catalogue.film_catalogue_repair_job(spark, str(tmp_path), out).collect()}
    assert films == {3: ("Rain  (1999)  ", 2, ["Comedy", "Drama", "War"], 2, 2.5), 4: ("Rain (2000)", 1, [], 0, None),
                     6: ("Rain", 1, ["War"], 0, None), 7: ("Rain", 1, ["War"], 0, None)}
    assert {tuple(r) for r in read_published(spark, out, "film_ids").collect()} == {(5, 3), (3, 3), (4, 4), (6, 6), (7, 7)}
    assert [tuple(r) for r in read_published(spark, out, "dropped_genres").collect()] == [(5, "IMAX")]


def test_misspelt_titles_differ_by_one_character(spark, tmp_path):
    titles = ["Cold Street (1997)", "Cold  Stret (1997)", "cold streets (1997)", "Cold Street (1998)", "Gold Street (1997)", "Cold Street, The (1997)",
              "Coldstreet (1997)", "Aab (1990)", "Ab (1990)", "A (1990)", "(1990)", "Café (1991)", "Café (1991)", "Cafe (1991)", "No year"]
    store(spark, tmp_path, movies=([(i, t, None) for i, t in enumerate(titles)], MOVIES))
    got = sorted(tuple(r) for r in catalogue.misspelt_titles(spark, str(tmp_path)).collect())
    assert got == [(1990, "", "a", [10], [9]), (1990, "a", "ab", [9], [8]), (1990, "aab", "ab", [7], [8]), (1991, "cafe", "café", [13], [11, 12]),
                   (1997, "coldstreet", "coldstreets", [0, 6], [2]), (1997, "coldstreet", "coldstret", [0, 6], [1]),
                   (1997, "coldstreet", "goldstreet", [0, 6], [4])]


def test_new_users_get_the_general_list_when_their_group_has_none(spark, tmp_path):
    users = [(1, "m", 25), (1, "m", 25), (2, "F", 35)]
    store(spark, tmp_path, users=([(*u, 0, None) for u in users], "user_id long, gender string, age int, occupation int, zip string"),
          movies=([(1, "One", None), (2, "Two", None)], MOVIES), ratings=([(1, 1, 3.0, 1), (1, 1, 4.0, 2), (2, 2, 5.0, 3), (9, 2, 4.0, 3)], RATINGS),
          user_lines=([(1, "7::M::25::0::1"), (2, "8::F::35"), (3, "9::x"), (4, "1::M::25"), (5, "bad::M")], "line_id long, value string"))
    got = sorted(tuple(r) for r in audience.new_user_recommendations(spark, str(tmp_path), k=1, m=2).collect())
    assert got == [(7, 1, 1, "One", 3.5, "group"), (8, 1, 2, "Two", 4.5, "general"), (9, 1, 2, "Two", 4.5, "general")]


def test_reports_from_files(spark, tmp_path):
    # the second line of movie 1 and of user 2 correct the first; \r and blank lines as in real deliveries
    (tmp_path / "movies.dat").write_bytes("1::Old::Drama\n2::Both::Comedy|Romance\r\n1::New::Action|Drama\n\nx::Bad::War\n".encode())
    (tmp_path / "users.dat").write_bytes(b"1::M::25\n2::M\n2::F\nno fields\n")
    (tmp_path / "ratings.dat").write_bytes(b"1::1::4.5::9\n2::1::1::9\r\n1::2::3\n1::2\r::3\n\n9::7::5\n")
    out = str(tmp_path / "out")
    got = {tuple(r) for r in data_folder.reports_from_data_folder(spark, str(tmp_path), out).collect()}
    assert got == {(0, None, "ratings.dat", None, 2.0), (0, None, "movies.dat", None, 2.0), (0, None, "users.dat", None, 1.0),
                   (1, 7, None, None, 5.0), (1, 2, None, None, 3.0), (1, 1, None, None, 2.75),
                   (2, None, None, "Drama", 2.0), (2, None, None, "Comedy", 1.0), (2, None, None, "Romance", 1.0), (2, None, None, "Action", 1.0),
                   (3, None, "Both", None, None), (4, 1, "New", "Action|Drama", 2.75), (5, 1, "New", "Action|Drama", 4.5)}
    assert [r.value for r in spark.read.text(out + "/rating_band").collect()] == ["1::New::Action|Drama::4.5"]
    with pytest.raises(ValueError, match="already exists"):
        data_folder.reports_from_data_folder(spark, str(tmp_path), out)
