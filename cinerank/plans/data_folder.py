"""The five reports straight from a folder with ``ratings.dat``, ``movies.dat`` and ``users.dat``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import aggregates as A
from cinerank.operators import filters as P
from cinerank.operators import ordering as O
from cinerank.plans.common import path_join, refuse_existing, run_dir
from cinerank.plans.jobs import parse_genre_argument
from cinerank.sources import lines as L
from cinerank.sources.text import materialize, read_lines, write_delimited, write_tsv


def reports_from_data_folder(spark: SparkSession, folder: str, out_dir: str | None = None, all_genres: str = "Comedy:Romance",
                             genre: str = "Action", any_genres: str = "Action:Drama", gender: str = "M",
                             lo: float = 4.4, hi: float = 4.7, k: int = 10) -> DataFrame:
    """Write all five reports as text, each to its own folder below ``out_dir``, and return them as one table.

    Malformed lines are skipped; ``lines`` lists how many each file has of all it holds. The reports: ``top_rated``
    (1), ``genre_counts`` (2), ``titles`` that carry ``all_genres`` (3), ``top_in_genre`` (4) and ``rating_band``,
    movies of ``any_genres`` that users of ``gender`` rate from ``lo`` to ``hi`` (5). In the table, ``report`` 0
    holds the malformed lines per file. Ratings are read once. An existing ``out_dir`` is refused.
    """
    if out_dir:
        refuse_existing(spark, out_dir)
    out = run_dir(spark, out_dir, "reports-from-data-folder")
    movie_lines = materialize(L.parse_movie_lines(read_lines(spark, path_join(folder, "movies.dat"))), path_join(out, "tables/movies"))
    user_lines = materialize(L.parse_user_lines(read_lines(spark, path_join(folder, "users.dat"))), path_join(out, "tables/users"))
    movies = A.last_per_key(L.valid(movie_lines), "movie_id", "place", ["movie_id", "title", "genres_raw"])
    users = A.last_per_key(L.valid(user_lines), "user_id", "place", ["user_id", "gender"])
    cohort = P.filter_equals_ignore_case(users, "gender", gender).select("user_id", F.lit(True).alias("in_cohort"))

    # One pass over the ratings; the row without movie counts the malformed lines.
    ratings = L.parse_rating_lines(read_lines(spark, path_join(folder, "ratings.dat")))
    valid = [F.when(F.col("is_valid"), F.col(name)).alias(name) for name in ("user_id", "movie_id", "rating")]
    per_pair = ratings.select(*valid).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    own = [F.sum(F.when(F.col("in_cohort"), F.col(name))) for name in ("total", "n")]
    per_movie = materialize(per_pair.join(cohort, "user_id", "left").groupBy("movie_id").agg(
        F.sum("n").alias("n_lines"), (F.sum("total") / F.sum("n")).alias("avg_rating"), (own[0] / own[1]).alias("cohort_avg")),
        path_join(out, "tables/averages"))

    bad, n = F.col("movie_id").isNull(), F.col("n_lines")
    counts = per_movie.agg(F.coalesce(F.sum(n), F.lit(0)).alias("n_lines"), F.coalesce(F.sum(F.when(bad, n)), F.lit(0)).alias("n_malformed")) \
        .withColumn("file", F.lit("ratings.dat"))
    for name, parsed in (("movies.dat", movie_lines), ("users.dat", user_lines)):
        counts = counts.unionByName(parsed.agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(~F.col("is_valid")).alias("n_malformed")).withColumn("file", F.lit(name)))
    counts = materialize(counts.select("file", "n_lines", "n_malformed"), path_join(out, "tables/lines"))
    averages = per_movie.where(~bad)
    detailed = averages.join(movies, "movie_id")
    columns = ["movie_id", "title", "genres_raw"]
    top = O.top_k(averages.select("movie_id", "avg_rating"), "avg_rating", k)
    genre_counts = A.count_by(P.explode_tags(L.valid(movie_lines), "genres_raw", "genre"), "genre", "n_movies").orderBy("genre")
    titles = P.filter_all_tags(L.valid(movie_lines), "genres_raw", parse_genre_argument(all_genres)).select("title").orderBy("title")
    in_genre = O.top_k(P.filter_tag(detailed, "genres_raw", genre).select(*columns, "avg_rating"), "avg_rating", k)
    band = O.sort_by_key(P.filter_between(P.filter_any_tag(detailed, "genres_raw", parse_genre_argument(any_genres)), "cohort_avg", lo, hi)
                         .select(*columns, "cohort_avg"), "movie_id")
    write_tsv(counts, path_join(out, "lines"))
    write_tsv(top, path_join(out, "top_rated"))
    write_tsv(genre_counts, path_join(out, "genre_counts"))
    write_tsv(titles, path_join(out, "titles"))
    write_tsv(in_genre, path_join(out, "top_in_genre"))
    write_delimited(band, path_join(out, "rating_band"), "::")

    def rows(report: int, table: DataFrame, **columns: str) -> DataFrame:
        types = {"movie_id": "bigint", "title": "string", "genres": "string", "value": "double"}
        return table.select(F.lit(report).alias("report"), *[
            (F.col(columns[name]) if name in columns else F.lit(None)).cast(type_).alias(name) for name, type_ in types.items()])
    reports = [rows(0, counts, title="file", value="n_malformed"), rows(1, top, movie_id="movie_id", value="avg_rating"),
               rows(2, genre_counts, genres="genre", value="n_movies"), rows(3, titles, title="title"),
               rows(4, in_genre, movie_id="movie_id", title="title", genres="genres_raw", value="avg_rating"),
               rows(5, band, movie_id="movie_id", title="title", genres="genres_raw", value="cohort_avg")]
    result = reports[0]
    for report in reports[1:]:
        result = result.unionAll(report)
    return result
