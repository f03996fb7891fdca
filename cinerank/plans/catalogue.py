"""Repairing and reconciling the hand-entered catalogue, and the nightly refresh of the archive."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinerank.functions import parsing as PF
from cinerank.functions.tags import KNOWN_GENRES
from cinerank.functions.titles import base_title, release_year
from cinerank.operators.sets import multiset_difference
from cinerank.plans.common import run_dir
from cinerank.plans.deliveries import merged_movies
from cinerank.plans.jobs import MOVIE_LINES_CTE, RATING_LINES_CTE, with_ctes
from cinerank.sources import archive as src
from cinerank.sources import lines as L
from cinerank.sources.releases import Release

ENTRY = ("movie_id", "title", "genres_raw")


def archive_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the catalogue and ratings deliveries to the archive; per movie, its mean before and after.

    Publishes ``movies`` (delivered entries replace or add archive ones), ``ratings`` (the archive's and every
    distinct valid delivered line, told apart by ``delivered``), ``quarantine`` (malformed
    lines of both deliveries with a reason) and ``summary`` together: until all four are
    written, readers keep the release before. A rerun publishes equal tables again.
    """
    release = Release(spark, run_dir(spark, out_dir, "archive-refresh-job"))
    movies = release.write("movies", merged_movies(spark, data_dir).select(*ENTRY))
    parsed = L.parse_rating_lines(src.rating_lines(spark, data_dir).select("line_id", "value"))
    columns = ["user_id", "movie_id", "rating", "ts"]
    delivered = L.valid(parsed).groupBy(PF.strip_one_cr("value").alias("_text")).agg(*[F.first(c).alias(c) for c in columns])
    ratings = release.write("ratings", src.ratings(spark, data_dir).select(*columns, F.lit(False).alias("delivered"))
                            .unionByName(delivered.select(*columns, F.lit(True).alias("delivered"))))
    movie_lines = L.parse_movie_lines(src.movie_lines(spark, data_dir).select("line_id", "value"))
    rejected = [L.malformed(lines).select(F.lit(name).alias("delivery"), "line_id", "value", "reason")
                for name, lines in (("movie_lines", movie_lines), ("rating_lines", parsed))]
    release.write("quarantine", rejected[0].unionByName(rejected[1]))

    archived = F.when(~F.col("delivered"), F.col("rating"))
    means = ratings.groupBy("movie_id").agg(F.count(archived).alias("n_before"), F.avg(archived).alias("avg_before"),
                                            F.count("rating").alias("n_after"), F.avg("rating").alias("avg_after"))
    summary = release.write("summary", movies.join(means, "movie_id", "left").select(
        *ENTRY, F.coalesce("n_before", F.lit(0)).alias("n_before"), "avg_before", F.coalesce("n_after", F.lit(0)).alias("n_after"), "avg_after"))
    release.publish()
    return summary


ARCHIVE_REFRESH_JOB_SQL = with_ctes(RATING_LINES_CTE, MOVIE_LINES_CTE) + """,
merged AS (SELECT movie_id, title, genres_raw FROM movie_last UNION ALL
           SELECT movie_id, title, genres_raw FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM movie_last)),
delivered AS (SELECT DISTINCT movie_id, rating, CASE WHEN suffix(value, chr(13)) THEN value[1:length(value)-1] ELSE value END AS text
              FROM parsed WHERE is_valid),
b AS (SELECT movie_id, count(rating) AS n, avg(rating) AS a FROM ratings GROUP BY movie_id),
c AS (SELECT movie_id, count(rating) AS n, avg(rating) AS a
      FROM (SELECT movie_id, rating FROM ratings UNION ALL SELECT movie_id, rating FROM delivered) GROUP BY movie_id)
SELECT movie_id, title, genres_raw, coalesce(b.n, 0) AS n_before, b.a AS avg_before, coalesce(c.n, 0) AS n_after, c.a AS avg_after
FROM merged LEFT JOIN b USING (movie_id) LEFT JOIN c USING (movie_id)
"""


def film_catalogue_repair_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unite the ids under which one film was entered, clean its genres, and rate it over all its ids.

    Movies with equal base title and release year are one film, named after its smallest
    id. Publishes ``film_ids`` (the film of every movie id), ``dropped_genres`` (pieces that are no
    documented genre in any spelling of case and spaces) and ``films`` together.
    """
    release = Release(spark, run_dir(spark, out_dir, "film-catalogue-repair-job"))
    movies = src.movies(spark, data_dir).select(*ENTRY)
    year = release_year("title")
    dated = movies.withColumns({"year": year, "name": F.when(year.isNotNull(), base_title("title"))}) \
        .withColumn("own", F.when(F.col("year").isNull(), F.col("movie_id")))
    films = dated.groupBy("name", "year", "own").agg(F.min("movie_id").alias("film_id"), F.collect_list("movie_id").alias("ids"))
    film_ids = release.write("film_ids", films.select(F.explode("ids").alias("movie_id"), "film_id"))

    documented = F.create_map(*[F.lit(text) for genre in KNOWN_GENRES for text in (genre.lower(), genre)])
    pieces = movies.select("movie_id", F.explode(F.split("genres_raw", "[|]", -1)).alias("piece")) \
        .withColumn("genre", F.try_element_at(documented, F.lower(F.trim("piece"))))
    release.write("dropped_genres", pieces.where("genre IS NULL AND piece != ''").select("movie_id", "piece"))
    genres = pieces.where("genre IS NOT NULL").join(film_ids, "movie_id").groupBy("film_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    rated = src.ratings(spark, data_dir).groupBy("movie_id").agg(F.count("rating").alias("n"), F.sum("rating").alias("total")) \
        .join(film_ids, "movie_id").groupBy("film_id").agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("total"))
    result = film_ids.groupBy("film_id").agg(F.count(F.lit(1)).alias("n_ids")) \
        .join(movies.select(F.col("movie_id").alias("film_id"), "title"), "film_id").join(genres, "film_id", "left").join(rated, "film_id", "left") \
        .select("film_id", "title", "n_ids", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
                F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), F.when(F.col("n_ratings") > 0, F.col("total") / F.col("n_ratings")).alias("avg_rating"))
    stored = release.write("films", result)
    release.publish()
    return stored


FILM_CATALOGUE_REPAIR_JOB_SQL = """
WITH g AS (SELECT unnest(['Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Fantasy',
                          'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western']) AS genre),
t AS (SELECT *, regexp_matches(title, '[(][0-9]{4}[)] *$') AS dated, rtrim(title, ' ') AS r FROM movies),
k AS (SELECT *, CASE WHEN dated THEN rtrim(r[1:length(r)-6], ' ') END AS name, CASE WHEN dated THEN r[length(r)-4:length(r)-1] END AS year,
             CASE WHEN NOT dated THEN movie_id END AS own FROM t),
f AS (SELECT movie_id, title, genres_raw, min(movie_id) OVER (PARTITION BY name, year, own) AS film_id FROM k),
p AS (SELECT film_id, list_sort(list(DISTINCT genre)) AS genres
      FROM (SELECT film_id, unnest(string_split(genres_raw, '|')) AS piece FROM f) JOIN g ON lower(trim(piece, ' ')) = lower(genre) GROUP BY film_id),
r AS (SELECT film_id, count(rating) AS n, avg(rating) AS a FROM ratings JOIN f USING (movie_id) GROUP BY film_id)
SELECT f.film_id, any_value(f.title) FILTER (f.movie_id = f.film_id) AS title, count(*) AS n_ids, coalesce(any_value(p.genres), []) AS genres,
       coalesce(any_value(r.n), 0) AS n_ratings, any_value(r.a) AS avg_rating
FROM f LEFT JOIN p USING (film_id) LEFT JOIN r USING (film_id) GROUP BY f.film_id
"""


def catalogue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries that the archive and its delivery hold a different number of times, with the side that has more."""
    delivered = L.valid(L.parse_movie_lines(src.movie_lines(spark, data_dir)))
    return multiset_difference(src.movies(spark, data_dir), delivered, ENTRY, names=("archive", "delivery"))


CATALOGUE_RECONCILIATION_SQL = with_ctes(MOVIE_LINES_CTE) + """
SELECT movie_id, title, genres_raw, CASE WHEN sum(n) > 0 THEN 'archive' ELSE 'delivery' END AS side, abs(sum(n)) AS n_extra
FROM (SELECT movie_id, title, genres_raw, 1 AS n FROM movies UNION ALL SELECT movie_id, title, genres_raw, -1 FROM movie_valid)
GROUP BY ALL HAVING sum(n) <> 0
"""


@F.pandas_udf(StringType())
def _comparable(names: pd.Series) -> pd.Series:
    """Lower case, composed accents, no white space."""
    return names.map(lambda name: "".join(unicodedata.normalize("NFC", name.lower()).split()))


def misspelt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of one release year that differ by a single added, missing or other character.

    Two such names are equal once a character is left out of one or of both, so names
    meet on hashes of themselves with each character left out, never all with all.
    """
    named = src.movies(spark, data_dir).withColumn("year", release_year("title")).where("year IS NOT NULL") \
        .groupBy("year", _comparable(base_title("title")).alias("name")).agg(F.array_sort(F.collect_list("movie_id")).alias("ids"))
    length = F.char_length("name")

    def without(i):
        return F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, length))
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    # Place 0 stands for the whole name, which a longer one equals without its extra character.
    replaced = F.transform(places, lambda i: F.xxhash64(i, without(i)))
    shorter = F.transform(places, lambda i: F.xxhash64(F.lit(0), without(i)))
    left = named.select("year", "name", "ids", F.explode(F.array_distinct(F.concat(replaced, shorter))).alias("key"))
    right = named.select("year", F.col("name").alias("other"), F.col("ids").alias("other_ids"),
                         F.explode(F.concat(replaced, F.array(F.xxhash64(F.lit(0), "name")))).alias("key"))
    pairs = left.join(right, ["year", "key"]).where("name != other AND levenshtein(name, other) = 1")
    first = F.col("name") < F.col("other")
    return pairs.select("year", F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"),
                        F.when(first, F.col("ids")).otherwise(F.col("other_ids")).alias("ids_a"),
                        F.when(first, F.col("other_ids")).otherwise(F.col("ids")).alias("ids_b")).distinct()


MISSPELT_TITLES_SQL = """
WITH t AS (SELECT movie_id, rtrim(title, ' ') AS r FROM movies WHERE regexp_matches(title, '[(][0-9]{4}[)] *$')),
n AS (SELECT CAST(r[length(r)-4:length(r)-1] AS INTEGER) AS year, regexp_replace(nfc_normalize(lower(r[1:length(r)-6])), '\\s', '', 'g') AS name,
             list_sort(list(movie_id)) AS ids FROM t GROUP BY ALL)
SELECT a.year, a.name AS name_a, b.name AS name_b, a.ids AS ids_a, b.ids AS ids_b
FROM n a JOIN n b ON a.year = b.year AND a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE CASE WHEN length(a.name) = length(b.name)
           THEN (SELECT count(*) FROM range(1, length(a.name) + 1) x(i) WHERE a.name[i] <> b.name[i]) = 1
           ELSE (SELECT count(*) FROM range(1, greatest(length(a.name), length(b.name)) + 1) x(i)
                 WHERE CASE WHEN length(a.name) > length(b.name) THEN a.name[1:i-1] || a.name[i+1:] = b.name
                            ELSE b.name[1:i-1] || b.name[i+1:] = a.name END) > 0 END
"""
