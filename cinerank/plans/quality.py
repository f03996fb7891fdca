"""Data-quality checks on the archive: titles, genre vocabulary, promised minimums, re-ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import tags as T
from cinerank.functions import titles as TT
from cinerank.operators import filters as P
from cinerank.plans.common import path_join, run_dir
from cinerank.sources import archive as src


def title_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title split into base title and release year, flagging titles without a well-formed year."""
    movies = src.movies(spark, data_dir).select("movie_id", "title")
    return movies.select("movie_id", TT.release_year("title").alias("year"),
                         TT.base_title("title").alias("base_title"),
                         TT.has_well_formed_year("title").alias("well_formed"))


TITLE_YEAR_CHECK_SQL = """
SELECT movie_id,
       CASE WHEN regexp_matches(title, '\\(([0-9]{4})\\) *$')
            THEN CAST(regexp_extract(title, '\\(([0-9]{4})\\) *$', 1) AS INTEGER) END AS year,
       CASE WHEN regexp_matches(title, '\\(([0-9]{4})\\) *$')
            THEN rtrim(regexp_replace(title, ' *\\([0-9]{4}\\) *$', ''), ' ')
            ELSE rtrim(title, ' ') END AS base_title,
       regexp_matches(title, '(^|[^ ]) \\([0-9]{4}\\)$') AS well_formed
FROM movies
"""


def genre_vocabulary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens outside the eighteen documented genres, the movies carrying each, and whether
    trimming and case alone would fix them."""
    movies = src.movies(spark, data_dir).select("movie_id", "genres_raw")
    pairs = P.explode_distinct_tags(movies, "genres_raw", "token").select("movie_id", "token")
    unknown = pairs.filter(~F.col("token").isin(list(T.KNOWN_GENRES)))
    known_lower = [g.lower() for g in T.KNOWN_GENRES]
    return unknown.groupBy("token").agg(F.count_distinct("movie_id").alias("n_movies")) \
        .withColumn("fixable", F.lower(F.trim(F.col("token"))).isin(known_lower))


GENRE_VOCABULARY_CHECK_SQL = """
SELECT token, count(DISTINCT movie_id) AS n_movies,
       lower(trim(token, ' ')) IN ('action', 'adventure', 'animation', 'children''s', 'comedy', 'crime',
         'documentary', 'drama', 'fantasy', 'film-noir', 'horror', 'musical', 'mystery', 'romance', 'sci-fi',
         'thriller', 'war', 'western') AS fixable
FROM (SELECT movie_id, unnest(string_split(genres_raw, '|')) AS token FROM movies WHERE genres_raw IS NOT NULL)
WHERE token <> '' AND token NOT IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime',
  'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi',
  'Thriller', 'War', 'Western')
GROUP BY token
"""


def users_below_min_ratings(spark: SparkSession, data_dir: str, minimum: int = 20) -> DataFrame:
    """Users of the users table with fewer than ``minimum`` ratings rows (zero included)."""
    users = src.users(spark, data_dir).select("user_id").distinct()
    counts = src.ratings(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return users.join(counts, "user_id", "left") \
        .withColumn("n_ratings", F.coalesce(F.col("n_ratings"), F.lit(0))) \
        .filter(F.col("n_ratings") < minimum)


USERS_BELOW_MIN_RATINGS_SQL = """
SELECT u.user_id, count(r.user_id) AS n_ratings
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN ratings r USING (user_id)
GROUP BY u.user_id HAVING count(r.user_id) < 20
"""


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Per (user, movie): the winning rating (latest ts, NULL ts oldest, then highest rating)."""
    return ratings.filter(F.col("rating").isNotNull()) \
        .groupBy("user_id", "movie_id") \
        .agg(F.max(F.struct("ts", "rating")).alias("_w"), F.count(F.lit(1)).alias("n_rows")) \
        .select("user_id", "movie_id", F.col("_w.rating").alias("rating"), F.col("_w.ts").alias("ts"), "n_rows")


def latest_rating_per_pair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current rating of each user for each movie, written as a table keyed by (user, movie)."""
    out = run_dir(spark, out_dir, "latest-rating-per-pair")
    # The aggregate is already hash-partitioned by (user, movie), which a hot user
    # cannot skew; sorting inside each file keeps key ranges tight for lookups.
    current_ratings(src.ratings(spark, data_dir)).sortWithinPartitions("user_id", "movie_id") \
        .write.mode("errorifexists").parquet(path_join(out, "current_ratings"))
    return spark.read.parquet(path_join(out, "current_ratings"))


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, arg_max(rating, (coalesce(ts, -9223372036854775808), rating)) AS rating,
       max(ts) AS ts, count(*) AS n_rows
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""


def repeated_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-movie pairs with two or more rows: repeats, distinct values and the ts range."""
    return src.ratings(spark, data_dir).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("rating").alias("n_values"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).filter(F.col("n_rows") >= 2)


REPEATED_RATINGS_REPORT_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM ratings GROUP BY user_id, movie_id HAVING count(*) >= 2
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles entered under several movie ids: same base title and release year, different ids.

    Output: base_title, year (NULL when the titles carry none), n_ids and the ids in ascending order.
    """
    movies = src.movies(spark, data_dir).select("movie_id", TT.base_title("title").alias("base_title"),
                                                TT.release_year("title").alias("year"))
    return movies.groupBy("base_title", "year").agg(
        F.count_distinct("movie_id").alias("n_ids"), F.array_sort(F.collect_set("movie_id")).alias("movie_ids")) \
        .filter(F.col("n_ids") > 1)


DUPLICATE_TITLES_SQL = """
WITH m AS (SELECT movie_id,
       CASE WHEN regexp_matches(title, '\\(([0-9]{4})\\) *$')
            THEN rtrim(regexp_replace(title, ' *\\([0-9]{4}\\) *$', ''), ' ') ELSE rtrim(title, ' ') END AS base_title,
       CASE WHEN regexp_matches(title, '\\(([0-9]{4})\\) *$')
            THEN CAST(regexp_extract(title, '\\(([0-9]{4})\\) *$', 1) AS INTEGER) END AS year FROM movies)
SELECT base_title, year, count(DISTINCT movie_id) AS n_ids, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM m GROUP BY base_title, year HAVING count(DISTINCT movie_id) > 1
"""
