"""Reports over the archive tables (movies, users, ratings).

The five classic questions of the ratings service, over typed tables:

* :func:`top_rated_movies` - the k highest mean ratings;
* :func:`genre_counts` - movies per genre token;
* :func:`titles_with_genres` - titles carrying every requested genre;
* :func:`top_rated_in_genre` - the k best-rated movies of one genre;
* :func:`cohort_rating_band` - movies of some genres whose mean among one
  gender's users lies in a closed band;

plus the single-operator reports built from the same pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import aggregates as A
from cinerank.operators import filters as P
from cinerank.operators import joins as J
from cinerank.operators import ordering as O
from cinerank.operators.sets import union_tagged
from cinerank.sources import archive as src

# ---------------------------------------------------------------------------
# Movie means


def movie_means(ratings: DataFrame) -> DataFrame:
    """movie_id, avg_rating, n_ratings over non-NULL ratings; all-NULL movies left out."""
    return A.average_by(ratings.select("movie_id", "rating"), "movie_id")


def movie_average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating count of every rated movie id (catalogue or not)."""
    return movie_means(src.ratings(spark, data_dir))


MOVIE_AVERAGE_RATINGS_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings
FROM ratings GROUP BY movie_id HAVING count(rating) > 0
"""


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k movie ids with the highest mean rating, ties by ascending id.

    No minimum vote count and no join to the catalogue. Planned as scan -> partial
    average -> one hash exchange -> final average -> TakeOrderedAndProject.
    """
    means = movie_means(src.ratings(spark, data_dir)).select("movie_id", "avg_rating")
    return O.top_k(means, "avg_rating", k)


TOP_RATED_MOVIES_SQL = """
SELECT movie_id, avg(rating) AS avg_rating FROM ratings
GROUP BY movie_id HAVING count(rating) > 0
ORDER BY avg_rating DESC, movie_id LIMIT 10
"""


def movies_in_rating_band(spark: SparkSession, data_dir: str, lo: float = 4.4, hi: float = 4.7) -> DataFrame:
    """Movie ids whose unrounded mean lies in [lo, hi]; no join to the catalogue."""
    return P.filter_between(movie_means(src.ratings(spark, data_dir)), "avg_rating", lo, hi)


MOVIES_IN_RATING_BAND_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings FROM ratings
GROUP BY movie_id HAVING count(rating) > 0 AND avg(rating) BETWEEN 4.4 AND 4.7
"""


def movie_averages_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """All movie means in one global descending order with their 1-based rank."""
    means = movie_means(src.ratings(spark, data_dir)).select("movie_id", "avg_rating")
    return O.global_position(means, O.score_order("avg_rating"), out="rank")


MOVIE_AVERAGES_RANKED_SQL = """
SELECT movie_id, avg_rating, row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rank
FROM (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id HAVING count(rating) > 0)
"""


def movie_averages_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie means positioned in the order of their ids read as text ('10' before '2')."""
    means = movie_means(src.ratings(spark, data_dir)).select("movie_id", "avg_rating")
    return O.global_position(means, [O.text_key("movie_id")], out="position")


MOVIE_AVERAGES_TEXT_ORDER_SQL = """
SELECT movie_id, avg_rating,
       row_number() OVER (ORDER BY CAST(movie_id AS VARCHAR) COLLATE "C") AS position
FROM (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id HAVING count(rating) > 0)
"""

# ---------------------------------------------------------------------------
# Genres


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies under each genre token; a token twice in one row counts twice."""
    movies = src.movies(spark, data_dir).select("genres_raw")
    return A.count_by(P.explode_tags(movies, "genres_raw", "genre"), "genre", "n_movies")


GENRE_COUNTS_SQL = """
SELECT genre, count(*) AS n_movies
FROM (SELECT unnest(string_split(genres_raw, '|')) AS genre FROM movies WHERE genres_raw IS NOT NULL)
WHERE genre <> '' GROUP BY genre
"""


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and token occurrence, with its 1-based position among non-empty pieces."""
    movies = src.movies(spark, data_dir).select("movie_id", "genres_raw")
    return P.explode_tags(movies, "genres_raw", "genre", position="position") \
        .select("movie_id", "position", "genre")


MOVIE_GENRE_PAIRS_SQL = """
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY pos) AS INTEGER) AS position, genre
FROM (SELECT movie_id, g.genre, g.pos
      FROM movies, unnest(string_split(genres_raw, '|')) WITH ORDINALITY AS g(genre, pos)
      WHERE genres_raw IS NOT NULL)
WHERE genre <> ''
"""


def titles_with_genres(spark: SparkSession, data_dir: str, wanted: Sequence[str] = ("Comedy", "Romance"),
                       as_written: bool = False) -> DataFrame:
    """Titles of movies carrying every wanted genre, ignoring case; equal titles repeat.

    ``as_written=True`` also passes movies with more genre pieces than were
    requested, the predicate some existing outputs were produced with.
    """
    movies = src.movies(spark, data_dir).select("title", "genres_raw")
    keep = P.filter_all_tags_as_written if as_written else P.filter_all_tags
    return keep(movies, "genres_raw", wanted).select("title")


TITLES_WITH_GENRES_SQL = """
SELECT title FROM movies
WHERE list_has_all(string_split(lower(coalesce(genres_raw, '')), '|'), ['comedy', 'romance'])
"""


def movies_with_any_genre(spark: SparkSession, data_dir: str,
                          wanted: Sequence[str] = ("Action", "Drama")) -> DataFrame:
    """Movies with at least one wanted genre as a whole, case-sensitive token."""
    movies = src.movies(spark, data_dir).select("movie_id", "title", "genres_raw")
    return P.filter_any_tag(movies, "genres_raw", wanted)


MOVIES_WITH_ANY_GENRE_SQL = """
SELECT movie_id, title, genres_raw FROM movies
WHERE list_has_any(string_split(genres_raw, '|'), ['Action', 'Drama'])
"""


def movies_matching_text(spark: SparkSession, data_dir: str, needle: str = "Action") -> DataFrame:
    """Movies whose ``title::genres`` text contains the needle, case-sensitive."""
    movies = src.movies(spark, data_dir).select("movie_id", "title", "genres_raw")
    return P.filter_contains(movies, ["title", "genres_raw"], needle) \
        .withColumn("in_title", F.col("title").contains(needle))


MOVIES_MATCHING_TEXT_SQL = """
SELECT movie_id, title, genres_raw, contains(title, 'Action') AS in_title FROM movies
WHERE contains(title || '::' || coalesce(genres_raw, ''), 'Action')
"""


def top_rated_in_genre(spark: SparkSession, data_dir: str, genre: str = "Action", k: int = 10,
                       match: str = "token", unrated: float | None = None) -> DataFrame:
    """The k best-rated catalogue movies carrying one genre token (case-sensitive, whole token).

    Ratings are averaged before the join, so the join sees one row per movie; the
    genre filter is applied to the catalogue before it meets the averages.
    ``match="substring"`` instead searches ``title::genres`` for the text, and
    ``unrated=1.1`` keeps catalogue movies without ratings at that score.
    """
    means = movie_means(src.ratings(spark, data_dir)).select("movie_id", "avg_rating")
    movies = src.movies(spark, data_dir).select("movie_id", "title", "genres_raw")
    if match == "token":
        movies = P.filter_tag(movies, "genres_raw", genre)
    elif match == "substring":
        movies = P.filter_contains(movies, ["title", "genres_raw"], genre)
    else:
        raise ValueError("match must be 'token' or 'substring'")
    if unrated is None:
        joined = J.lookup_join(means, movies, "movie_id")
    else:
        joined = J.lookup_join_with_default(movies, means, "movie_id", {"avg_rating": float(unrated)})
    return O.top_k(joined.select("movie_id", "title", "genres_raw", "avg_rating"), "avg_rating", k)


TOP_RATED_IN_GENRE_SQL = """
SELECT m.movie_id, m.title, m.genres_raw, a.avg_rating
FROM movies m JOIN (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
                    HAVING count(rating) > 0) a USING (movie_id)
WHERE list_contains(string_split(m.genres_raw, '|'), 'Action')
ORDER BY a.avg_rating DESC, m.movie_id LIMIT 10
"""

# ---------------------------------------------------------------------------
# Cohorts


def users_of_gender(spark: SparkSession, data_dir: str, value: str = "M") -> DataFrame:
    """Distinct users whose gender equals ``value`` ignoring case, with gender as stored."""
    users = src.users(spark, data_dir).select("user_id", "gender")
    return P.filter_equals_ignore_case(users, "gender", value).dropDuplicates(["user_id", "gender"])


USERS_OF_GENDER_SQL = """
SELECT DISTINCT user_id, gender FROM users WHERE lower(gender) = 'm'
"""


def cohort(users: DataFrame, gender: str) -> DataFrame:
    """user_id of every user whose gender equals ``gender`` ignoring case (no repeats)."""
    return P.filter_equals_ignore_case(users.select("user_id", "gender"), "gender", gender).select("user_id")


def cohort_ratings(spark: SparkSession, data_dir: str, gender: str = "M") -> DataFrame:
    """The ratings rows of one gender's users, exactly as stored.

    A left semi join: repeated user rows never multiply ratings, ratings by
    unknown users drop out, and no user column is added.
    """
    ratings = src.ratings(spark, data_dir)
    return J.cohort_semi_join(ratings, cohort(src.users(spark, data_dir), gender), "user_id")


COHORT_RATINGS_SQL = """
SELECT * FROM ratings r WHERE r.user_id IN (SELECT user_id FROM users WHERE lower(gender) = 'm')
"""


def cohort_rating_band(spark: SparkSession, data_dir: str, genres: Sequence[str] = ("Action", "Drama"),
                       gender: str = "M", lo: float = 4.4, hi: float = 4.7) -> DataFrame:
    """Catalogue movies of any given genre whose mean among one gender's users is in [lo, hi].

    Plan: cohort semi join (users filtered first), average per movie (partial
    aggregation before the shuffle), join to the genre-filtered catalogue, band.
    """
    ratings = src.ratings(spark, data_dir).select("user_id", "movie_id", "rating")
    in_cohort = J.cohort_semi_join(ratings, cohort(src.users(spark, data_dir), gender), "user_id")
    means = A.average_by(in_cohort, "movie_id", count=None)
    movies = P.filter_any_tag(src.movies(spark, data_dir).select("movie_id", "title", "genres_raw"),
                              "genres_raw", genres)
    joined = J.lookup_join(P.filter_between(means, "avg_rating", lo, hi), movies, "movie_id")
    return joined.select("movie_id", "title", "genres_raw", "avg_rating")


COHORT_RATING_BAND_SQL = """
SELECT m.movie_id, m.title, m.genres_raw, a.avg_rating
FROM movies m JOIN (
  SELECT movie_id, avg(rating) AS avg_rating FROM ratings
  WHERE user_id IN (SELECT user_id FROM users WHERE lower(gender) = 'm')
  GROUP BY movie_id HAVING count(rating) > 0) a USING (movie_id)
WHERE list_has_any(string_split(m.genres_raw, '|'), ['Action', 'Drama'])
  AND a.avg_rating BETWEEN 4.4 AND 4.7
"""

# ---------------------------------------------------------------------------
# Lookups and misses


def movie_averages_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated catalogue movie with title, genres, mean and count (averages looked up)."""
    means = movie_means(src.ratings(spark, data_dir))
    movies = src.movies(spark, data_dir).select("movie_id", "title", "genres_raw")
    return J.lookup_join(means, movies, "movie_id", broadcast=True) \
        .select("movie_id", "title", "genres_raw", "avg_rating", "n_ratings")


MOVIE_AVERAGES_WITH_DETAILS_SQL = """
SELECT m.movie_id, m.title, m.genres_raw, a.avg_rating, a.n_ratings
FROM movies m JOIN (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings
                    FROM ratings GROUP BY movie_id HAVING count(rating) > 0) a USING (movie_id)
"""


def movies_with_default_average(spark: SparkSession, data_dir: str, default: float = 1.1) -> DataFrame:
    """Every catalogue movie with its mean, or ``default`` when it has none, and a rated flag."""
    means = movie_means(src.ratings(spark, data_dir)).select("movie_id", "avg_rating")
    means = means.withColumn("rated", F.lit(True))
    movies = src.movies(spark, data_dir).select("movie_id", "title")
    return J.lookup_join_with_default(movies, means, "movie_id",
                                      {"avg_rating": float(default), "rated": False}) \
        .select("movie_id", "title", "avg_rating", "rated")


MOVIES_WITH_DEFAULT_AVERAGE_SQL = """
SELECT m.movie_id, m.title, coalesce(a.avg_rating, 1.1) AS avg_rating, a.avg_rating IS NOT NULL AS rated
FROM movies m LEFT JOIN (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id) a
USING (movie_id)
"""


def movie_average_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue movie with its mean rating (0.0 when unrated) and rating count."""
    movies = src.movies(spark, data_dir).select("movie_id")
    ratings = src.ratings(spark, data_dir).select("movie_id", "rating")
    return J.join_group_average(movies, ratings, "movie_id", "rating", default=0.0) \
        .select("movie_id", "avg_rating", "n_ratings")


MOVIE_AVERAGE_OR_ZERO_SQL = """
SELECT m.movie_id, coalesce(a.avg_rating, 0.0) AS avg_rating, coalesce(a.n_ratings, 0) AS n_ratings
FROM movies m LEFT JOIN (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings
                         FROM ratings GROUP BY movie_id) a USING (movie_id)
"""


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies no ratings row refers to (a NULL rating still refers)."""
    movies = src.movies(spark, data_dir).select("movie_id", "title")
    return J.unmatched_keys(movies, src.ratings(spark, data_dir), "movie_id")


UNRATED_MOVIES_SQL = """
SELECT movie_id, title FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
"""


def ratings_of_unknown_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows whose movie id is missing from the catalogue, as stored."""
    return J.unmatched_keys(src.ratings(spark, data_dir), src.movies(spark, data_dir), "movie_id")


RATINGS_OF_UNKNOWN_MOVIES_SQL = """
SELECT * FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
"""


def ratings_of_unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows whose user id is missing from the users table, as stored."""
    users = src.users(spark, data_dir).select("user_id").filter(F.col("user_id").isNotNull())
    return J.unmatched_keys(src.ratings(spark, data_dir), users, "user_id")


RATINGS_OF_UNKNOWN_USERS_SQL = """
SELECT * FROM ratings WHERE user_id NOT IN (SELECT user_id FROM users)
"""


def tagged_user_rating_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and ratings stacked into one table, each row labelled with its source."""
    users = src.users(spark, data_dir).select("user_id", "gender")
    ratings = src.ratings(spark, data_dir).select("user_id", "movie_id", "rating", "ts")
    return union_tagged({"users": users, "ratings": ratings}, "source",
                        ["user_id", "source", "gender", "movie_id", "rating", "ts"])


TAGGED_USER_RATING_UNION_SQL = """
SELECT user_id, 'users' AS source, gender, CAST(NULL AS BIGINT) AS movie_id, CAST(NULL AS DOUBLE) AS rating,
       CAST(NULL AS BIGINT) AS ts FROM users
UNION ALL
SELECT user_id, 'ratings', CAST(NULL AS VARCHAR), movie_id, rating, ts FROM ratings
"""


def ratings_with_user_first_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its user's first rated movie (smallest ts, then smallest movie id)."""
    ratings = src.ratings(spark, data_dir).select("user_id", "movie_id", "rating", "ts")
    return O.with_group_head(ratings, "user_id", ["ts", "movie_id"], [], prefix="first_") \
        .select("user_id", "movie_id", "rating", "ts", "first_movie_id", "first_ts")


RATINGS_WITH_USER_FIRST_MOVIE_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, h.first_movie_id, h.first_ts
FROM ratings r LEFT JOIN (
  SELECT user_id, arg_min(movie_id, (ts, movie_id)) AS first_movie_id, min(ts) AS first_ts
  FROM ratings WHERE ts IS NOT NULL GROUP BY user_id) h USING (user_id)
"""
