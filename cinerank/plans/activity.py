"""Audience and activity reports: distributions, genres, demographics and time.

Patterns used throughout for scale:

* ratings are reduced per movie (or per user and movie) before they meet the
  catalogue or the users, so joins see one row per key and hot keys are
  combined map-side;
* genre tokens are exploded on the catalogue side (small), never on ratings;
* per-group top-k uses a row-number filter that Spark limits map-side;
* rolling totals spread each day's count over the seven days it counts for
  instead of a window over the whole calendar in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions import timeparts as TP
from cinerank.functions import titles as TT
from cinerank.operators import aggregates as A
from cinerank.operators import filters as P
from cinerank.operators import joins as J
from cinerank.operators import ordering as O
from cinerank.operators.sessions import sessions
from cinerank.sources import archive as src


def _movie_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """movie_id, genre: each distinct token of each catalogue movie once."""
    return P.explode_distinct_tags(src.movies(spark, data_dir).select("movie_id", "genres_raw"),
                                   "genres_raw", "genre").select("movie_id", "genre")


def _per_movie_sums(ratings: DataFrame) -> DataFrame:
    """movie_id, _n (non-NULL ratings), _s (their sum)."""
    return ratings.groupBy("movie_id").agg(F.count("rating").alias("_n"), F.sum("rating").alias("_s"))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats and NULL ratings included) and distinct raters per movie id."""
    return src.ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


RATINGS_PER_MOVIE_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM ratings GROUP BY movie_id
"""


def top_rated_min_votes(spark: SparkSession, data_dir: str, k: int = 10, m: int = 50) -> DataFrame:
    """Best means among movies with at least m non-NULL ratings, with titles where known."""
    means = A.average_by(src.ratings(spark, data_dir).select("movie_id", "rating"), "movie_id") \
        .filter(F.col("n_ratings") >= m)
    best = O.top_k(means, "avg_rating", k)
    titles = src.movies(spark, data_dir).select("movie_id", "title")
    return O.sort_by_score(best.join(titles, "movie_id", "left"), "avg_rating") \
        .select("movie_id", "title", "avg_rating", "n_ratings")


TOP_RATED_MIN_VOTES_SQL = """
SELECT a.movie_id, m.title, a.avg_rating, a.n_ratings
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings FROM ratings GROUP BY movie_id
      HAVING count(rating) >= 50 ORDER BY avg_rating DESC, movie_id LIMIT 10) a
LEFT JOIN movies m USING (movie_id)
"""


def rating_histogram_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each star value 1..5, other values and NULLs per movie id."""
    r = F.col("rating")
    stars = [F.count_if(r == float(v)).alias(f"n_{v}") for v in range(1, 6)]
    return src.ratings(spark, data_dir).groupBy("movie_id").agg(
        *stars, F.count_if(r.isNotNull() & ~r.isin([1.0, 2.0, 3.0, 4.0, 5.0])).alias("n_other"),
        F.count_if(r.isNull()).alias("n_null"))


RATING_HISTOGRAM_PER_MOVIE_SQL = """
SELECT movie_id, count_if(rating = 1) AS n_1, count_if(rating = 2) AS n_2, count_if(rating = 3) AS n_3,
       count_if(rating = 4) AS n_4, count_if(rating = 5) AS n_5,
       count_if(rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)) AS n_other, count_if(rating IS NULL) AS n_null
FROM ratings GROUP BY movie_id
"""


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation and exact median of each movie's ratings."""
    ratings = src.ratings(spark, data_dir).select("movie_id", "rating").filter(F.col("rating").isNotNull())
    moments = ratings.groupBy("movie_id").agg(F.count("rating").alias("n"), F.avg("rating").alias("mean"),
                                              F.stddev_samp("rating").alias("stddev"))
    medians = A.exact_median_by(ratings, "movie_id", "rating", "median")
    return moments.join(medians, "movie_id").select("movie_id", "n", "mean", "stddev", "median")


MOVIE_RATING_SPREAD_SQL = """
SELECT movie_id, count(rating) AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       quantile_cont(rating, 0.5) AS median
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def polarizing_movies(spark: SparkSession, data_dir: str, m: int = 20) -> DataFrame:
    """Share of one- and five-star ratings per movie with at least m non-NULL ratings."""
    r = F.col("rating")
    return src.ratings(spark, data_dir).filter(r.isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), (F.count_if(r.isin([1.0, 5.0])) / F.count(F.lit(1))).alias("share_extreme")) \
        .filter(F.col("n") >= m)


POLARIZING_MOVIES_SQL = """
SELECT movie_id, count(*) AS n, count_if(rating IN (1, 5)) / count(*) AS share_extreme
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 20
"""


def genre_average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating, rating volume and rated movies per genre token (catalogue movies only)."""
    sums = _per_movie_sums(src.ratings(spark, data_dir)).filter(F.col("_n") > 0)
    joined = J.lookup_join(sums, _movie_tokens(spark, data_dir), "movie_id")
    return joined.groupBy("genre").agg(F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"),
                                       (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


_MOVIE_TOKENS_SQL = """
movie_tokens AS (SELECT DISTINCT movie_id, genre FROM (
  SELECT movie_id, unnest(string_split(genres_raw, '|')) AS genre FROM movies WHERE genres_raw IS NOT NULL)
  WHERE genre <> '')
"""

GENRE_AVERAGE_RATINGS_SQL = "WITH " + _MOVIE_TOKENS_SQL + """
SELECT t.genre, count(*) AS n_ratings, count(DISTINCT r.movie_id) AS n_movies, avg(r.rating) AS avg_rating
FROM ratings r JOIN movie_tokens t USING (movie_id) WHERE r.rating IS NOT NULL GROUP BY t.genre
"""


def top_k_per_genre(spark: SparkSession, data_dir: str, k: int = 10, m: int = 20) -> DataFrame:
    """The k best-rated movies of every genre token among movies with at least m ratings."""
    means = A.average_by(src.ratings(spark, data_dir).select("movie_id", "rating"), "movie_id") \
        .filter(F.col("n_ratings") >= m)
    movies = src.movies(spark, data_dir).select("movie_id", "title")
    tokens = _movie_tokens(spark, data_dir)
    ranked = J.lookup_join(means, tokens, "movie_id") \
        .withColumn("rank", F.row_number().over(
            Window.partitionBy("genre").orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc()))) \
        .filter(F.col("rank") <= k)
    return ranked.join(movies, "movie_id") \
        .select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating", "n_ratings")


TOP_K_PER_GENRE_SQL = "WITH " + _MOVIE_TOKENS_SQL + """,
means AS (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings FROM ratings GROUP BY movie_id
          HAVING count(rating) >= 20)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, n_ratings FROM (
  SELECT t.genre, row_number() OVER (PARTITION BY t.genre ORDER BY a.avg_rating DESC, a.movie_id) AS rank,
         a.movie_id, m.title, a.avg_rating, a.n_ratings
  FROM means a JOIN movie_tokens t USING (movie_id) JOIN movies m USING (movie_id))
WHERE rank <= 10
"""


def _pair_sums(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, _n, _s: ratings reduced per (user, movie) before any join."""
    return A.deal_out(ratings.select("user_id", "movie_id", "rating").filter(F.col("rating").isNotNull()), "user_id", "movie_id") \
        .groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))


def gender_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: male and female mean ratings, their counts and the gap (male - female)."""
    classes = src.users(spark, data_dir).select("user_id", F.upper("gender").alias("g")) \
        .filter(F.col("g").isin("M", "F")).distinct()
    joined = _pair_sums(src.ratings(spark, data_dir)).join(classes, "user_id")
    m, f = F.col("g") == "M", F.col("g") == "F"
    per_movie = joined.groupBy("movie_id").agg(
        F.sum(F.when(m, F.col("_n"))).alias("n_male"), F.sum(F.when(m, F.col("_s"))).alias("_sm"),
        F.sum(F.when(f, F.col("_n"))).alias("n_female"), F.sum(F.when(f, F.col("_s"))).alias("_sf"))
    return per_movie.select(
        "movie_id", F.coalesce("n_male", F.lit(0)).alias("n_male"), (F.col("_sm") / F.col("n_male")).alias("avg_male"),
        F.coalesce("n_female", F.lit(0)).alias("n_female"), (F.col("_sf") / F.col("n_female")).alias("avg_female")) \
        .withColumn("gap", F.col("avg_male") - F.col("avg_female"))


GENDER_RATING_GAP_SQL = """
WITH c AS (SELECT DISTINCT user_id, upper(gender) AS g FROM users WHERE upper(gender) IN ('M', 'F'))
SELECT movie_id, count_if(g = 'M') AS n_male, avg(CASE WHEN g = 'M' THEN rating END) AS avg_male,
       count_if(g = 'F') AS n_female, avg(CASE WHEN g = 'F' THEN rating END) AS avg_female,
       avg(CASE WHEN g = 'M' THEN rating END) - avg(CASE WHEN g = 'F' THEN rating END) AS gap
FROM ratings JOIN c USING (user_id) WHERE rating IS NOT NULL GROUP BY movie_id
"""


def age_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per age bucket and genre token."""
    ages = src.users(spark, data_dir).select("user_id", "age").filter(F.col("age").isNotNull()).distinct()
    per_movie_age = _pair_sums(src.ratings(spark, data_dir)).join(ages, "user_id") \
        .groupBy("movie_id", "age").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    return J.lookup_join(per_movie_age, _movie_tokens(spark, data_dir), "movie_id") \
        .groupBy("age", "genre").agg(F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


AGE_GENRE_PREFERENCES_SQL = "WITH " + _MOVIE_TOKENS_SQL + """,
a AS (SELECT DISTINCT user_id, age FROM users WHERE age IS NOT NULL)
SELECT a.age, t.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN a USING (user_id) JOIN movie_tokens t USING (movie_id)
WHERE r.rating IS NOT NULL GROUP BY a.age, t.genre
"""


def _per_user(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"), F.count("rating").alias("_n"),
                                          F.sum("rating").alias("_s"))


def _activity_by(users: DataFrame, ratings: DataFrame, group: str) -> DataFrame:
    joined = users.join(_per_user(ratings), "user_id", "left")
    return joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


def occupation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, ratings rows and mean rating per occupation code (NULL is its own group)."""
    users = src.users(spark, data_dir).select("user_id", "occupation").distinct()
    return _activity_by(users, src.ratings(spark, data_dir), "occupation")


OCCUPATION_ACTIVITY_SQL = """
SELECT u.occupation, count(DISTINCT u.user_id) AS n_users, count(r.user_id) AS n_ratings,
       avg(r.rating) AS avg_rating
FROM (SELECT DISTINCT user_id, occupation FROM users) u LEFT JOIN ratings r USING (user_id)
GROUP BY u.occupation
"""


def zip_prefix_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per region: the first digit of the trimmed postal code, else 'other'."""
    first = F.substring(F.trim(F.col("zip")), 1, 1)
    region = F.when(first.rlike("^[0-9]$"), first).otherwise(F.lit("other"))
    users = src.users(spark, data_dir).select("user_id", region.alias("region")).distinct()
    return _activity_by(users, src.ratings(spark, data_dir), "region")


ZIP_PREFIX_ACTIVITY_SQL = """
SELECT u.region, count(DISTINCT u.user_id) AS n_users, count(r.user_id) AS n_ratings, avg(r.rating) AS avg_rating
FROM (SELECT DISTINCT user_id,
             CASE WHEN regexp_full_match(left(trim(zip, ' '), 1), '[0-9]') THEN left(trim(zip, ' '), 1)
                  ELSE 'other' END AS region FROM users) u
LEFT JOIN ratings r USING (user_id) GROUP BY u.region
"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id of ratings: rows, distinct movies, mean rating and first/last rating time."""
    return A.deal_out(src.ratings(spark, data_dir), "user_id", "movie_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"), TP.as_timestamp(F.min("ts")).alias("first_at"),
        TP.as_timestamp(F.max("ts")).alias("last_at"))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       make_timestamp(min(ts) * 1000000) AS first_at, make_timestamp(max(ts) * 1000000) AS last_at
FROM ratings GROUP BY user_id
"""


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows, active users and mean rating per UTC calendar month."""
    return src.ratings(spark, data_dir).filter(F.col("ts").isNotNull()) \
        .groupBy(TP.utc_month("ts").alias("month")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("avg_rating"))


MONTHLY_RATING_VOLUME_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1
"""


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, ratings and mean rating per release year parsed from titles (NULL year grouped)."""
    movies = src.movies(spark, data_dir).select("movie_id", TT.release_year("title").alias("year"))
    sums = _per_movie_sums(src.ratings(spark, data_dir))
    return movies.join(sums, "movie_id", "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("n_movies"), F.coalesce(F.sum("_n"), F.lit(0)).alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


RELEASE_YEAR_STATS_SQL = """
WITH m AS (SELECT movie_id, CASE WHEN regexp_matches(title, '\\(([0-9]{4})\\) *$')
                  THEN CAST(regexp_extract(title, '\\(([0-9]{4})\\) *$', 1) AS INTEGER) END AS year FROM movies),
s AS (SELECT movie_id, count(rating) AS n, sum(rating) AS s FROM ratings GROUP BY movie_id)
SELECT year, count(*) AS n_movies, coalesce(sum(n), 0) AS n_ratings, sum(s) / sum(n) AS avg_rating
FROM m LEFT JOIN s USING (movie_id) GROUP BY year
"""


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre token: ratings, mean rating and share of the user's catalogue ratings."""
    catalogue = src.movies(spark, data_dir).select("movie_id")
    pairs = J.matched_keys(_pair_sums(src.ratings(spark, data_dir)), catalogue, "movie_id")
    totals = pairs.groupBy("user_id").agg(F.sum("_n").alias("_total"))
    per_genre = J.lookup_join(pairs, _movie_tokens(spark, data_dir), "movie_id") \
        .groupBy("user_id", "genre").agg(F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("avg_rating"))
    return per_genre.join(totals, "user_id") \
        .select("user_id", "genre", "n_ratings", "avg_rating", (F.col("n_ratings") / F.col("_total")).alias("share"))


USER_GENRE_PROFILE_SQL = "WITH " + _MOVIE_TOKENS_SQL + """,
rated AS (SELECT r.user_id, r.movie_id, r.rating FROM ratings r WHERE r.rating IS NOT NULL
          AND r.movie_id IN (SELECT movie_id FROM movies)),
tot AS (SELECT user_id, count(*) AS n_user FROM rated GROUP BY user_id)
SELECT x.user_id, t.genre, count(*) AS n_ratings, avg(x.rating) AS avg_rating, count(*) / any_value(tot.n_user) AS share
FROM rated x JOIN movie_tokens t USING (movie_id) JOIN tot USING (user_id) GROUP BY x.user_id, t.genre
"""


def daily_rating_rolling(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Rows per UTC day and the trailing ``days``-day total (that day and the six before).

    Each day's count is sent to the ``days`` days whose total includes it and
    summed there: a distributed aggregate, not a calendar-wide window.
    """
    daily = src.ratings(spark, data_dir).filter(F.col("ts").isNotNull()) \
        .groupBy(TP.utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    spread = daily.select(F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day"),
                          F.col("n_rows").alias("_n")) \
        .groupBy("day").agg(F.sum("_n").alias("rolling_7d"))
    return daily.join(spread, "day").select("day", "n_rows", "rolling_7d")


DAILY_RATING_ROLLING_SQL = """
WITH d AS (SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS n_rows
           FROM ratings WHERE ts IS NOT NULL GROUP BY 1)
SELECT a.day, a.n_rows, sum(b.n_rows) AS rolling_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day GROUP BY a.day, a.n_rows
"""


def movie_time_to_ten_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: rows with a time, first rating time, tenth rating time and days between."""
    ratings = src.ratings(spark, data_dir).select("movie_id", "ts").filter(F.col("ts").isNotNull())
    first = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"))
    tenth = A.nth_smallest_by(ratings, "movie_id", "ts", 10, "tenth_ts")
    return first.join(tenth, "movie_id", "left") \
        .withColumn("days_to_ten", (F.col("tenth_ts") - F.col("first_ts")) / F.lit(86400.0)) \
        .select("movie_id", "n_rows", "first_ts", "tenth_ts", "days_to_ten")


MOVIE_TIME_TO_TEN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, min(ts) AS first_ts,
       CASE WHEN count(*) >= 10 THEN list_sort(list(ts))[10] END AS tenth_ts,
       (CASE WHEN count(*) >= 10 THEN list_sort(list(ts))[10] END - min(ts)) / 86400.0 AS days_to_ten
FROM ratings WHERE ts IS NOT NULL GROUP BY movie_id
"""


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who first rated in a month, how many rated in each later month."""
    active = src.ratings(spark, data_dir).filter(F.col("ts").isNotNull()) \
        .select("user_id", TP.utc_month("ts").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    return active.join(cohorts, "user_id") \
        .withColumn("months_since", (TP.month_index("month") - TP.month_index("cohort_month")).cast("int")) \
        .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("n_users"))


USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
           FROM ratings WHERE ts IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS n_users
FROM a JOIN c USING (user_id) GROUP BY 1, 2
"""


def movie_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per movie and UTC calendar year of rating."""
    return src.ratings(spark, data_dir).filter(F.col("ts").isNotNull() & F.col("rating").isNotNull()) \
        .groupBy("movie_id", TP.utc_year("ts").alias("year")) \
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


MOVIE_YEARLY_TREND_SQL = """
SELECT movie_id, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2
"""


def genre_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct tokens (a < b) carried by the same movie, and how many movies carry both.

    Pairs are formed inside each movie's own (short) token list, never across rows.
    """
    movies = src.movies(spark, data_dir).select("movie_id", "genres_raw")
    tokens = movies.select(F.array_sort(F.array_distinct(
        F.array_remove(F.split("genres_raw", "[|]", -1), ""))).alias("t"))
    a = tokens.select("t", F.explode("t").alias("genre_a"))
    pairs = a.select("genre_a", F.explode(F.filter("t", lambda x: x > F.col("genre_a"))).alias("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))


GENRE_CO_OCCURRENCE_SQL = "WITH " + _MOVIE_TOKENS_SQL + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM movie_tokens a JOIN movie_tokens b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""


def user_rating_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Rating sessions per user: bursts separated by more than ``gap`` seconds of silence."""
    ratings = src.ratings(spark, data_dir).select("user_id", "movie_id", "ts")
    return sessions(ratings, "user_id", "ts", gap, item="movie_id") \
        .select("user_id", "session_start", "session_end", "n_rows", F.col("n_items").alias("n_movies"))


USER_RATING_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT user_id, ts FROM ratings WHERE ts IS NOT NULL),
b AS (SELECT user_id, ts,
             CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS brk FROM t),
s AS (SELECT user_id, ts, sum(brk) OVER (PARTITION BY user_id ORDER BY ts) AS sid FROM b)
SELECT r.user_id, min(r.ts) AS session_start, max(r.ts) AS session_end, count(*) AS n_rows,
       count(DISTINCT r.movie_id) AS n_movies
FROM ratings r JOIN s USING (user_id, ts) GROUP BY r.user_id, s.sid
"""
