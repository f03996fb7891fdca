"""Reports about the order of events: what was known before, what changed, who was active at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import timeparts as TP
from cinerank.operators.aggregates import deal_out
from cinerank.operators.history import as_of_join, with_prior_mean
from cinerank.operators.intervals import daily_peaks
from cinerank.operators.ordering import position_in_group
from cinerank.operators.sessions import sessions
from cinerank.plans.jobs import RATING_LINES_CTE, with_ctes
from cinerank.sources import archive as src
from cinerank.sources import lines as L


def ratings_with_prior_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with the number and mean of its user's and its movie's earlier ratings.

    Shows what a predictor could have known just before the rating was made: ratings of the same
    second or later never count. Ratings without value or time are left out.
    """
    ratings = src.ratings(spark, data_dir).select("user_id", "movie_id", "rating", "ts").where("rating IS NOT NULL AND ts IS NOT NULL")
    return with_prior_mean(with_prior_mean(ratings, "user_id", "ts", "rating", "user_n", "user_avg"),
                           "movie_id", "ts", "rating", "movie_n", "movie_avg")


RATINGS_WITH_PRIOR_MEANS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, movie_id, rating, ts, count(*) OVER u AS user_n, avg(rating) OVER u AS user_avg,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_avg
FROM r
WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def delivered_ratings_asof_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid delivered rating beside the archive rating of the same user and movie that was in force just before it."""
    lines = L.valid(L.parse_rating_lines(src.rating_lines(spark, data_dir).select("line_id", "value"))) \
        .select("line_id", "user_id", "movie_id", "rating", "ts")
    return as_of_join(lines, src.ratings(spark, data_dir), ["user_id", "movie_id"], "ts", "rating")


DELIVERED_RATINGS_ASOF_ARCHIVE_SQL = with_ctes(RATING_LINES_CTE) + """,
known AS (SELECT user_id, movie_id, ts AS at, max(rating) AS value FROM ratings
          WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, movie_id, ts)
SELECT p.line_id, p.user_id, p.movie_id, p.rating, p.ts, k.value AS previous_rating, k.at AS previous_ts
FROM (SELECT * FROM parsed WHERE is_valid) p
ASOF LEFT JOIN known k ON p.user_id = k.user_id AND p.movie_id = k.movie_id AND p.ts > k.at
"""


def concurrent_raters_per_day(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Per UTC day: rating sessions, the most users with a session in the same second, and the first such second.

    A session ends after more than ``gap`` seconds of silence and covers every second from its
    first to its last rating; one across midnight counts on every day it touches.
    """
    # A user's sessions never overlap, so open sessions are active users.
    per_user = sessions(src.ratings(spark, data_dir).select("user_id", "ts"), "user_id", "ts", gap)
    return daily_peaks(per_user, "session_start", "session_end").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("n_intervals").alias("n_sessions"),
        F.col("peak").alias("peak_users"), "peak_at")


CONCURRENT_RATERS_PER_DAY_SQL = """
WITH breaks AS (SELECT user_id, ts, CASE WHEN ts - lag(ts) OVER w > 1800 OR lag(ts) OVER w IS NULL THEN 1 ELSE 0 END AS new
                FROM (SELECT DISTINCT user_id, ts FROM ratings WHERE ts IS NOT NULL) WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT user_id, ts, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM breaks),
s AS (SELECT min(ts) AS a, max(ts) AS b FROM numbered GROUP BY user_id, s),
parts AS (SELECT d, greatest(a, d * 86400) AS a, least(b, d * 86400 + 86399) AS b
          FROM (SELECT a, b, unnest(range(a // 86400, b // 86400 + 1)) AS d FROM s)),
at_start AS (SELECT x.d, x.a, count(*) AS n FROM (SELECT DISTINCT d, a FROM parts) x
             JOIN parts p ON p.d = x.d AND p.a <= x.a AND p.b >= x.a GROUP BY x.d, x.a)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, (SELECT count(*) FROM parts p WHERE p.d = t.d) AS n_sessions,
       max(n) AS peak_users, arg_min(a, (-n, a)) AS peak_at
FROM at_start t GROUP BY d
"""


def users_per_month(ratings: DataFrame) -> DataFrame:
    """month, movie_id, n_users: distinct users with a row for the movie in each UTC month."""
    rated = ratings.where("ts IS NOT NULL").select(TP.utc_month("ts").alias("month"), "movie_id", "user_id")
    return deal_out(rated, "month", "movie_id", "user_id").groupBy("month", "movie_id").agg(F.count_distinct("user_id").alias("n_users"))


def monthly_movie_chart(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` movies that most users rated, with their place in the month before.

    All movies of a month are placed, ties by ``movie_id``, so a climber's earlier place is known
    however low it was; NULL if nobody rated it in that month.
    """
    counts = users_per_month(src.ratings(spark, data_dir))
    places = position_in_group(counts, "month", [F.desc("n_users"), F.col("movie_id")]).checkpoint()
    before = places.select(F.add_months("month", 1).alias("month"), "movie_id", F.col("position").alias("previous_position"))
    titles = src.movies(spark, data_dir).select("movie_id", "title")
    return places.where(F.col("position") <= k).join(before, ["month", "movie_id"], "left").join(titles, "movie_id", "left") \
        .select("month", "position", "movie_id", "title", "n_users", "previous_position")


MONTHLY_MOVIE_CHART_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, movie_id, count(DISTINCT user_id) AS n_users
           FROM ratings WHERE ts IS NOT NULL GROUP BY ALL),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY n_users DESC, movie_id) AS INTEGER) AS position FROM c)
SELECT p.month, p.position, p.movie_id, m.title, p.n_users, b.position AS previous_position
FROM p LEFT JOIN p b ON b.movie_id = p.movie_id AND b.month + INTERVAL 1 MONTH = p.month LEFT JOIN movies m ON m.movie_id = p.movie_id
WHERE p.position <= 10
"""
