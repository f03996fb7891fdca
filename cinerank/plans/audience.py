"""Who likes what: subtotals over demographics and genres, and first recommendations for new users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions import timeparts as TP
from cinerank.functions.tags import distinct_tokens
from cinerank.operators import joins as J
from cinerank.operators.aggregates import deal_out
from cinerank.plans.jobs import USER_LINES_CTE, latest_user_lines, with_ctes
from cinerank.sources import archive as src


def _known_gender(gender: str) -> Column:
    """``M`` or ``F`` whatever the case, else NULL."""
    return F.when(F.upper(gender).isin("M", "F"), F.upper(gender))


def _archive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, gender (M, F or NULL) and age, once per user."""
    return src.users(spark, data_dir).select("user_id", _known_gender("gender").alias("gender"), "age").dropDuplicates(["user_id"])


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users and mean rating per gender, age and genre, with all subtotals and the grand total.

    ``level`` is 4 when gender is totalled, plus 2 for age, plus 1 for genre. A rating counts
    once for each genre of its movie, and once where genres are totalled. Unknown gender
    or age is a group of its own (NULL).
    """
    ratings = deal_out(src.ratings(spark, data_dir).select("user_id", "movie_id", "rating").where("rating IS NOT NULL"), "user_id", "movie_id") \
        .groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    genres = src.movies(spark, data_dir).select("movie_id", distinct_tokens("genres_raw").alias("genres"))
    # The last entry of each list stands for the total over genres.
    entries = F.concat(F.transform("genres", lambda g: F.struct(g.alias("genre"), F.lit(0).alias("totalled"))),
                       F.array(F.struct(F.lit(None).cast("string").alias("genre"), F.lit(1).alias("totalled"))))
    rated = ratings.join(genres.select("movie_id", F.explode(entries).alias("entry")), "movie_id")
    # One row per user and genre: from here on, counting rows counts distinct users.
    per_user = rated.groupBy("user_id", "entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total")) \
        .join(_archive_users(spark, data_dir), "user_id").select("gender", "age", "entry", "n", "total") \
        .groupBy("gender", "age", "entry").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("users"), F.sum("total").alias("total"))
    sets = [["gender", "age", "entry"], ["gender", "entry"], ["age", "entry"], ["entry"]]
    return per_user.groupingSets([[F.col(c) for c in names] for names in sets], "gender", "age", "entry").agg(
        (4 * F.grouping("gender") + 2 * F.grouping("age")).alias("_level"), F.sum("n").alias("n_ratings"),
        F.sum("users").alias("n_users"), (F.sum("total") / F.sum("n")).alias("avg_rating")) \
        .select((F.col("_level") + F.col("entry.totalled")).cast("int").alias("level"), "gender", "age", "entry.genre",
                "n_ratings", "n_users", "avg_rating")


AUDIENCE_CUBE_SQL = """
WITH u AS (SELECT DISTINCT user_id, CASE WHEN upper(gender) IN ('M', 'F') THEN upper(gender) END AS gender, age FROM users),
m AS (SELECT movie_id, list_distinct(list_filter(string_split(coalesce(genres_raw, ''), '|'), lambda x: x <> '')) AS genres FROM movies),
r AS (SELECT r.rating, r.user_id, u.gender, u.age, m.genres FROM ratings r JOIN u USING (user_id) JOIN m USING (movie_id) WHERE r.rating IS NOT NULL),
g AS (SELECT rating, user_id, gender, age, unnest(genres) AS genre FROM r)
SELECT CAST(4 * grouping(gender) + 2 * grouping(age) AS INTEGER) AS level, gender, age, genre, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM g GROUP BY GROUPING SETS ((gender, age, genre), (gender, genre), (age, genre), (genre))
UNION ALL
SELECT CAST(4 * grouping(gender) + 2 * grouping(age) + 1 AS INTEGER), gender, age, NULL, count(*), count(DISTINCT user_id), avg(rating)
FROM r GROUP BY GROUPING SETS ((gender, age), (gender), (age), ()) HAVING count(*) > 0
"""


def _best_lists(means: DataFrame, titles: DataFrame, groups: list[str], k: int, m: int) -> DataFrame:
    """Per group, its ``k`` best-rated catalogue movies with at least ``m`` ratings, as one list."""
    ranked = means.where(F.col("n") >= m).withColumn("avg_rating", F.col("total") / F.col("n")).join(titles, "movie_id")
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("avg_rating"), "movie_id"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= k).groupBy(*groups) \
        .agg(F.array_sort(F.collect_list(F.struct("rank", "movie_id", "title", "avg_rating"))).alias("movies"))


def new_user_recommendations(spark: SparkSession, data_dir: str, k: int = 10, m: int = 20) -> DataFrame:
    """The ``k`` movies that archive users of the same gender and age like best, for every newly delivered user.

    Users whose gender or age is unknown, or whose group has no movie with ``m`` ratings, get
    the general list; ``basis`` says which it was.
    """
    ratings = deal_out(src.ratings(spark, data_dir).select("user_id", "movie_id", "rating").where("rating IS NOT NULL"), "user_id", "movie_id") \
        .groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    titles = src.movies(spark, data_dir).select("movie_id", "title")
    known = _archive_users(spark, data_dir)
    by_group = ratings.join(known.where("gender IS NOT NULL AND age IS NOT NULL"), "user_id").groupBy("gender", "age", "movie_id").agg(*sums)
    lists = _best_lists(by_group, titles, ["gender", "age"], k, m).withColumnRenamed("movies", "own")
    general = _best_lists(ratings.groupBy("movie_id").agg(*sums).withColumn("all", F.lit(1)), titles, ["all"], k, m).select("all", F.col("movies").alias("general"))
    new = J.unmatched_keys(latest_user_lines(spark, data_dir).select("user_id", _known_gender("gender").alias("gender"), "age"), known, "user_id")
    # Lists are few and short; joined whole, so a large group of new users is never gathered in one task.
    chosen = new.join(lists, ["gender", "age"], "left").withColumn("all", F.lit(1)).join(F.broadcast(general), "all", "left")
    return chosen.select("user_id", F.explode(F.coalesce("own", "general")).alias("movie"),
                         F.when(F.col("own").isNotNull(), "group").otherwise("general").alias("basis")) \
        .select("user_id", "movie.rank", "movie.movie_id", "movie.title", "movie.avg_rating", "basis")


NEW_USER_RECOMMENDATIONS_SQL = with_ctes(USER_LINES_CTE) + """,
u AS (SELECT DISTINCT user_id, upper(gender) AS gender, age FROM users),
r AS (SELECT r.* FROM ratings r JOIN movies USING (movie_id) WHERE rating IS NOT NULL),
g AS (SELECT gender, age, movie_id, avg(rating) AS avg_rating FROM r JOIN u USING (user_id)
      WHERE gender IN ('M', 'F') AND age IS NOT NULL GROUP BY ALL HAVING count(*) >= 20),
own AS (SELECT *, row_number() OVER (PARTITION BY gender, age ORDER BY avg_rating DESC, movie_id) AS rank FROM g QUALIFY rank <= 10),
a AS (SELECT movie_id, avg(rating) AS avg_rating FROM r GROUP BY ALL HAVING count(*) >= 20),
general AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rank FROM a QUALIFY rank <= 10),
new AS (SELECT user_id, upper(gender) AS gender, age FROM user_last WHERE user_id NOT IN (SELECT user_id FROM users)),
chosen AS (SELECT user_id, o.rank, o.movie_id, o.avg_rating, 'group' AS basis FROM new JOIN own o USING (gender, age)
           UNION ALL
           SELECT user_id, o.rank, o.movie_id, o.avg_rating, 'general' FROM new CROSS JOIN general o
           WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.gender = new.gender AND own.age = new.age))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, basis FROM chosen JOIN movies USING (movie_id)
"""


def genre_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per genre and calendar year of rating; a movie's repeated genre counts once."""
    per_movie = src.ratings(spark, data_dir).where("rating IS NOT NULL AND ts IS NOT NULL") \
        .groupBy("movie_id", TP.utc_year("ts").alias("year")).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    genres = src.movies(spark, data_dir).select("movie_id", F.explode(distinct_tokens("genres_raw")).alias("genre"))
    return per_movie.join(genres, "movie_id").groupBy("genre", "year") \
        .agg(F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating"))


GENRE_TREND_BY_YEAR_SQL = """
SELECT genre, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings JOIN (SELECT movie_id, unnest(list_distinct(list_filter(string_split(genres_raw, '|'), lambda x: x <> ''))) AS genre FROM movies)
USING (movie_id) WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""
