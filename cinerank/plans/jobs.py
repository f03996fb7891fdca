"""The five batch jobs of the ratings service, end to end from the raw ``.dat`` delivery lines.

Each job reads the delivery table(s) of raw lines, parses them with the same
rules as the ``.dat`` files, keeps the intermediate table between its two stages
(as Parquet, which also cuts lineage), writes its text output in the
established line format into a folder that must not exist yet, and returns the
result rows. Counts of read and malformed lines are written as a report.

``strict=True`` (the default) fails the whole job on the first
malformed line and delivers nothing; ``strict=False`` skips and counts them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from cinerank.operators import aggregates as A
from cinerank.operators import filters as P
from cinerank.operators import joins as J
from cinerank.operators import ordering as O
from cinerank.plans.common import observation_dict, observe_lines, path_join, run_dir, write_report
from cinerank.sources import archive as src
from cinerank.sources import lines as L
from cinerank.sources.text import materialize, write_delimited, write_tsv


def _read(parsed: DataFrame, strict: bool) -> DataFrame:
    return L.strict(parsed) if strict else L.valid(parsed)


def parse_genre_argument(genres: str | Sequence[str]) -> list[str]:
    """A colon-separated genre argument such as ``'Comedy:Romance'`` (untrimmed)."""
    return genres.split(":") if isinstance(genres, str) else list(genres)


def top_rated_movies_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         strict: bool = True, k: int = 10) -> DataFrame:
    """Job 1: average every movie's ratings, then deliver the k highest means.

    Outputs: ``averages`` (Parquet, every movie), ``top`` (``movie<TAB>mean``),
    ``report`` (line counts). The sort runs only after averaging succeeded.
    """
    out = run_dir(spark, out_dir, "top-rated-movies-job")
    parsed, obs = observe_lines(L.parse_rating_lines(src.rating_lines(spark, data_dir).select("line_id", "value")),
                                "rating_lines")
    ratings = _read(parsed, strict)
    averages = materialize(A.average_by(ratings, "movie_id", count=None), path_join(out, "averages"))
    top = O.top_k(averages.select("movie_id", "avg_rating"), "avg_rating", k)
    write_tsv(top, path_join(out, "top"))
    write_report(spark, path_join(out, "report"), observation_dict(obs))
    return top


def top_rated_split_means_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              k: int = 10) -> DataFrame:
    """Job 1 as its combiner computes it: a movie's score is the unweighted mean of its
    per-delivery means (a delivery stands in for an input split). Malformed lines skipped."""
    out = run_dir(spark, out_dir, "top-rated-split-means-job")
    parsed, obs = observe_lines(L.parse_rating_lines(src.rating_lines(spark, data_dir)
                                                     .select("line_id", "drop_id", "value")), "rating_lines")
    scores = materialize(A.mean_of_means(L.valid(parsed), "movie_id", "drop_id"), path_join(out, "scores"))
    top = O.top_k(scores, "avg_rating", k)
    write_tsv(top, path_join(out, "top"))
    write_report(spark, path_join(out, "report"), observation_dict(obs))
    return top


def genre_counts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     strict: bool = True) -> DataFrame:
    """Job 2: count movie lines under each genre token; ``genre<TAB>count`` ordered by genre."""
    out = run_dir(spark, out_dir, "genre-counts-job")
    parsed, obs = observe_lines(L.parse_movie_lines(src.movie_lines(spark, data_dir).select("line_id", "value")),
                                "movie_lines")
    movies = _read(parsed, strict)
    counts = materialize(A.count_by(P.explode_tags(movies, "genres_raw", "genre"), "genre", "n_movies"), path_join(out, "rows")).orderBy("genre")
    write_tsv(counts, path_join(out, "counts"))
    write_report(spark, path_join(out, "report"), observation_dict(obs))
    return counts


def titles_with_genres_job(spark: SparkSession, data_dir: str, genres: str = "Comedy:Romance",
                           out_dir: str | None = None, strict: bool = True) -> DataFrame:
    """Job 3: titles of movie lines carrying every requested genre (ignoring case), ordered by title."""
    out = run_dir(spark, out_dir, "titles-with-genres-job")
    parsed, obs = observe_lines(L.parse_movie_lines(src.movie_lines(spark, data_dir).select("line_id", "value")),
                                "movie_lines")
    movies = _read(parsed, strict)
    titles = materialize(P.filter_all_tags(movies, "genres_raw", parse_genre_argument(genres)).select("title"), path_join(out, "rows")).orderBy("title")
    write_tsv(titles, path_join(out, "titles"))
    write_report(spark, path_join(out, "report"), observation_dict(obs))
    return titles


def titles_with_genres_as_written_job(spark: SparkSession, data_dir: str, genres: str = "Comedy:Romance",
                                      out_dir: str | None = None) -> DataFrame:
    """Job 3 with its coded predicate: a line also passes when it has more genres than requested."""
    out = run_dir(spark, out_dir, "titles-with-genres-as-written-job")
    parsed, obs = observe_lines(L.parse_movie_lines(src.movie_lines(spark, data_dir).select("line_id", "value")),
                                "movie_lines")
    titles = materialize(P.filter_all_tags_as_written(L.valid(parsed), "genres_raw", parse_genre_argument(genres)).select("title"),
                         path_join(out, "rows")).orderBy("title")
    write_tsv(titles, path_join(out, "titles"))
    write_report(spark, path_join(out, "report"), observation_dict(obs))
    return titles


def latest_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid movie lines, the last (highest line_id) per movie id: movie_id, line_id, title, genres_raw."""
    movies = L.valid(L.parse_movie_lines(src.movie_lines(spark, data_dir).select("line_id", "value")))
    return A.last_per_key(movies.select("movie_id", "line_id", "title", "genres_raw"), "movie_id", "line_id")


def latest_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user lines, the last per user id: user_id, line_id, gender, age, occupation, zip."""
    users = L.valid(L.parse_user_lines(src.user_lines(spark, data_dir).select("line_id", "value")))
    return A.last_per_key(users.select("user_id", "line_id", "gender", "age", "occupation", "zip"),
                          "user_id", "line_id")


def _stored_catalogue(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, Observation]:
    """The last valid line of every delivered movie, kept as a table, and the counts of read and malformed lines."""
    parsed, obs = observe_lines(L.parse_movie_lines(src.movie_lines(spark, data_dir).select("line_id", "value")), "movie_lines")
    last = A.last_per_key(L.valid(parsed).select("movie_id", "line_id", "title", "genres_raw"), "movie_id", "line_id")
    return materialize(last, path_join(out, "catalogue")), obs


def _write_counts(spark: SparkSession, out: str, **counts: Observation) -> None:
    """Report read and malformed lines of every input."""
    write_report(spark, path_join(out, "report"), {name: observation_dict(obs) for name, obs in counts.items()})


def _movie_averages_from_lines(spark: SparkSession, data_dir: str, out: str):
    parsed, obs = observe_lines(L.parse_rating_lines(src.rating_lines(spark, data_dir).select("line_id", "value")),
                                "rating_lines")
    averages = materialize(A.average_by(L.valid(parsed), "movie_id", count=None), path_join(out, "averages"))
    return averages, obs


def top_action_movies_job(spark: SparkSession, data_dir: str, genre: str = "Action", k: int = 10,
                          out_dir: str | None = None) -> DataFrame:
    """Job 4: the k best-rated movies carrying ``genre`` as a token, with title and genres.

    Averages are computed first and kept; the last line of each delivered movie
    is the catalogue; unrated movies never appear.
    """
    out = run_dir(spark, out_dir, "top-action-movies-job")
    averages, obs = _movie_averages_from_lines(spark, data_dir, out)
    catalogue, movie_obs = _stored_catalogue(spark, data_dir, out)
    movies = P.filter_tag(catalogue, "genres_raw", genre)
    joined = J.lookup_join(averages, movies, "movie_id").select("movie_id", "title", "genres_raw", "avg_rating")
    top = O.top_k(joined, "avg_rating", k)
    write_tsv(top, path_join(out, "top"))
    _write_counts(spark, out, rating_lines=obs, movie_lines=movie_obs)
    return top


def top_action_movies_as_written_job(spark: SparkSession, data_dir: str, needle: str = "Action",
                                     k: int = 10, unrated: float = 1.1,
                                     out_dir: str | None = None) -> DataFrame:
    """Job 4 as its files select it: substring match on ``title::genres``, and catalogue
    movies without ratings kept with the rating ``unrated`` (1.1)."""
    out = run_dir(spark, out_dir, "top-action-movies-as-written-job")
    averages, obs = _movie_averages_from_lines(spark, data_dir, out)
    catalogue, movie_obs = _stored_catalogue(spark, data_dir, out)
    movies = P.filter_contains(catalogue, ["title", "genres_raw"], needle)
    joined = J.lookup_join_with_default(movies, averages, "movie_id", {"avg_rating": float(unrated)}) \
        .select("movie_id", "title", "genres_raw", "avg_rating")
    top = O.top_k(joined, "avg_rating", k)
    write_tsv(top, path_join(out, "top"))
    _write_counts(spark, out, rating_lines=obs, movie_lines=movie_obs)
    return top


def male_rating_band_job(spark: SparkSession, data_dir: str, genres: str = "Action:Drama", gender: str = "M",
                         lo: float = 4.4, hi: float = 4.7, out_dir: str | None = None) -> DataFrame:
    """Job 5: movies of any requested genre whose mean rating among one gender's users is in [lo, hi].

    Stage 1 keeps the cohort's (movie_id, rating) pairs as a table (a semi join of
    rating lines to the users' last lines); stage 2 averages them, joins the
    catalogue's last lines and applies the band. Output lines are
    ``movie::title::genres::mean`` ordered by the movie id read as text.
    """
    out = run_dir(spark, out_dir, "male-rating-band-job")
    parsed, obs = observe_lines(L.parse_rating_lines(src.rating_lines(spark, data_dir).select("line_id", "value")),
                                "rating_lines")
    user_lines, user_obs = observe_lines(L.parse_user_lines(src.user_lines(spark, data_dir).select("line_id", "value")), "user_lines")
    users = materialize(A.last_per_key(L.valid(user_lines).select("user_id", "line_id", "gender"), "user_id", "line_id"), path_join(out, "users"))
    cohort = P.filter_equals_ignore_case(users, "gender", gender).select("user_id")
    pairs = materialize(J.cohort_semi_join(L.valid(parsed), cohort, "user_id").select("movie_id", "rating"),
                        path_join(out, "cohort_ratings"))
    means = P.filter_between(A.average_by(pairs, "movie_id", count=None), "avg_rating", lo, hi)
    catalogue, movie_obs = _stored_catalogue(spark, data_dir, out)
    movies = P.filter_any_tag(catalogue, "genres_raw", parse_genre_argument(genres))
    result = J.lookup_join(means, movies, "movie_id").select("movie_id", "title", "genres_raw", "avg_rating")
    result = O.sort_by_key(materialize(result, path_join(out, "rows")), "movie_id")
    write_delimited(result, path_join(out, "band"), "::")
    _write_counts(spark, out, rating_lines=obs, movie_lines=movie_obs, user_lines=user_obs)
    return result


# ---------------------------------------------------------------------------
# DuckDB SQL for the jobs' lenient results. The parsing rules are
# written once as common table expressions and combined per job.

def with_ctes(*ctes: str) -> str:
    """``WITH`` clause made of the named common table expressions."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


RATING_LINES_CTE = """
rl AS (
  SELECT line_id, drop_id, arrived_at, value,
         string_split(CASE WHEN suffix(value, chr(13)) THEN value[1:length(value)-1] ELSE value END, '::') AS f
  FROM rating_lines),
parsed AS (
  SELECT line_id, drop_id, arrived_at, value,
         len(f) >= 3 AND regexp_full_match(f[1], ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[2], ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[3], ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') AS is_valid,
         TRY_CAST(trim(f[1]) AS BIGINT) AS user_id, TRY_CAST(trim(f[2]) AS BIGINT) AS movie_id,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS rating,
         CASE WHEN regexp_full_match(coalesce(f[4], ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS ts
  FROM rl)
"""

MOVIE_LINES_CTE = """
ml AS (
  SELECT line_id, value,
         string_split(CASE WHEN suffix(value, chr(13)) THEN value[1:length(value)-1] ELSE value END, '::') AS f
  FROM movie_lines),
movie_parsed AS (
  SELECT line_id, len(f) >= 3 AND regexp_full_match(f[1], ' *[+-]?[0-9]+ *')
           AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL AND f[3] <> '' AS is_valid,
         TRY_CAST(trim(f[1]) AS BIGINT) AS movie_id, f[2] AS title, f[3] AS genres_raw
  FROM ml),
movie_valid AS (SELECT * FROM movie_parsed WHERE is_valid),
movie_last AS (SELECT movie_id, line_id, title, genres_raw FROM movie_valid
               QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)
"""

USER_LINES_CTE = """
ul AS (
  SELECT line_id,
         string_split(CASE WHEN suffix(value, chr(13)) THEN value[1:length(value)-1] ELSE value END, '::') AS f
  FROM user_lines),
user_parsed AS (
  SELECT line_id, len(f) >= 2 AND regexp_full_match(f[1], ' *[+-]?[0-9]+ *')
           AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL AS is_valid,
         TRY_CAST(trim(f[1]) AS BIGINT) AS user_id, f[2] AS gender,
         CASE WHEN regexp_full_match(coalesce(f[3], ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(coalesce(f[4], ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[4]) AS INTEGER) END
           AS occupation,
         f[5] AS zip
  FROM ul),
user_valid AS (SELECT * FROM user_parsed WHERE is_valid),
user_last AS (SELECT user_id, line_id, gender, age, occupation, zip FROM user_valid
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1)
"""

TOP_RATED_MOVIES_JOB_SQL = with_ctes(RATING_LINES_CTE) + """
SELECT movie_id, avg(rating) AS avg_rating FROM parsed WHERE is_valid
GROUP BY movie_id ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

TOP_RATED_SPLIT_MEANS_JOB_SQL = with_ctes(RATING_LINES_CTE) + """
SELECT movie_id, avg(m) AS avg_rating FROM (
  SELECT movie_id, drop_id, avg(rating) AS m FROM parsed WHERE is_valid GROUP BY movie_id, drop_id)
GROUP BY movie_id ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

GENRE_COUNTS_JOB_SQL = with_ctes(MOVIE_LINES_CTE) + """
SELECT genre, count(*) AS n_movies
FROM (SELECT unnest(string_split(genres_raw, '|')) AS genre FROM movie_valid) WHERE genre <> ''
GROUP BY genre
"""

TITLES_WITH_GENRES_JOB_SQL = with_ctes(MOVIE_LINES_CTE) + """
SELECT title FROM movie_valid
WHERE list_has_all(string_split(lower(genres_raw), '|'), ['comedy', 'romance'])
"""

TITLES_WITH_GENRES_AS_WRITTEN_JOB_SQL = with_ctes(MOVIE_LINES_CTE) + """
SELECT title FROM movie_valid
WHERE list_has_all(string_split(lower(genres_raw), '|'), ['comedy', 'romance'])
   OR (CASE WHEN rtrim(genres_raw, '|') = '' THEN 0 ELSE len(string_split(rtrim(genres_raw, '|'), '|')) END) > 2
"""

TOP_ACTION_MOVIES_JOB_SQL = with_ctes(RATING_LINES_CTE, MOVIE_LINES_CTE) + """
SELECT m.movie_id, m.title, m.genres_raw, a.avg_rating
FROM movie_last m JOIN (SELECT movie_id, avg(rating) AS avg_rating FROM parsed WHERE is_valid GROUP BY movie_id) a
USING (movie_id)
WHERE list_contains(string_split(m.genres_raw, '|'), 'Action')
ORDER BY a.avg_rating DESC, m.movie_id LIMIT 10
"""

TOP_ACTION_MOVIES_AS_WRITTEN_JOB_SQL = with_ctes(RATING_LINES_CTE, MOVIE_LINES_CTE) + """
SELECT m.movie_id, m.title, m.genres_raw, coalesce(a.avg_rating, 1.1) AS avg_rating
FROM movie_last m LEFT JOIN (SELECT movie_id, avg(rating) AS avg_rating FROM parsed WHERE is_valid
                             GROUP BY movie_id) a USING (movie_id)
WHERE contains(m.title || '::' || m.genres_raw, 'Action')
ORDER BY avg_rating DESC, m.movie_id LIMIT 10
"""

MALE_RATING_BAND_JOB_SQL = with_ctes(RATING_LINES_CTE, MOVIE_LINES_CTE, USER_LINES_CTE) + """
SELECT m.movie_id, m.title, m.genres_raw, a.avg_rating
FROM movie_last m JOIN (
  SELECT movie_id, avg(rating) AS avg_rating FROM parsed
  WHERE is_valid AND user_id IN (SELECT user_id FROM user_last WHERE lower(gender) = 'm')
  GROUP BY movie_id) a USING (movie_id)
WHERE list_has_any(string_split(m.genres_raw, '|'), ['Action', 'Drama']) AND a.avg_rating BETWEEN 4.4 AND 4.7
"""
