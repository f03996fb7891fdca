"""Typed views of the raw delivery lines (``ratings.dat``, ``movies.dat``, ``users.dat``).

Each ``parse_*`` function adds the typed fields plus two columns, ``is_valid`` and
``reason`` (NULL for valid lines), and keeps every input column, so one scan
feeds the clean table, the quarantine and the counts. ``valid_*`` keeps the good
lines (lenient read); ``strict`` turns the first bad line into a job failure
that names it, so nothing is delivered from a bad file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions import parsing as P
from cinerank.functions.tags import tokens

RATING_FIELDS = ("user_id", "movie_id", "rating", "ts")
MOVIE_FIELDS = ("movie_id", "title", "genres_raw")
USER_FIELDS = ("user_id", "gender", "age", "occupation", "zip")


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    expr = None
    for ok, message in reversed(checks):
        expr = F.when(~ok, F.lit(message)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def _split(lines: DataFrame, value: str) -> DataFrame:
    """Split once into ``_f``; every check below reads that column instead of re-splitting."""
    return lines.withColumn("_f", P.split_fields(value))


def _blank() -> Column:
    return (F.size("_f") == 1) & (F.trim(P.field("_f", 1)) == "")


def parse_rating_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``user::movie::rating[::ts[::...]]`` lines with typed fields.

    Valid: at least three fields, integer user and movie ids, a decimal rating.
    ``ts`` is field 4 as an integer, NULL when absent or not an integer.
    """
    reason = _first_failure(
        (~_blank(), "blank line"),
        (F.size("_f") >= 3, "fewer than three fields"),
        (P.is_integer_text(P.field("_f", 1)), "user id is not an integer"),
        (P.is_integer_text(P.field("_f", 2)), "movie id is not an integer"),
        (P.is_decimal_text(P.field("_f", 3)), "rating is not a number"),
    )
    return (_split(lines, value)
            .withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull())
            .withColumn("user_id", P.to_long(P.field("_f", 1)))
            .withColumn("movie_id", P.to_long(P.field("_f", 2)))
            .withColumn("rating", P.to_double(P.field("_f", 3)))
            .withColumn("ts", P.to_long(P.field("_f", 4)))
            .drop("_f"))


def parse_movie_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``movie::title::genres`` lines. Valid: three or more fields, integer id, non-empty genres."""
    reason = _first_failure(
        (~_blank(), "blank line"),
        (F.size("_f") >= 3, "fewer than three fields"),
        (P.is_integer_text(P.field("_f", 1)), "movie id is not an integer"),
        (P.field("_f", 3) != "", "empty genre list"),
    )
    return (_split(lines, value)
            .withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull())
            .withColumn("movie_id", P.to_long(P.field("_f", 1)))
            .withColumn("title", P.field("_f", 2))
            .withColumn("genres_raw", P.field("_f", 3))
            .drop("_f"))


def parse_user_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``user::gender::age::occupation::zip`` lines. Valid: two or more fields and an integer id."""
    reason = _first_failure(
        (~_blank(), "blank line"),
        (F.size("_f") >= 2, "fewer than two fields"),
        (P.is_integer_text(P.field("_f", 1)), "user id is not an integer"),
    )
    return (_split(lines, value)
            .withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull())
            .withColumn("user_id", P.to_long(P.field("_f", 1)))
            .withColumn("gender", P.field("_f", 2))
            .withColumn("age", P.to_int(P.field("_f", 3)))
            .withColumn("occupation", P.to_int(P.field("_f", 4)))
            .withColumn("zip", P.field("_f", 5))
            .drop("_f"))


def valid(parsed: DataFrame) -> DataFrame:
    """Lenient read: only the valid lines."""
    return parsed.filter(F.col("is_valid"))


def malformed(parsed: DataFrame) -> DataFrame:
    """The quarantine: only the malformed lines, with their reason."""
    return parsed.filter(~F.col("is_valid"))


def strict(parsed: DataFrame, line_id: str = "line_id") -> DataFrame:
    """Strict read: raises an error that names the first malformed line, before any row is delivered."""
    bad = malformed(parsed).select(line_id, "reason").orderBy(line_id).first()
    if bad:
        raise ValueError(f"malformed line {bad[line_id]}: {bad['reason']}")
    return valid(parsed)


def with_genres(movies: DataFrame, raw: str = "genres_raw") -> DataFrame:
    """Add ``genres``: the non-empty tokens of the list, in order, repeats kept."""
    return movies.withColumn("genres", tokens(raw))


def rating_lines_table(rating_lines: DataFrame) -> DataFrame:
    """Valid rating lines as typed rows: line_id, drop_id, user_id, movie_id, rating, ts."""
    return valid(parse_rating_lines(rating_lines)).select(
        "line_id", "drop_id", "user_id", "movie_id", "rating", "ts")


def movie_lines_table(movie_lines: DataFrame) -> DataFrame:
    """Valid movie lines: line_id, movie_id, title, genres_raw, genres."""
    return with_genres(valid(parse_movie_lines(movie_lines))).select(
        "line_id", "movie_id", "title", "genres_raw", "genres")


def user_lines_table(user_lines: DataFrame) -> DataFrame:
    """Valid user lines: line_id, user_id, gender, age, occupation, zip."""
    return valid(parse_user_lines(user_lines)).select(
        "line_id", "user_id", "gender", "age", "occupation", "zip")
