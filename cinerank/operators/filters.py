"""Projections, tag filters and predicates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import tags as T


def project(df: DataFrame, columns: Iterable[str] | Mapping[str, str]) -> DataFrame:
    """Keep, reorder and cast fields: a list of names, or ``{name: spark_type}``."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])
    return df.select(*columns)


def explode_tags(df: DataFrame, col: str = "genres_raw", out: str = "genre",
                 position: str | None = None) -> DataFrame:
    """One row per token occurrence; empty pieces skipped, repeats kept, nothing trimmed.

    ``position`` (1-based, counting non-empty pieces only) is added when named.
    """
    if position:
        return df.select("*", F.posexplode(T.tokens(col)).alias("_pos", out)) \
            .withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.withColumn(out, F.explode(T.tokens(col)))


def explode_distinct_tags(df: DataFrame, col: str = "genres_raw", out: str = "genre") -> DataFrame:
    """One row per distinct token of each row (a repeated token counts once)."""
    return df.withColumn(out, F.explode(T.distinct_tokens(col)))


def filter_all_tags(df: DataFrame, col: str, wanted: Iterable[str]) -> DataFrame:
    """Rows holding every wanted tag: whole token, any order, case-insensitive."""
    return df.filter(T.has_all_tags_ignore_case(col, wanted))


def filter_all_tags_as_written(df: DataFrame, col: str, wanted: Iterable[str]) -> DataFrame:
    """The all-tags filter, or the row has more pieces than tags were requested.

    Pieces are counted the way Java's ``split`` does: trailing empty pieces drop.
    """
    wanted = list(wanted)
    return df.filter(T.has_all_tags_ignore_case(col, wanted)
                     | (F.coalesce(T.piece_count_java_style(col), F.lit(0)) > len(wanted)))


def filter_any_tag(df: DataFrame, col: str, wanted: Iterable[str]) -> DataFrame:
    """Rows holding at least one wanted tag: whole token, case-sensitive."""
    return df.filter(T.has_any_tag(col, wanted))


def filter_tag(df: DataFrame, col: str, tag: str) -> DataFrame:
    """Rows holding one tag as a whole token, case-sensitive."""
    return df.filter(T.has_tag(col, tag))


def contains_text(cols: Iterable[str], needle: str, sep: str = "::"):
    """The ``sep``-joined text of ``cols`` (NULL read as '') contains ``needle``, case-sensitive."""
    joined = F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    return joined.contains(needle)


def filter_contains(df: DataFrame, cols: Iterable[str], needle: str, sep: str = "::") -> DataFrame:
    """Case-sensitive substring search across several text columns joined by ``sep``."""
    return df.filter(contains_text(cols, needle, sep))


def filter_equals_ignore_case(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose column equals ``value`` ignoring case, untrimmed; NULL never matches."""
    return df.filter(F.lower(F.col(col)) == F.lit(value.lower()))


def filter_between(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Closed range on the unrounded value: ``lo <= col <= hi``."""
    return df.filter(F.col(col).between(lo, hi))
