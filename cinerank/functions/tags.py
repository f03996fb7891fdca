"""Genre tokens: the ``|``-separated multi-valued field of the catalogue.

A movie's tokens are the non-empty pieces of ``genres_raw`` split on ``|``,
untrimmed and with case kept; a NULL list has no tokens. Matching helpers use
array functions that run in generated code (``array_contains``,
``arrays_overlap``, ``array_intersect``) rather than lambda-based ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank.functions.parsing import col_

TAG_SEPARATOR_PATTERN = "[|]"

# The eighteen documented genres of the catalogue.
KNOWN_GENRES = (
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama",
    "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War",
    "Western",
)

def _empty() -> Column:
    return F.array().cast("array<string>")


def string_array(values: Iterable[str]) -> Column:
    """A literal ``array<string>`` (works for an empty list too)."""
    values = list(values)
    if not values:
        return _empty()
    return F.array(*[F.lit(v) for v in values])


def tokens(raw) -> Column:
    """Non-empty pieces of the list, in order, repeats kept; empty array for NULL."""
    return F.coalesce(F.array_remove(F.split(col_(raw), TAG_SEPARATOR_PATTERN, -1), ""), _empty())


def distinct_tokens(raw) -> Column:
    """Tokens with repeats removed (first occurrence order)."""
    return F.array_distinct(tokens(raw))


def piece_count_java_style(raw) -> Column:
    """Pieces of the list with only the trailing empty ones dropped, as Java's split counts them."""
    trimmed = F.regexp_replace(col_(raw), r"\|+\z", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, TAG_SEPARATOR_PATTERN, -1)))


def has_tag(raw, tag: str) -> Column:
    """Whole-token, case-sensitive membership."""
    return F.array_contains(tokens(raw), tag)


def has_any_tag(raw, wanted: Iterable[str]) -> Column:
    """At least one token equals one of ``wanted`` exactly (case-sensitive)."""
    wanted = list(dict.fromkeys(wanted))
    if not wanted:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(tokens(raw), string_array(wanted)), F.lit(False))


def has_all_tags_ignore_case(raw, wanted: Iterable[str]) -> Column:
    """Every ``wanted`` genre equals some token ignoring case; extra tokens allowed.

    An empty ``wanted`` matches every row.
    """
    lowered = list(dict.fromkeys(w.lower() for w in wanted))
    if not lowered:
        return F.lit(True)
    have = F.array_distinct(tokens(F.lower(col_(raw))))
    return F.size(F.array_intersect(have, string_array(lowered))) == len(lowered)
