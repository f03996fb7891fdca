"""Release years inside titles such as ``Cold Street, The (1997)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank.functions.parsing import col_

# '(dddd)' at the very end, optionally followed by spaces; group 1 is what precedes
# the spaces in front of the group, group 2 the year.
_YEAR_AT_END = r"(?s)^(.*?) *\(([0-9]{4})\) *\z"
_WELL_FORMED = r"(?s)^(.*[^ ])? \([0-9]{4}\)\z"


def release_year(title) -> Column:
    """The year of a trailing '(dddd)' group, NULL without one."""
    t = col_(title)
    return F.when(t.rlike(_YEAR_AT_END), F.regexp_extract(t, _YEAR_AT_END, 2).cast("int"))


def base_title(title) -> Column:
    """The title without its year group, the spaces before it and trailing spaces."""
    t = col_(title)
    return F.when(t.rlike(_YEAR_AT_END), F.regexp_extract(t, _YEAR_AT_END, 1)) \
        .otherwise(F.regexp_replace(t, r" +\z", ""))


def has_well_formed_year(title) -> Column:
    """True when the title ends in exactly one space and '(dddd)'."""
    return F.coalesce(col_(title).rlike(_WELL_FORMED), F.lit(False))
