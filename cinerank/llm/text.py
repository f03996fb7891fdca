"""Small text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space and \x09 to \x0D.
SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def same(left: Column, right: Column) -> Column:
    """Equality in which null equals null, usable as a join key."""
    return left.eqNullSafe(right)

