"""Parsing of raw ``::``-delimited delivery lines into typed columns.

A delivery line is one line of ``ratings.dat``, ``movies.dat`` or ``users.dat``
as received. The rules every reader applies:

* one trailing carriage return is dropped (files written on Windows);
* the line is split on the literal ``::``; empty fields are kept in place;
* integer fields may carry surrounding spaces and must fit a 64-bit integer
  (32-bit for age and occupation); decimal fields are digits with an optional
  fraction, also with surrounding spaces.

Everything is a built-in Spark expression, so parsing stays inside whole-stage
code generation and is pushed into the scan's task, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"

# \z is the very end; $ would also match before a carriage return.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(value) -> Column:
    """The line without one trailing carriage return."""
    v = col_(value)
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def split_fields(value) -> Column:
    """The line split on the literal '::', keeping empty fields (also trailing ones)."""
    return F.split(strip_one_cr(value), FIELD_SEPARATOR, -1)


def field(fields, n: int) -> Column:
    """Field ``n`` (1-based), NULL when the line is shorter."""
    return F.get(col_(fields), n - 1)


def is_integer_text(text) -> Column:
    """True when the text is a base-10 integer that fits 64 bits, spaces around allowed."""
    t = col_(text)
    return F.coalesce(t.rlike(_INTEGER) & F.trim(t).try_cast("bigint").isNotNull(), F.lit(False))


def is_int32_text(text) -> Column:
    t = col_(text)
    return F.coalesce(t.rlike(_INTEGER) & F.trim(t).try_cast("int").isNotNull(), F.lit(False))


def is_decimal_text(text) -> Column:
    """True when the text is a plain decimal number (e.g. ``4``, ``3.5``), spaces around allowed."""
    return F.coalesce(col_(text).rlike(_DECIMAL), F.lit(False))


def to_long(text) -> Column:
    """The integer value of the text, NULL when it is absent or not an integer."""
    t = col_(text)
    return F.when(is_integer_text(t), F.trim(t).try_cast("bigint"))


def to_int(text) -> Column:
    t = col_(text)
    return F.when(is_int32_text(t), F.trim(t).try_cast("int"))


def to_double(text) -> Column:
    t = col_(text)
    return F.when(is_decimal_text(t), F.trim(t).try_cast("double"))
