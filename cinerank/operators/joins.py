"""Equi-joins: lookups, cohort semi joins, fused join-and-average, and misses.

Broadcasting is used only for a side whose size has been checked. The check is a
bounded count (``limit(n + 1).count()``); beyond the bound the join is left to a
shuffle join, which adaptive execution may still turn into a broadcast at run
time or split on skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side that may be shipped to every executor. A catalogue row
# (id, title, genres) is a few hundred bytes, so this stays well under 1 GiB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _keys(on) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when its row count is within ``max_rows``, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def _maybe_broadcast(side: DataFrame, broadcast: bool | None, max_rows: int) -> DataFrame:
    if broadcast is None:
        return side  # leave the choice to the optimizer and adaptive execution
    if broadcast:
        return broadcast_if_small(side, max_rows)
    return side


def lookup_join(df: DataFrame, lookup: DataFrame, on, broadcast: bool | None = None,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner equi-join of facts to a lookup table; a miss is dropped.

    ``broadcast=True`` ships the lookup side when it passes the size check.
    """
    return df.join(_maybe_broadcast(lookup, broadcast, max_broadcast_rows), _keys(on), "inner")


def lookup_join_with_default(df: DataFrame, lookup: DataFrame, on, defaults: Mapping[str, object],
                             broadcast: bool | None = None,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left outer join that fills the lookup's columns with ``defaults`` on a miss.

    The broadcast side of a left join must be the right one (the lookup).
    """
    joined = df.join(_maybe_broadcast(lookup, broadcast, max_broadcast_rows), _keys(on), "left")
    for name, value in defaults.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return joined


def cohort_semi_join(facts: DataFrame, cohort: DataFrame, on) -> DataFrame:
    """Facts whose key is in the cohort; the cohort adds no columns and never fans out."""
    return facts.join(cohort.select(*_keys(on)), _keys(on), "left_semi").select(*facts.columns)


def join_group_average(dim: DataFrame, facts: DataFrame, on, value: str, out: str = "avg_rating",
                       count: str | None = "n_ratings", default: float | None = 0.0) -> DataFrame:
    """Every dimension row with the mean of its facts' ``value`` (``default`` when none).

    The facts are aggregated before the join, so each key meets the dimension once
    and hot keys are reduced map-side.
    """
    keys = _keys(on)
    aggs = [F.avg(value).alias(out)]
    if count:
        aggs.append(F.count(value).alias(count))
    per_key = facts.groupBy(*keys).agg(*aggs)
    joined = dim.join(per_key, keys, "left")
    if default is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(float(default))))
    if count:
        joined = joined.withColumn(count, F.coalesce(F.col(count), F.lit(0)))
    return joined


def unmatched_keys(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``other`` (left anti join)."""
    keys = _keys(on)
    return df.join(other.select(*keys), keys, "left_anti").select(*df.columns)


def matched_keys(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key is present in ``other`` (left semi join)."""
    keys = _keys(on)
    return df.join(other.select(*keys), keys, "left_semi").select(*df.columns)


def distinct_keys(df: DataFrame, on: Sequence[str] | str) -> DataFrame:
    return df.select(*_keys(on)).distinct()
