"""Overlapping intervals: how many are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.timeparts import SECONDS_PER_DAY


def daily_peaks(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per UTC day: ``n_intervals`` that cover one of its seconds, the largest number of them at once, and when.

    Intervals run from ``start`` to ``end`` in epoch seconds, both included. They are cut at
    midnight; their starts and ends are added up per second before the sweep, so a day's
    sweep sees at most 86,401 rows. Columns: ``day`` (days since 1970), ``n_intervals``,
    ``peak``, ``peak_at`` (the first second with the peak).
    """
    days = F.sequence(F.floor(F.col(start) / SECONDS_PER_DAY), F.floor(F.col(end) / SECONDS_PER_DAY))
    parts = intervals.select(start, end, F.explode(days).alias("day")).select(
        "day", F.greatest(start, F.col("day") * SECONDS_PER_DAY).alias("first"),
        F.least(end, F.col("day") * SECONDS_PER_DAY + SECONDS_PER_DAY - 1).alias("last"))
    changes = parts.select("day", F.explode(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct((F.col("last") + 1).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("change")) \
        .groupBy("day", "change.at").agg(F.sum("change.opened").alias("opened"), F.sum("change.closed").alias("closed"))
    sweep = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now = changes.withColumn("open", F.sum(F.col("opened") - F.col("closed")).over(sweep))
    return now.groupBy("day").agg(F.sum("opened").alias("n_intervals"), F.max(F.struct("open", (-F.col("at")).alias("at"))).alias("top")) \
        .select("day", "n_intervals", F.col("top.open").alias("peak"), (-F.col("top.at")).alias("peak_at"))
