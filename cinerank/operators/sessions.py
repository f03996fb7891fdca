"""Sessionization: bursts of events per key separated by more than a gap of silence.

A plain window over each key would sort all of a key's events in one task, and
one account may hold a third of all rows. Instead events are cut into
(key, time bucket) groups:

1. inside each bucket, a window marks breaks (gap exceeded) and gives every
   event the start of its fragment;
2. per key, a window over the bucket summaries (one row per active bucket, so
   bounded by the calendar, not by volume) decides whether a bucket's first
   fragment continues the previous bucket's last session, and where that
   session started;
3. events take their session start and are aggregated per session.

The result equals a single ordered pass over each key's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.aggregates import deal_out


def assign_sessions(df: DataFrame, key: str, ts: str, gap: int, bucket_seconds: int = 3600,
                    out: str = "session_start") -> DataFrame:
    """Every row with non-NULL ``ts`` plus ``out``: the start of its session.

    A new session starts at a key's first event and wherever ``ts`` exceeds the
    previous event's ``ts`` by more than ``gap`` (a gap of exactly ``gap`` stays).
    """
    return _assign(df, key, ts, gap, bucket_seconds, out).drop("_b")


def _assign(df: DataFrame, key: str, ts: str, gap: int, bucket_seconds: int, out: str) -> DataFrame:
    """:func:`assign_sessions` with the time bucket ``_b``; a bucket's rows are in one partition."""
    rows = deal_out(df.filter(F.col(ts).isNotNull()).withColumn("_b", F.floor(F.col(ts) / bucket_seconds)), key, "_b")
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_prev", F.lag(ts).over(in_bucket)) \
        .withColumn("_brk", F.col("_prev").isNull() | (F.col(ts) - F.col("_prev") > gap)) \
        .withColumn("_frag", F.max(F.when(F.col("_brk"), F.col(ts))).over(upto))
    buckets = rows.groupBy(key, "_b").agg(
        F.min(ts).alias("_min"), F.max(ts).alias("_max"), F.max("_frag").alias("_last_frag"),
        F.count_if(F.col("_brk")).alias("_n_frag"))
    by_key = Window.partitionBy(key).orderBy("_b")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_prev_max", F.lag("_max").over(by_key)) \
        .withColumn("_cont", F.col("_prev_max").isNotNull() & (F.col("_min") - F.col("_prev_max") <= gap)) \
        .withColumn("_anchor", F.when(F.col("_n_frag") > 1, F.col("_last_frag"))
                    .when(~F.col("_cont"), F.col("_min"))) \
        .withColumn("_first_start", F.when(~F.col("_cont"), F.col("_min"))
                    .otherwise(F.last("_anchor", ignorenulls=True).over(before))) \
        .select(key, "_b", "_min", "_first_start")
    return rows.join(buckets, [key, "_b"]) \
        .withColumn(out, F.when(F.col("_frag") == F.col("_min"), F.col("_first_start")).otherwise(F.col("_frag"))) \
        .drop("_prev", "_brk", "_frag", "_min", "_first_start")


def sessions(df: DataFrame, key: str, ts: str, gap: int, item: str | None = None,
             bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: key, session_start, session_end, n_rows (and n_items if ``item``)."""
    assigned = _assign(df, key, ts, gap, bucket_seconds, "session_start")
    if item:
        # By item too, as one session may hold most of the rows.
        return deal_out(assigned, key, "session_start", item).groupBy(key, "session_start").agg(
            F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("n_rows"), F.count_distinct(item).alias("n_items"))
    fragments = assigned.groupBy(key, "_b", "session_start").agg(F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_n"))
    return deal_out(fragments, key, "session_start").groupBy(key, "session_start").agg(
        F.max("_end").alias("session_end"), F.sum("_n").alias("n_rows"))
