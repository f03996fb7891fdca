"""What was known at a point in time: earlier totals and the record in force.

A window over each account would put all of its rows into one task. Running totals
therefore cut time into slices of 90 days: inside a slice the rows themselves are added
up, and between slices only one row per key and slice is carried on. The rows are
shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 90 * 86_400


def with_prior_mean(df: DataFrame, key: str, ts: str, value: str, n: str, mean: str) -> DataFrame:
    """Add how many rows with the same ``key`` have a strictly smaller ``ts`` (``n``), and the mean of their ``value``.

    Rows of one second never count for each other. Without an earlier row the number is 0
    and the mean NULL. ``ts`` and ``value`` must not be NULL.
    """
    rows = df.withColumn("_slice", F.floor(F.col(ts) / SLICE_SECONDS))
    in_slice = Window.partitionBy(key, "_slice").orderBy(ts).rangeBetween(Window.unboundedPreceding, -1)
    by_slice = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: Column, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))
    carried = rows.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum")) \
        .select(key, "_slice", before(F.col("_n"), by_slice).alias("_past_n"), before(F.col("_sum"), by_slice).alias("_past_sum"))
    known = rows.withColumn("_n", F.count(F.lit(1)).over(in_slice)).withColumn("_sum", before(F.col(value), in_slice)).join(carried, [key, "_slice"])
    return known.withColumn(n, F.col("_past_n") + F.col("_n")) \
        .withColumn(mean, F.when(F.col(n) > 0, (F.col("_past_sum") + F.col("_sum")) / F.col(n))).select(*df.columns, n, mean)


def as_of_join(df: DataFrame, records: DataFrame, keys: Sequence[str], ts: str, value: str, prefix: str = "previous_") -> DataFrame:
    """Every row of ``df`` with the record in force just before it: the latest one of the same ``keys`` with a smaller ``ts``.

    Adds ``prefix + value`` and ``prefix + ts``, NULL when there is no such record or the
    row has no ``ts``. Of several records in one second the one with the highest
    ``value`` counts; records without ``ts`` or ``value`` never do. The rows and records
    with the same ``keys`` meet in one task, so the keys should name something small,
    like one user's ratings of one movie.
    """
    usable = records.where(F.col(ts).isNotNull() & F.col(value).isNotNull()).dropna(subset=list(keys)) \
        .select(*keys, ts, F.lit(1).alias("_kind"), F.struct(F.col(value).alias("value"), F.col(ts).alias("at")).alias("_record"))
    # At equal times the rows (0) come before the records (1), so a record never counts for its own second; the highest record comes last.
    earlier = Window.partitionBy(*keys).orderBy(ts, "_kind", "_record").rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_kind", F.lit(0)).unionByName(usable, allowMissingColumns=True) \
        .withColumn("_found", F.last("_record", ignorenulls=True).over(earlier)).where("_kind = 0") \
        .select(*df.columns, F.col("_found.value").alias(prefix + value), F.col("_found.at").alias(prefix + ts))
