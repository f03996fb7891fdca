"""Grouped aggregates. They aggregate partially before the shuffle, so a hot key (a test
account, a blockbuster) is reduced map-side to one row per task; :func:`deal_out` is for keys
that are nearly unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all shuffle partitions of the session, to be grouped by them there.

    For keys with few rows each, such as user and movie. Summing them where the table is
    read saves no shuffle but holds nearly every row of a large file split in memory. The
    number of partitions is given, so that they are not merged into a few large ones.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def average_by(df: DataFrame, keys, value: str = "rating", out: str = "avg_rating",
               count: str | None = "n_ratings") -> DataFrame:
    """Mean of the non-NULL values per key (double sum over count, unrounded).

    Keys whose values are all NULL have no mean and are left out.
    """
    aggs = [F.avg(value).alias(out)]
    if count:
        aggs.append(F.count(value).alias(count))
    return df.groupBy(*_keys(keys)).agg(*aggs).filter(F.col(out).isNotNull())


def count_by(df: DataFrame, keys, out: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(out))


def mean_of_means(df: DataFrame, keys, bucket: str, value: str = "rating",
                  out: str = "avg_rating") -> DataFrame:
    """Unweighted mean of per-bucket means: ``[5,5,5]`` and ``[1]`` in two buckets give 3.0."""
    keys = _keys(keys)
    per_bucket = df.filter(F.col(value).isNotNull()).groupBy(*keys, bucket).agg(F.avg(value).alias("_m"))
    return per_bucket.groupBy(*keys).agg(F.avg("_m").alias(out))


def last_per_key(df: DataFrame, keys, order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """For each key, the row with the highest ``order`` value (a later line corrects earlier ones).

    ``order`` must be unique within a key. ``max_by`` is a plain aggregate, so it
    runs partially before the shuffle.
    """
    keys = _keys(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.max_by(row, F.col(order)).alias("_last")).select(*keys, "_last.*")


def exact_median_by(df: DataFrame, keys, value: str, out: str = "median") -> DataFrame:
    """Exact median per key from a value histogram.

    The data is first reduced to (key, value, count) - a handful of rows per key
    when values are discrete such as star ratings - so even a key holding a third
    of all rows is never gathered into one task. The middle value (or the mean of
    the two middle values) is then located on the cumulative counts.
    """
    keys = _keys(keys)
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(w)) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    lo_pos = F.floor((F.col("_n") + 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2) + 1
    def covers(p):
        return (F.col("_cum") - F.col("_c") < p) & (p <= F.col("_cum"))

    return hist.groupBy(*keys).agg(
        ((F.max(F.when(covers(lo_pos), F.col(value))) + F.max(F.when(covers(hi_pos), F.col(value)))) / 2)
        .alias(out))


def nth_smallest_by(df: DataFrame, keys, value: str, n: int, out: str) -> DataFrame:
    """The n-th smallest ``value`` per key, counting equal values separately (NULL if fewer).

    Planned as a row-number filter, which Spark limits per group on the map side
    (WindowGroupLimit) before the shuffle, so a hot key ships at most n rows per task.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    ranked = df.filter(F.col(value).isNotNull()).withColumn("_rn", F.row_number().over(w)) \
        .filter(F.col("_rn") <= n)
    return ranked.groupBy(*keys).agg(F.max(F.when(F.col("_rn") == n, F.col(value))).alias(out))
