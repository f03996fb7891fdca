"""Global sorts, top-k, text-order keys and group heads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import checkpoint_root


def _cols(cols) -> list:
    if cols is None:
        return []
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def score_order(score: str, tiebreak=("movie_id",)) -> list[Column]:
    """Descending score, then ascending tie-break columns."""
    return [F.col(score).desc()] + [F.col(c).asc() if isinstance(c, str) else c for c in _cols(tiebreak)]


def sort_by_score(df: DataFrame, score: str = "avg_rating", tiebreak=("movie_id",)) -> DataFrame:
    """Global descending sort on a score with deterministic ties (range-partitioned sort)."""
    return df.orderBy(*score_order(score, tiebreak))


def top_k(df: DataFrame, score: str = "avg_rating", k: int = 10, tiebreak=("movie_id",)) -> DataFrame:
    """The first k rows of the score order; ties at the boundary are cut by the tie-break.

    ``orderBy().limit()`` is planned as TakeOrderedAndProject: each task keeps its
    own k best and only those meet in the final merge.
    """
    return df.orderBy(*score_order(score, tiebreak)).limit(k)


def text_key(col: str) -> Column:
    """The key written in decimal and compared as text, so '10' sorts before '2'."""
    return F.col(col).cast("string")


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending binary order of the key read as text."""
    return df.orderBy(text_key(key), F.col(key))


def global_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Attach the 1-based position of each row in a global order, without one-partition windows.

    The rows are range-partitioned by the sort and checkpointed, so the two passes
    below see the same partitions. Each partition's row count gives its offset
    (a window over one row per partition), and a row's position is its offset
    plus its index inside the partition.
    """
    checkpoint_root(df.sparkSession)
    sorted_ = df.orderBy(*order) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    sorted_ = sorted_.checkpoint(eager=True)
    per_part = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return sorted_.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid") \
        .withColumn(out, F.col("_offset") + F.col("_mid") - F.col("_first") + 1) \
        .drop("_pid", "_mid", "_first", "_offset")


def with_group_head(df: DataFrame, keys, order: Sequence[str], values: Sequence[str],
                    prefix: str = "first_") -> DataFrame:
    """Make each group's first row (by ``order``, NULL order values skipped) visible to every row.

    The smallest first ``order`` value of each group comes from an ordinary aggregate,
    reduced map-side; only the rows that have it are compared by the other columns.
    Both results are the hashed side of their join, so no task sorts or holds the rows
    of a hot group. Output columns are ``prefix + name`` for the
    ``order`` and ``values`` columns; they are NULL for a group with no head.
    """
    keys = _cols(keys)
    fields = list(dict.fromkeys(list(order) + list(values)))
    smallest = df.groupBy(*keys).agg(F.min(order[0]).alias("_smallest"))
    first = df.select(*keys, F.struct(*fields).alias("_row")).join(smallest.hint("shuffle_hash"), keys) \
        .where(F.col(f"_row.{order[0]}") == F.col("_smallest"))
    heads = first.groupBy(*keys).agg(F.min("_row").alias("_head")) \
        .select(*keys, *[F.col(f"_head.{c}").alias(prefix + c) for c in fields])
    return df.join(heads.hint("shuffle_hash"), keys, "left")


def position_in_group(df: DataFrame, group: str, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Attach the 1-based position of each row within its ``group``, for groups too large for one task.

    All rows are placed in one distributed sort; a group's rows stand together there, so
    its smallest place gives the offset.
    """
    placed = global_position(df, [F.col(group), *order], "_place").checkpoint()
    starts = placed.groupBy(group).agg(F.min("_place").alias("_start"))
    return placed.join(starts, group).select(*df.columns, (F.col("_place") - F.col("_start") + 1).cast("int").alias(out))
