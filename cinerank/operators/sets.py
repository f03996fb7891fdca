"""Set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(frames_by_tag: Mapping[str, DataFrame], tag_col: str = "source",
                 columns: list[str] | None = None) -> DataFrame:
    """UNION ALL of differently shaped tables, each row labelled with its source.

    Missing columns become NULL; ``columns`` fixes the output order.
    """
    result = None
    for tag, frame in frames_by_tag.items():
        labelled = frame.withColumn(tag_col, F.lit(tag))
        result = labelled if result is None else result.unionByName(labelled, allowMissingColumns=True)
    if columns:
        result = result.select(*columns)
    return result


def multiset_difference(left: DataFrame, right: DataFrame, columns: Sequence[str], side: str = "side", extra: str = "n_extra",
                        names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Distinct rows that the two tables hold a different number of times, with the side that has more and how many more.

    Rows are equal when all ``columns`` are; NULL equals NULL. Both tables are counted in
    one aggregate that is reduced before the shuffle, so a row repeated millions of times is no hot spot.
    """
    both = left.select(*columns, F.lit(1).alias("_n")).unionAll(right.select(*columns, F.lit(-1).alias("_n")))
    return both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0") \
        .select(*columns, F.when(F.col("_n") > 0, names[0]).otherwise(names[1]).alias(side), F.abs("_n").alias(extra))
