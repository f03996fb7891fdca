"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

All of them are aggregate functions with mergeable partial states (HyperLogLog++
registers, Greenwald-Khanna summaries, Misra-Gries counters), so every task
keeps a small summary per group and only summaries cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def approx_distinct_by(df: DataFrame, keys, col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per key (relative std. error ``rsd``)."""
    return df.groupBy(*_keys(keys)).agg(F.approx_count_distinct(col, rsd).alias(out))


def approx_quantiles_by(df: DataFrame, keys, col: str, quantiles: Sequence[float], names: Sequence[str],
                        accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles per key: each result is a value of the group whose rank is
    within ``n / accuracy`` of the exact rank."""
    q = F.percentile_approx(col, list(quantiles), accuracy)
    return df.filter(F.col(col).isNotNull()).groupBy(*_keys(keys)) \
        .agg(F.count(col).alias("n"), q.alias("_q")) \
        .select(*_keys(keys), "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float, counters: int = 2000, out: str = "rows_est") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with Misra-Gries estimated counts.

    Every task keeps at most ``counters`` counters for its partition, folding in
    one Arrow batch at a time and applying the Misra-Gries cut (subtract the
    (counters+1)-th largest count, drop what is not positive) whenever it has
    more. Per-task summaries are summed per key. An estimate never exceeds the
    true count and falls short of it by at most N / (counters + 1), so the
    threshold ``share * N - N / (counters + 1)`` reports every key with
    ``share * N`` rows and, when counters + 1 >= 2 / share, none with fewer than
    ``share * N / 2``.
    """
    schema = f"{key} long, _c long, _n long"

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            keys = batch[key].dropna()
            counts = counts.add(keys.value_counts(), fill_value=0)
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        frame = pd.DataFrame({key: counts.index.astype("int64"), "_c": counts.values.astype("int64"), "_n": 0})
        # One extra row carries the partition's row count, so the total needs no second scan.
        total = pd.DataFrame({key: pd.array([None], dtype="Int64"), "_c": [0], "_n": [rows]})
        yield pd.concat([frame, total], ignore_index=True)

    # Summaries are at most ``counters + 1`` rows per task: small enough to keep.
    summaries = df.select(key).mapInPandas(summarise, schema).cache()
    n_total = summaries.agg(F.sum("_n")).first()[0] or 0
    threshold = share * n_total - n_total / (counters + 1)
    estimates = summaries.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("_c").alias(out))
    return estimates.filter(F.col(out) >= F.lit(threshold))
