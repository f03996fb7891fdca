"""Approximate reports with stated error bounds, using bounded-memory sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import timeparts as TP
from cinerank.operators import sketches as S
from cinerank.sources import archive as src


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per movie id (HyperLogLog++, 1% relative standard error)."""
    ratings = src.ratings(spark, data_dir).select("movie_id", "user_id")
    return S.approx_distinct_by(ratings, "movie_id", "user_id", "n_users_est", rsd)


def approx_rating_quantiles_per_movie(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each movie's ratings, with the exact count."""
    ratings = src.ratings(spark, data_dir).select("movie_id", "rating")
    return S.approx_quantiles_by(ratings, "movie_id", "rating", [0.5, 0.9], ["median_est", "p90_est"], accuracy)


def approx_heavy_hitter_users(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Users with an outsized share of all ratings rows (test or bot accounts), bounded memory."""
    return S.heavy_hitters(src.ratings(spark, data_dir).select("user_id"), "user_id", share)


def approx_monthly_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct active users per UTC calendar month."""
    ratings = src.ratings(spark, data_dir).filter(F.col("ts").isNotNull()) \
        .select(TP.utc_month("ts").alias("month"), "user_id")
    return S.approx_distinct_by(ratings, "month", "user_id", "users_est", rsd)
