"""The archive and delivery tables as stored (Parquet), one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import table_path

ARCHIVE_TABLES = ("movies", "users", "ratings")
DELIVERY_TABLES = ("movie_lines", "user_lines", "rating_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_lines")
