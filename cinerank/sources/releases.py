"""Several tables published together: readers see all of a release or none of it.

Each release is written to a folder of its own. A marker that names the folder is added
last, so a job that stops halfway leaves the release before it in force.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import path_join

_MARKERS = "number BIGINT, folder STRING"


class Release:
    """Tables on their way to being published together under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.folder = spark, root, f"release-{uuid.uuid4().hex}"

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Store a table of the release; returns it as stored, for the tables that build on it."""
        path = path_join(self.root, self.folder, name)
        table.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def publish(self) -> None:
        """Put everything written so far in force."""
        number = (_latest(self.spark, self.root) or (0, ""))[0] + 1
        self.spark.createDataFrame([(number, self.folder)], _MARKERS).coalesce(1).write.mode("append").parquet(path_join(self.root, "published"))


def _latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        markers = spark.read.schema(_MARKERS).parquet(path_join(root, "published"))
    except AnalysisException:
        return None
    newest = markers.agg(F.max(F.struct("number", "folder"))).first()[0]
    return tuple(newest) if newest else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the release in force under ``root``; None before the first one."""
    newest = _latest(spark, root)
    return spark.read.parquet(path_join(root, newest[1], name)) if newest else None
