"""Helpers shared by the jobs: run folders, line tables and small run reports."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinerank.session import new_run_dir, path_join


def run_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """``out_dir`` when given, else a fresh folder under the shared checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, label)


def observe_lines(parsed: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count read and malformed lines as a side effect of the next action on ``parsed``."""
    obs = Observation(name)
    observed = parsed.observe(obs, F.count(F.lit(1)).alias("n_lines"),
                              F.count_if(~F.col("is_valid")).alias("n_malformed"))
    return observed, obs


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Write a one-row JSON report (counts of a run) next to the job's output."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True, default=str),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def observation_dict(obs: Observation) -> dict:
    """The counts of ``observe_lines``, once an action on the observed lines has ended."""
    return dict(obs.get)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise an error if there is anything at ``path``."""
    try:
        spark.read.text(path)
    except AnalysisException:
        return
    raise ValueError(f"output folder {path} already exists")


__all__ = ["run_dir", "observe_lines", "write_report", "observation_dict", "refuse_existing", "path_join"]
