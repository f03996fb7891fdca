"""Session settings and the shared working folder.

Jobs that keep intermediate tables, checkpoints or text output write them under
one shared folder: the one the cluster names in ``spark.checkpoint.dir``. Each
run takes a fresh sub-folder, so concurrent or repeated runs never collide and
nothing that belongs to someone else is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a session that runs these jobs: adaptive execution (runtime
# coalescing, skew-join splitting, switching to broadcast when a side turns out
# small), UTC time and Arrow transfer for the few Pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cinerank",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` as None so spark-submit decides. The UI is off:
    batch jobs here are measured through explain plans and event logs.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false") \
        .config("spark.ui.showConsoleProgress", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also makes sure ``DataFrame.checkpoint()`` writes there. When the setting is
    missing on a local master (a laptop or a test), a new temporary folder is
    created and registered; on a cluster a missing setting is an error, since a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            # DataFrame.checkpoint() writes to the SparkContext's folder; point it at the setting.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cinerank-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{checkpoint_root(spark)}/cinerank/{label}-{uuid.uuid4().hex[:12]}"


def path_join(*parts: str) -> str:
    """Join path pieces with '/', which every Hadoop file system accepts."""
    return "/".join(p.rstrip("/") for p in parts if p)


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` inside ``data_dir``."""
    return path_join(data_dir, f"{name}.parquet") if not name.endswith(".parquet") else path_join(data_dir, name)

