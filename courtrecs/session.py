"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: dates never shift with the machine's zone, and
# adaptive execution coalesces small shuffles and splits skewed join partitions.
# A low file-opening cost lets small files of long pages be read in several splits.
# Python workers get batches of bounded size, however long the pages in them are.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608",
}


def build_session(master: str = "local[*]", app_name: str = "courtrecs", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_SETTINGS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir``; when a local session has none, one is
    derived from the warehouse folder and registered. On a cluster that setting
    is required, as executors could not read a folder of one machine.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"

