"""Session-level settings the jobs rely on: where lineage is cut and where tables go.

Lineage is cut with reliable checkpoints in the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a fresh scratch folder.

Job outputs go under the warehouse root: ``spark.stellate.warehouse.dir`` when
set, else a ``stellate`` folder in ``spark.sql.warehouse.dir``. If that was left
at Spark's default, executors may not reach it; the ``stellate`` folder is then
beside the checkpoints, in ``spark.checkpoint.dir``. Only a local session may
leave all three out.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.stellate.warehouse.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from the session's settings.

    A local session with nothing set gets a new scratch folder, as in tests.
    A cluster session with nothing set is an error: a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stellate-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably and cut its lineage.

    The rows are computed once, straight into the checkpoint files. They are
    not cached first: a cached plan keeps its shuffle partitioning, which
    would stop adaptive execution from merging small partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _checkpoint_parent(spark: SparkSession) -> str | None:
    """The folder chosen for checkpoints, the same for every session; Spark adds a folder of its own for each."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    # What a local session has without the setting may be a scratch folder.
    if configured or _is_local(spark):
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current.rpartition("/")[0] if current else None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", None)
    # Without a setting, Spark's warehouse is in the driver's working folder. Executors do not share that on a cluster,
    # and may not be allowed to write there on the driver's own machine.
    if not base or re.fullmatch(r"file:.*/spark-warehouse/?", base):
        shared = _checkpoint_parent(spark)
        if not shared and not _is_local(spark):
            raise RuntimeError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder")
        base = shared or base
    if not base:
        base = tempfile.mkdtemp(prefix="stellate-wh-")
    return base.rstrip("/") + "/stellate"


def job_folder(spark: SparkSession, job: str) -> str:
    """Folder that holds the tables one job writes."""
    return f"{warehouse_root(spark)}/{job}"


def tune_for_warehouse(spark: SparkSession) -> None:
    """Runtime settings the warehouse jobs expect: adaptive execution with skew handling."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
