"""Session helpers: a configured SparkSession, table loading and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "eventlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings every job here assumes.

    Times are read and bucketed in UTC; AQE coalesces small shuffle partitions and splits
    skewed join partitions at run time.
    """
    _expose_package_to_workers()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (join buffers, de-duplication keys, window aggregates) lives in RocksDB
        # on local disk with changelog checkpoints, so it can outgrow executor memory.
        STATE_STORE: ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _expose_package_to_workers() -> None:
    """Let local Python workers import this package (on a cluster it is installed or shipped
    with --py-files)."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root, *paths])


def limit_text_batches(spark: SparkSession) -> None:
    """Send at most `TEXTS_AT_ONCE` rows to a Python worker at once, from now on in this session. Spark
    and the worker both hold a batch in memory whole, and texts can be long."""
    rows = int(spark.conf.get(BATCH_ROWS))
    if not 0 < rows <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, str(TEXTS_AT_ONCE))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one Parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Jobs that cut lineage or keep streaming state write below it. On a cluster it must be set to
    a folder every executor reaches; a local-mode session (one machine) without one gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="eventlens-checkpoints-")
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; a local session without one uses `fallback`."""
    if spark.sparkContext.master.startswith("local[") and not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir",
                                                                        None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint folder for one job run's own output."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
