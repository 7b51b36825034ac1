"""Spark session settings and the shared work folder.

Jobs that persist results (snapshots, logs, stream progress) write below the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting points at
shared storage every executor can reach; it is read from the session and only
set here when a caller (a test, a local run) passes a default for an unset value.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "certloom",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session tuned for these jobs.

    Adaptive execution stays on so Spark re-plans joins from runtime sizes,
    coalesces small shuffle partitions and splits skewed ones.  The web UI is
    off: batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Shuffle partitions are coalesced or split towards this size, which
        # keeps each task's share of a join or aggregate within executor memory.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        # Scan splits of the same size.
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Return the session's checkpoint folder, setting ``default`` only when unset."""
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    value = value or spark.sparkContext.getCheckpointDir()
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value
    spark.conf.set(CHECKPOINT_KEY, default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (session conf first).

    When it is unset and Spark runs in local mode, the driver's own disk is the
    only storage there is, so a fresh temporary folder is taken and recorded as
    the session's checkpoint folder.  On a cluster an unset value is an error:
    executors need shared storage.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and required and spark.sparkContext.master.startswith("local"):
        value = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="certloom-checkpoints-"))
    if not value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    return value


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    A reliable checkpoint (not a local one) survives the loss of the executor
    that computed it.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
