"""Session helpers: building a local session and choosing where jobs write.

Jobs that store tables write under the shared folder the cluster names in
``spark.checkpoint.dir``, never on a machine-local disk: intermediate tables in
a fresh folder per run, lasting ones in a folder fixed by their data and name.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None, memory: str = "16g"
) -> SparkSession:
    """A local session with adaptive execution, for tests and single-machine runs.

    In local mode every task runs in the driver's JVM, so ``memory`` sizes the
    heap all ``cores`` tasks share (it applies when this call starts the JVM).
    ``checkpoint_dir`` is applied only when the session has none configured.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("meterflow")
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return configured or spark.sparkContext.getCheckpointDir()


def _tables_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/meterflow"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the session's checkpoint folder."""
    return f"{_tables_root(spark)}/{job}-{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, data_dir: str, table: str) -> str:
    """The lasting folder of a table made from ``data_dir``: the same for every run and process."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{_tables_root(spark)}/tables/{source}/{table}"
