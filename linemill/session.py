"""Session helpers: a tuned local session for tests and command-line runs, and the checkpoint folder."""

from __future__ import annotations

import tempfile
from contextlib import suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every session built here gets: adaptive execution (coalescing, skew splitting),
# UTC wall clock and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "linemill", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the library's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of input on ``cores`` task slots.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so every task's share
    fits in executor memory and spills rarely; adaptive execution starts from that many shuffle
    partitions, coalesces small ones and splits skewed ones; streaming state lives in RocksDB
    instead of the JVM heap.
    """
    shuffle = max(cores * 2, -(-input_bytes // partition_bytes))
    return {
        **DEFAULT_CONF,
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 4),
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def session_with(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Another session of the same application, with the settings of ``spark`` changed by ``conf``."""
    session = spark.newSession()
    known = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if known.get(key) != value:
            # a session can be built with settings of the whole application, which none can change
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder reliable checkpoints go to.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session, where the
    machine is the whole cluster, gets a fresh temporary folder when the setting is absent;
    a cluster session without the setting is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linemill-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for iterative jobs")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for intermediate files that no other run uses, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid4().hex}"
