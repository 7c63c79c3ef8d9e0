"""Session construction and the shared scratch folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate
tables put them under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private temporary
folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "surgeline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on (UTC clock,
    AQE with skew handling, dynamic partition overwrite) and RocksDB state
    for streams, whose state can outgrow executor memory."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the session-level SQL settings to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets a fresh temporary
    folder; a cluster session raises, because a machine-local folder is not
    visible to executors and does not survive their loss.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="surgeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame in the shared folder, so that later jobs reread
    it instead of computing it again and survive the loss of executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    name = "/".join(p.strip("/") for p in parts if p)
    return f"{checkpoint_root(spark)}/surgeline/{name}/{uuid.uuid4().hex}"


def job(fn):
    """Mark a function of (spark, tables_dir, ...) as a job: it runs with the
    session clock in UTC, which its dates and hours are defined in."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        prepare_session(spark)
        return fn(spark, *args, **kwargs)

    return run
