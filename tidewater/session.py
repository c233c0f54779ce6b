"""Session helpers: a tuned local session and the shared checkpoint folder.

Jobs never pick a machine-local folder on a cluster.  Everything durable
(stream checkpoints, lineage cuts, job outputs) lives under the folder the
cluster names in ``spark.checkpoint.dir``.  That setting is fixed when a session
starts; ``spark.tidewater.jobFolder`` names another folder and can change at any time.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
JOB_FOLDER_KEY = "spark.tidewater.jobFolder"

# Part of every job folder name; raised when a job's state or output layout changes,
# so a new version never resumes from an incompatible checkpoint.
JOB_LAYOUT_VERSION = "v6"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    ``spark.tidewater.jobFolder`` if set, else ``spark.checkpoint.dir``.  Only a local session
    with neither gets a fresh private folder; a cluster session with neither is an error,
    because a machine-local folder would not survive a lost executor.
    """
    root = (spark.conf.get(JOB_FOLDER_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
            or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None))
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running durable jobs")
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set(JOB_FOLDER_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs.

    The same job over the same inputs resumes from the same folder, which is
    what makes checkpointed jobs restartable; other inputs get other folders.
    """
    token = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tidewater/{JOB_LAYOUT_VERSION}/{job}/{token}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    return path[len("file:"):] if path.startswith("file:") else path
