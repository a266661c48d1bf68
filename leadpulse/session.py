"""Session settings and the shared work folder.

Jobs that write snapshots, payloads or checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir``, which must be shared storage
on a real cluster so that a lost executor or a restarted driver still sees
the files.  Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "leadpulse",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the context's checkpoint folder, which Spark sets from
    ``spark.checkpoint.dir``.  A local-mode session without one gets a fresh
    temporary folder; any other session must configure it, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return its folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
