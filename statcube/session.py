"""Session settings and the shared output folder.

Jobs write their result tables, quarantines and CSV folders below the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster), so written tables survive the loss of any executor. Each run writes
into a folder of its own; nothing written by an earlier run is removed.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed ones at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "statcube", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If the session names none, a local master gets a fresh folder of its
    own (as in tests); a cluster without the setting is an error, because a
    machine-local folder would not survive executor loss.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # getCheckpointDir returns a per-application subfolder of the setting.
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="statcube-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir() or local
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")


def run_dir(spark: SparkSession, job: str, out_root: str | None = None) -> str:
    """A new folder for one run of ``job``, below ``out_root`` or the shared root."""
    root = out_root or shared_root(spark)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return _join(root, "statcube", job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def stable_dir(spark: SparkSession, job: str, *parts: str, out_root: str | None = None) -> str:
    """A folder that stays the same across runs and sessions of ``job``
    (progress records, stream checkpoints): below ``out_root`` or the
    configured ``spark.checkpoint.dir`` itself rather than the per-application
    subfolder Spark creates in it."""
    root = out_root or spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    return _join(root, "statcube", job, "state", *parts)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
