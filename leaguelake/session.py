"""Session settings every job relies on and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Read and write zoneless timestamp text as UTC.

    Raw stamps are zoneless ISO text meaning UTC, so every job pins the session
    zone before it casts text to timestamps.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``. Only a session whose executors all run
    in its own process may leave it unset: it gets a fresh local folder. On a
    cluster such a folder would be out of reach for the other machines, so
    there an unset setting raises ``ValueError``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not runs_in_one_process(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="leaguelake-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def runs_in_one_process(master: str) -> bool:
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
