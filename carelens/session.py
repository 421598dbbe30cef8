"""Session-level helpers: the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative operators checkpoint there, and jobs that must write intermediate
    tables put them there.  The setting is read from the session; it must be a
    folder every executor can reach.  A session that runs in one process gets a
    temporary folder where nothing is set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        d = tempfile.mkdtemp(prefix="carelens-")
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/carelens/{purpose}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, purpose: str, *identity: str) -> str:
    """A folder below the shared folder that is the same for the same inputs,
    so that a rerun replaces its earlier output."""
    digest = hashlib.sha1("\x00".join(identity).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/carelens/{purpose}/{digest}"
