"""Where jobs keep the tables they write.

Outputs and lineage cuts live in a shared folder: the one the cluster names in
``spark.checkpoint.dir``. A run may point outputs elsewhere with the session
setting ``tripwise.output.dir``. Only a local-mode session without either
setting gets a fresh private folder; a cluster session without one is an error,
because a machine-local folder is invisible to the other executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "tripwise.output.dir"
# The private folder of each local-mode application that names no shared one.
_private: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session, creating a private one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = _context(spark)
    if context is not None and context.applicationId in _private:
        return _private[context.applicationId]
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    if context is not None and context.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tripwise-")
        context.setCheckpointDir(folder)
        _private[context.applicationId] = folder
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``tripwise.output.dir`` or ``<shared>/tripwise``."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/tripwise"


def job_dir(spark: SparkSession, job: str) -> str:
    """Stable folder of one job's outputs; each run replaces what the last run wrote."""
    return f"{output_root(spark)}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder; returns that folder."""
    folder = shared_dir(spark)
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None
