"""Session settings and shared scratch space.

Jobs that land tables, save models or keep streaming progress need a folder
that every executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; jobs never fall back to a machine-local folder
there. Only a local-mode session without a checkpoint folder gets a fresh
temporary one, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# aggregations from runtime sizes (broadcasting only sides measured below
# the threshold, splitting skewed partitions such as the one hot product),
# and all calendar logic is UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "veracity", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for landed tables, models and stream progress.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). A local-mode session without one gets a fresh
    temporary folder; any other session without one is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="veracity-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir to a path every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
