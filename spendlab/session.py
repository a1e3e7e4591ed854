"""Session construction and the shared working folder.

Jobs that write tables or models need a folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``, read from the
session. Only a session in local mode may do without it and gets a temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "spendlab",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the session time zone is UTC so timestamps print the same everywhere
    (the jobs themselves only use zone-free arithmetic).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Checkpoints this application writes are removed once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    A session in local mode with neither set gets a private temporary folder,
    since its one machine is the whole cluster. On a real cluster a missing
    setting is an error rather than a silent fallback to a local disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="spendlab-"))
        return context.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (see ``ensure_checkpoint_dir``)."""
    return ensure_checkpoint_dir(spark)


def fresh_workspace(spark: SparkSession) -> str:
    """A new folder under the workspace, for a run that should see no earlier one's tables."""
    return f"{workspace(spark)}/runs/{uuid.uuid4().hex}"


def workspace(spark: SparkSession, name: str = "spendlab") -> str:
    """Folder under the shared directory where jobs keep tables and models."""
    return f"{shared_dir(spark)}/{name}"
