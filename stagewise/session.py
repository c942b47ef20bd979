"""Session helpers: a local session for tools and tests, and the shared folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "stagewise") -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the model jobs rely on.

    The closed-form fits are chains of named intermediate columns; Catalyst's
    constraint propagation re-expands such chains into exponentially large
    inferred filters, so it is switched off.  Nothing else is changed.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so the results survive
    the loss of any executor.  When the setting is absent on a local master a
    fresh private folder is taken and recorded on the session; on a cluster
    the setting is required, since a machine-local folder would not be shared.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        checkpoint = spark.sparkContext.getCheckpointDir()
        path = checkpoint if checkpoint else None
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="stagewise-")
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, name: str, root: str) -> str:
    """The folder of the job ``name`` over the tables in ``root``, the same in every run.

    A rerun replaces its tables there, and a stream goes on from its checkpoint;
    runs over other tables have folders of their own.
    """
    return f"{shared_dir(spark)}/{name}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared folder."""
    import uuid

    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
