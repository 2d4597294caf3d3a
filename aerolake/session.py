"""Session settings and the shared working folder.

Every job runs on a caller-supplied ``SparkSession``.  ``tune`` applies the
runtime SQL settings the jobs are designed around (UTC time, adaptive query
execution with skew handling), and ``work_root`` names the shared folder where
jobs write intermediate and output tables.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs rely on.  All of them can be changed on a live
# session, so they are applied per job rather than at session creation.
RUNTIME_CONF = {
    # Timestamps without a zone are read as UTC and dates are UTC dates.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at runtime: coalesce small shuffle partitions, turn joins whose
    # measured side is small into broadcasts, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Only partitions touched by a write are replaced.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job expects and return the session."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "aerolake", shuffle_partitions: int = 8) -> SparkSession:
    """Build a session for command-line use and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RUNTIME_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables.

    It is the cluster's ``spark.checkpoint.dir`` or the context's checkpoint
    folder.  A local session without either gets a fresh temporary folder; on a
    cluster a machine-local folder would lose rows, so that is an error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        return configured
    if not context.master.startswith("local[") and context.master != "local":
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-"))
    return context.getCheckpointDir()


_made: dict[str, object] = {}


def work_root(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder under the shared folder; it lasts until this process ends or ``drop_work`` is called."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/aerolake/{name}-{uuid.uuid4().hex[:12]}"
    _made[path] = spark.sparkContext._jvm
    return path


def drop_work(path: str) -> None:
    """Delete a working folder that ``work_root`` named in this process; other paths are left alone."""
    jvm = _made.pop(path, None)
    if jvm is not None:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)


@atexit.register
def _drop_all() -> None:
    for path in list(_made):
        try:
            drop_work(path)
        except Exception:  # the JVM may already be gone
            break


def staged(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps never recompute it."""
    spark = df.sparkSession
    path = f"{root or work_root(spark, name)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path

