"""Spark session settings and the shared working folder.

All stored state of incremental runs (tables, stream checkpoints) lives under
the folder the cluster names in ``spark.checkpoint.dir``; it must be shared
storage that every executor reaches.  Nothing here falls back to a
machine-local folder: callers that have no such setting (unit tests, a laptop)
set one explicitly with :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  UTC makes calendar functions (year, month,
# weekday, hour) mean the same thing on every machine; AQE re-plans joins and
# shuffles from measured sizes and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "starflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings of :data:`DEFAULT_CONF` to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None if unset."""
    sc = spark.sparkContext
    try:
        current = sc.getCheckpointDir()
    except AttributeError:
        current = None
    if current:
        return current
    value = sc.getConf().get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if unset."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark) or fallback


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared working folder; raises if the session names none."""
    current = checkpoint_dir(spark)
    if not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; incremental tables need a shared "
            "folder for their data and stream progress")
    return current
