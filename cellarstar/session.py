"""Session helpers: building a session and reading shared-folder settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings this library reads from the session (all optional).
BROADCAST_ROWS_KEY = "spark.cellarstar.broadcastMaxRows"
SINGLE_TASK_ROWS_KEY = "spark.cellarstar.singleTaskKeyRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
# Codec of the Parquet tables written here; it takes clearly less space than Spark's default.
COMPRESSION = "zstd"
DEFAULT_SINGLE_TASK_ROWS = 500_000


def build_session(app_name: str = "cellarstar", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the warehouse jobs.

    AQE is on so that joins are re-planned from runtime sizes, skewed
    partitions are split and small shuffle partitions are coalesced.
    Timestamps are wall-clock (timestamp_ntz), so the session time zone
    only matters for display; it is pinned to UTC for reproducibility.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def int_setting(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def broadcast_limit(spark: SparkSession) -> int:
    """Largest row count a lookup side may have to be broadcast."""
    return int_setting(spark, BROADCAST_ROWS_KEY, DEFAULT_BROADCAST_ROWS)


def single_task_limit(spark: SparkSession) -> int:
    """Largest row count for which dense keys are numbered in one task."""
    return int_setting(spark, SINGLE_TASK_ROWS_KEY, DEFAULT_SINGLE_TASK_ROWS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Reliable checkpoints and intermediate tables go there, so that a lost
    executor never loses materialised work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Set a checkpoint folder only where the session has none (tests)."""
    if spark.sparkContext.getCheckpointDir():
        return
    if spark.conf.get("spark.checkpoint.dir", None):
        checkpoint_root(spark)
        return
    spark.sparkContext.setCheckpointDir(fallback)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for staging and warehouse tables written by this library.

    ``spark.cellarstar.warehouse.dir`` wins; otherwise a ``cellarstar``
    folder under the session's ``spark.sql.warehouse.dir``.
    """
    explicit = spark.conf.get("spark.cellarstar.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/cellarstar"


def materialize(df, label: str):
    """Write ``df`` once as a Parquet table in the shared checkpoint folder
    and return it read back.

    This cuts the lineage like ``checkpoint()`` (a lost executor re-reads
    the table instead of recomputing the plan), and because the copy is
    columnar, later passes read only the columns they use. Each call writes
    a new folder; the library never deletes it (checkpoint-folder retention
    is left to the cluster's storage rules).
    """
    spark = df.sparkSession
    path = path_join(checkpoint_root(spark), "cellarstar-materialized", new_run_id(), label)
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


def new_run_id() -> str:
    """A fresh token naming the folders one run writes (never reused)."""
    return uuid.uuid4().hex[:16]


def path_join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


__all__ = [
    "build_session", "broadcast_limit", "single_task_limit", "checkpoint_root", "materialize",
    "ensure_checkpoint_dir", "warehouse_root", "new_run_id", "path_join",
    "int_setting",
]
