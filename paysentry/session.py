"""Spark session configuration and helpers for checkpointing, caching and concurrent jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Result = TypeVar("Result")

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_SHUFFLED_BYTES_PER_ROW = 20

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with project defaults. `spark-submit` sets master and resources."""
    options = SESSION_DEFAULTS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="paysentry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for a single run's files."""
    return f"{get_checkpoint_dir(spark)}/paysentry/{prefix}-{uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def few_rows(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most `limit`; otherwise return `None`."""
    head = rows.take(limit + 1)
    return head if len(head) <= limit else None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_task_rows(spark: SparkSession) -> int:
    """Estimate the row count below which a single task is enough. This never affects results.

    Derived from the AQE partition coalescing sizes. Returns 1 if AQE or coalescing is disabled.
    """

    def get_aqe_conf(key: str) -> str:
        return spark.conf.get(f"spark.sql.adaptive.{key}").lower()

    if "false" in (get_aqe_conf("enabled"), get_aqe_conf("coalescePartitions.enabled")):
        return 1
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    sizes = map(
        get_aqe_conf,
        ["coalescePartitions.minPartitionSize", "advisoryPartitionSizeInBytes"],
    )
    return max(1, min(map(to_bytes, sizes)) // _SHUFFLED_BYTES_PER_ROW)


def side_by_side(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 6
) -> list[Result]:
    """Run independent Spark jobs concurrently to reduce executor idle time.

    If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
