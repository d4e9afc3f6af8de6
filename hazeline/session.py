"""Spark session configuration, plus scratch storage and concurrency helpers for multi-step jobs."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.paths import SharedPath

# These settings are tuned for the jobs and do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_persist_lock = threading.Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("hazeline").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create a scratch directory accessible to all executors.

    It is created under `spark.checkpoint.dir`, which is optional only in local mode. It is deleted
    when the enclosing `scratch_scope` exits (unless `lasting` is set), or else when Spark exits.
    """
    root_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root_dir = tempfile.gettempdir()
    scratch_dir = SharedPath(
        spark, f"{root_dir.rstrip('/')}/hazeline-{uuid.uuid4().hex}"
    )
    cleanup = scratch_dir.make_temporary_folder()
    if not lasting and (scope := _scope.get()):
        scope.callback(cleanup)
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Intended for long-running sessions."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_cleanup(spark: SparkSession, cleanup: Callable[[], object]) -> None:
    """Call `cleanup` when the enclosing `scratch_scope` ends, or at exit if Spark is running."""
    if scope := _scope.get():
        scope.callback(cleanup)
    else:
        atexit.register(lambda: spark.sparkContext._jsc and cleanup())


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the result also
    has accurate size statistics, which Spark uses to choose a join strategy.
    """
    path = f"{new_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationCheckpoint:
    """Checkpoint for iterative jobs that keeps only the latest iteration in scratch storage."""

    def __init__(self) -> None:
        self._newest = ExitStack()
        if scope := _scope.get():
            scope.callback(lambda: self._newest.close())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the files backing the previous call's result."""
        previous_scope, self._newest = self._newest, ExitStack()
        token = _scope.set(self._newest)
        try:
            materialized_df = materialize(df)
        finally:
            _scope.reset(token)
        previous_scope.close()
        return materialized_df


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def enable_conf(spark: SparkSession, setting: str) -> AbstractContextManager[None]:
    """Enable a session setting for the duration of the block."""
    return _override_conf(spark, setting, "true")


@contextmanager
def spreading_large_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink scan partitions while keeping the same number of small files per task.

    Spark packs files into partitions largest first. With many small files the task count looks
    sufficient, but the few large files holding nearly all rows end up in the first, causing skew.
    """
    with (
        _override_conf(spark, "spark.sql.files.maxPartitionBytes", "16m"),
        _override_conf(spark, "spark.sql.files.openCostInBytes", "512k"),
    ):
        yield


def halve_advisory_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Halve the advisory shuffle partition size for the duration of the block.

    Spark sizes tasks by shuffle bytes, which underestimates memory for rows that widen downstream.
    """
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return _override_conf(
        spark, setting, str(max(1, as_bytes(spark.conf.get(setting)) // 2))
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each action in the block as soon as that action completes.

    Otherwise they remain until garbage collection, so a multi-step job needs disk for all of them.
    """
    return enable_conf(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled")


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache `df` for reuse across actions in the block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    # Required for AQE to coalesce small partitions of `df` and split large ones.
    aqe_setting = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with _persist_lock, enable_conf(df.sparkSession, aqe_setting):
        df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. A failure is raised only after all steps have finished.
    """
    # Wrap each step separately so that each thread gets its own copy of the caller's job properties.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
