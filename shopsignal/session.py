"""SparkSession setup and helpers for partition sizing and concurrent jobs."""

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Deletes a query's shuffle files on completion. Otherwise they remain until the driver runs garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Performance and cleanup settings. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by the values of the active ``overridden`` contexts.
_overrides: dict[tuple[SparkSession, str], dict[object, str | int | bool | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "shopsignal",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session that copies the config of ``spark`` and applies ``settings`` without affecting ``spark``."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if value != initial_conf.get(key):
            session.conf.set(key, value)
    return session


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session in the same application without evaluating it."""
    view_name = f"moved_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Bind a DataFrame to an isolated session that deletes shuffle files as soon as each query completes."""
    return bind_to_session(
        rows, create_isolated_session(rows.sparkSession, {SHUFFLE_CLEANUP: True})
    )


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override SQL settings for the whole session.

    Contexts in different threads may overlap. A setting's original value is restored when the last one exits.
    """
    token = object()
    try:
        with _overrides_lock:
            for key, value in settings.items():
                _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                    token
                ] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                _remove_override(spark, key, token)


def create_iterative_session(
    spark: SparkSession, num_partitions: int, free_shuffles: bool = False
) -> SparkSession:
    """Create an isolated session for running similar plans iteratively over already balanced partitions.

    Disabling adaptive query execution lets checkpoints preserve partitioning and ordering. Omitting stage IDs from
    generated code lets all iterations reuse the same compiled classes. Set ``free_shuffles`` when each plan runs
    only once, to delete shuffle files and keep disk usage from growing across iterations.
    """
    planner_settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.codegen.useIdInClassName": False,
    }
    cleanup_settings = {SHUFFLE_CLEANUP: True} if free_shuffles else {}
    return create_isolated_session(
        spark,
        {**planner_settings, **cleanup_settings, SHUFFLE_PARTITIONS: num_partitions},
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def choose_partition_count(
    spark: SparkSession, rows: int, smallest: int, largest: int
) -> int:
    """Choose a partition count for an iterative job, where each extra task adds overhead to every iteration.

    Partitions hold at most ``largest`` rows. Idle cores are used as long as each gets at least ``smallest`` rows.
    """
    return max(
        1,
        math.ceil(rows / largest),
        min(spark.sparkContext.defaultParallelism, rows // smallest),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    values_by_token = _overrides.get((spark, key), {})
    if values_by_token.pop(token, None) is None:
        return
    *earlier_values, value = values_by_token.values()
    if not earlier_values:
        del _overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
