"""Spark session setup and the configuration that the library reads."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BLOCK_ROWS_SETTING = "spark.tripmart.blockRows"
DEFAULT_BLOCK_ROWS = 250_000
MAX_BLOCKS = 20_000
CONCURRENT_JOBS = 8

_FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_ESTIMATED_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_MEASURED_BROADCAST_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tripmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def split_skewed_joins(spark: SparkSession) -> None:
    """Enable AQE skew join optimization even when it requires an extra shuffle.

    By default Spark skips the optimization if the next step reuses the join's partitioning, as in
    "join stops to routes, then count by route". An explicit user setting takes precedence.
    """
    if spark.conf.get(_FORCE_SKEW_SPLIT, None) is None:
        spark.conf.set(_FORCE_SKEW_SPLIT, "true")


def get_block_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the maximum rows of a single key that one task processes before the key is split.

    The configured block size is increased if ``total_rows`` would need over ``MAX_BLOCKS`` blocks.
    """
    configured_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    return max(configured_rows, total_rows // MAX_BLOCKS)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override Spark SQL settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Base automatic broadcast joins only on runtime shuffle statistics within a ``with`` block.

    Otherwise Spark estimates from compressed file sizes, which can greatly understate the memory
    required. The user's broadcast threshold is preserved.
    """
    static_threshold = spark.conf.get(_ESTIMATED_BROADCAST_LIMIT)
    threshold = spark.conf.get(_MEASURED_BROADCAST_LIMIT, None) or static_threshold
    with overridden(
        spark, {_MEASURED_BROADCAST_LIMIT: threshold, _ESTIMATED_BROADCAST_LIMIT: -1}
    ):
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small tables don't leave the cluster idle.

    On failure, pending actions are cancelled and the error is raised once running actions finish.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        wait(futures.values(), return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return {item: future.result() for item, future in futures.items()}
