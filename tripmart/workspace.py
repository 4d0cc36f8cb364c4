"""Intermediate tables, materialized in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.storage import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "intermediate_tables", default=None
)
# Tables that this process created outside any intermediate_tables() scope, oldest first.
_leftovers: deque[tuple[datetime, OwnedFolder]] = deque()


class MaterializedTable(NamedTuple):
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]
    folder: OwnedFolder

    def in_session(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.rows.schema).parquet(self.folder.path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return context.getCheckpointDir()


def create_isolated_session(
    spark: SparkSession, spark_conf: Mapping[str, object]
) -> SparkSession:
    """Create a session with its own config, on the same cluster and with the same shared folder."""
    session = spark.newSession()
    for key, value in spark_conf.items():
        session.conf.set(key, str(value))
    return session


def resolve_output_path(spark: SparkSession, path: str | None, prefix: str) -> str:
    """Return ``path`` if given, otherwise a unique path in the shared folder."""
    return (
        str(path)
        if path
        else OwnedFolder(spark, get_shared_folder(spark), f"{prefix}-").path
    )


def materialize_with_metrics(rows: DataFrame, **measures: Column) -> MaterializedTable:
    """Write ``rows`` to the shared folder, computing the given aggregates in the same pass."""
    spark = rows.sparkSession
    folder = OwnedFolder(spark, get_shared_folder(spark), "intermediate-")
    _register_for_cleanup(folder)
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *(value.alias(name) for name, value in measures.items())
        )
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    return MaterializedTable(
        materialized_df, observation.get if measures else {}, folder
    )


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> MaterializedTable:
    """Materialize the result of ``build`` and delete the intermediate tables that it created."""
    with intermediate_tables():
        table = materialize_with_metrics(build())
        _scope.get().remove(table.folder)
    _register_for_cleanup(table.folder)
    return table


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage."""
    return materialize_with_metrics(rows).rows


def materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    """Like ``materialize``, but return None if empty, so that callers can skip a branch."""
    table = materialize_with_metrics(rows, rows_written=F.count("*"))
    return table.rows if table.measures["rows_written"] else None


def clean_up_unscoped_tables(grace_period: timedelta) -> None:
    """Delete this process's unscoped intermediate tables that are older than ``grace_period``."""
    while _leftovers and _leftovers[0][0] <= datetime.now(UTC) - grace_period:
        _leftovers.popleft()[1].remove()


@contextmanager
def intermediate_tables() -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block on exit.

    DataFrames built in the block may depend on these tables, so write them out before exiting.
    """
    folders: list[OwnedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _register_for_cleanup(folder: OwnedFolder) -> None:
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    else:
        _leftovers.append((datetime.now(UTC), folder))
