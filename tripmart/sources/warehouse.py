"""Atomic table publishing, so that readers never see a partially written table."""

from __future__ import annotations

import json
import logging
import re
import threading
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions import named
from tripmart.session import run_concurrently, split_skewed_joins
from tripmart.sources import deltas
from tripmart.sources.loads import Delta, Load, Loads, PublishedTables, as_load
from tripmart.sources.schemas import empty_table
from tripmart.storage import Folder, OwnedFolder
from tripmart.workspace import resolve_output_path

log = logging.getLogger(__name__)

# A partition is compacted into one folder once it has this many appends.
MAX_APPENDS = 32
# How long a superseded load is retained for in-flight readers.
DEFAULT_GRACE_PERIOD = timedelta(hours=24)

_LOADS, _RELEASES = "_loads", "_releases"
_LOAD_NAME_PATTERN = re.compile(r"load_id=.+-(\d{8}T\d{6}Z)-[0-9a-f]{32}")
_LAYOUT_KEYS = ("partition_by", "sort_by", "properties", "hidden")
_EMPTY_TABLE_ENTRY = {
    "partition_by": None,
    "sort_by": [],
    "properties": {},
    "hidden": [],
    "folders": [],
    "rows": 0,
    "deltas": {},
}

Release = dict[str, Any]
TableEntry = dict[str, Any]

_release_lock = threading.Lock()
# Loads created by this process, by URI: those in progress, and completed ones it may clean up.
_pending_loads: set[str] = set()
_completed_loads: dict[str, OwnedFolder] = {}


class Warehouse(PublishedTables):
    """A folder of Parquet tables with atomic multi-table commits.

    Overwriting a Parquet folder empties it first, so a failed job would leave the dashboard with
    no data. Each load is therefore written to a new folder in ``_loads`` and committed through a
    small numbered manifest in ``_releases`` that lists the current folders of every table. Loads
    are not grouped by table, so a plain Parquet read can't mistake their parent folder for a
    table. Jobs that partially update the same table must not run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__()
        self.spark = spark
        self.folder = Folder(spark, path)
        self._known: Release = {"number": 0, "tables": {}, "properties": {}}
        split_skewed_joins(spark)

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot([name])[name]

    def __contains__(self, name: object) -> bool:
        return name in self._release()["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._release()["tables"])

    def __len__(self) -> int:
        return len(self._release()["tables"])

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata that jobs have published along with their tables."""
        return self._release()["properties"]

    @property
    def load_no(self) -> int:
        """The latest load number, which equals the number of published loads."""
        return self._release()["number"]

    def snapshot(
        self, names: Collection[str] | None = None, load_no: int | None = None
    ) -> dict[str, DataFrame]:
        """Return all or the named tables as of a single load, by default the latest."""
        release = self._release() if load_no is None else self._read_release(load_no)
        tables = {name: release["tables"][name] for name in names or release["tables"]}
        return {
            name: self._rows(table).drop(*table["hidden"])
            for name, table in tables.items()
        }

    def read(
        self, name: str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions, including hidden columns."""
        return self._rows(self._release()["tables"][name], partitions)

    def folders(self, name: str) -> list[str]:
        """Return a table's current Parquet folders, for external readers."""
        table = self._release()["tables"][name]
        if table["deltas"]:
            raise ValueError(
                f"{name} has changes that aren't in its folders; compact it first"
            )
        return [self.folder / folder for folder in table["folders"]]

    def partition_column(self, name: str) -> str | None:
        """Return the partition column, or None if the table is unpartitioned or doesn't exist."""
        return self._table(name)["partition_by"]

    def table_properties(self, name: str) -> dict[str, Any]:
        """Return the properties of a table's latest load; empty if the table doesn't exist."""
        return self._table(name)["properties"]

    def partitions(self, name: str) -> list[str]:
        return sorted(set(map(_parse_partition_value, self.folders(name))))

    def appending(self, name: str, df: DataFrame) -> Load:
        """Build a load that appends to a partitioned table and compacts fragmented partitions."""
        append_counts = Counter(map(_parse_partition_value, self.folders(name)))
        fragmented = [
            partition
            for partition, count in append_counts.items()
            if count >= MAX_APPENDS
        ]
        df = self.read(name, fragmented).unionByName(df)
        return replace(
            _as_load_with_layout(df, self._table(name)), replacing=fragmented
        )

    def changing(self, name: str, keys_df: DataFrame, df: DataFrame) -> Load:
        """Build a load that replaces all existing rows matching ``keys_df`` with ``df``.

        Keys must be distinct and non-null. Only a delta is written until the accumulated deltas
        reach the compaction threshold.
        """
        table = self._release()["tables"][name]
        key_columns = keys_df.columns
        delta = deltas.as_delta(df, keys_df)
        delta_sizes = list(table["deltas"].values())
        if (
            sum(delta_sizes) >= deltas.COMPACTION_RATIO * table["rows"]
            or table.get("key", key_columns) != key_columns
        ):
            return _as_load_with_layout(
                deltas.apply_delta(self._rows(table), delta, key_columns), table
            )
        retained_deltas = dict(
            list(table["deltas"].items())[
                : len(delta_sizes) - deltas.count_deltas_to_merge(delta_sizes)
            ]
        )
        deltas_to_merge = [
            self._delta(table, folder)
            for folder in list(table["deltas"])[len(retained_deltas) :]
        ]
        df = deltas.merge_deltas([*deltas_to_merge, delta], key_columns).hint(
            "rebalance"
        )
        return Load(df, delta=Delta(key_columns, table["folders"], retained_deltas))

    def compact(self, *names: str) -> dict[str, int]:
        """Rewrite all or the named tables that have deltas, and return their row counts."""
        tables = {name: self._table(name) for name in names or self}
        to_compact = {name: table for name, table in tables.items() if table["deltas"]}
        loads = {
            name: _as_load_with_layout(self._rows(table), table)
            for name, table in to_compact.items()
        }
        return self.publish(loads) if loads else {}

    def publish(
        self, tables: Loads, properties: Mapping[str, Any] | None = None
    ) -> dict[str, int]:
        """Write all tables, then commit them atomically together with ``properties``."""
        loads = {name: as_load(table) for name, table in tables.items()}
        started_at = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
        parent = self.folder / _LOADS
        targets = {
            n: OwnedFolder(self.spark, parent, f"load_id={n}-{started_at}-")
            for n in loads
        }
        targets_by_uri = {
            f"{self.folder.uri}/{_LOADS}/{target.name}": target
            for target in targets.values()
        }
        _pending_loads.update(targets_by_uri)
        try:
            metrics = _write_loads(self.spark, loads, targets)
            _completed_loads.update(targets_by_uri)
            with _release_lock:
                while not self._try_release(loads, targets, metrics, properties or {}):
                    log.info(
                        "Another job published first; adding this load to its release"
                    )
        finally:
            _pending_loads.difference_update(targets_by_uri)
        return self._report(metrics)

    def versions(self) -> dict[tuple[str, int], bool]:
        """Map each table version, as (name, load number), to whether all its files still exist."""
        return {
            (name, release["number"]): all(map(self.folder.has, _all_folders(table)))
            for release in self._history()
            for name, table in release["tables"].items()
            if table.get("load_no") == release["number"]
        }

    def expired(self, grace_period: timedelta) -> list[str]:
        """Return the loads and partitions neither referenced nor created within ``grace_period``.

        The period must exceed the duration of the slowest read, and of the slowest load in another
        process.
        """
        cutoff = datetime.now(UTC) - grace_period
        matches = filter(
            None, map(_LOAD_NAME_PATTERN.fullmatch, self.folder.names(_LOADS))
        )
        old_loads = [
            f"{_LOADS}/{match[0]}"
            for match in matches
            if datetime.fromisoformat(match[1]) <= cutoff
        ]
        old_loads = [
            load
            for load in old_loads
            if f"{self.folder.uri}/{load}" not in _pending_loads
        ]
        referenced: set[str] = set()
        for release in self._history():
            referenced.update(
                *(_all_folders(table) for table in release["tables"].values())
            )
            if release.get("time", 0) <= cutoff.timestamp():
                break
        partially_referenced, candidates = {
            folder.rpartition("/")[0] for folder in referenced
        }, []
        for load in old_loads:
            entries = self.folder.names(load) if load in partially_referenced else []
            candidates += [f"{load}/{entry}" for entry in entries if "=" in entry] or [
                load
            ]
        return [
            f"{self.folder.uri}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def free_own_loads(self, grace_period: timedelta) -> list[str]:
        """Delete the fully ``expired`` loads written by this process and return their URIs."""
        expired_uris = [
            uri for uri in self.expired(grace_period) if uri in _completed_loads
        ]
        for uri in expired_uris:
            if load_folder := _completed_loads.pop(uri, None):
                load_folder.remove()
        return expired_uris

    def _table(self, name: str) -> TableEntry:
        return self._release()["tables"].get(name, _EMPTY_TABLE_ENTRY)

    def _rows(
        self, table: TableEntry, partitions: Collection[object] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        partition_column = table["partition_by"]
        folders = (
            table["folders"]
            if partitions is None
            else _filter_folders_by_partition(table["folders"], partitions)
        )
        if not folders:
            df = empty_table(self.spark, schema)
        else:
            reader = self.spark.read.schema(schema)
            if partition_column:
                reader = reader.option(
                    "basePath", self.folder / folders[0].split("/")[0]
                )
            df = reader.parquet(*(self.folder / folder for folder in folders))
            df = df.select(*map(named, schema.names)) if partition_column else df
        if not table["deltas"]:
            return df
        delta_dfs = [self._delta(table, folder) for folder in table["deltas"]]
        df = deltas.apply_delta(
            df, deltas.merge_deltas(delta_dfs, table["key"]), table["key"]
        )
        return (
            df
            if partitions is None
            else df.where(named(partition_column).isin(*partitions))
        )

    def _delta(self, table: TableEntry, folder: str) -> DataFrame:
        schema = StructType.fromJson(table["schema"]).add(
            deltas.MARKER_COLUMN, "boolean"
        )
        return self.spark.read.schema(schema).parquet(self.folder / folder)

    def _release(self) -> Release:
        """Return the latest release. Earlier ones may have been deleted, oldest first."""
        number = self._known["number"]
        if not self.folder.has(_release_file(number)):
            names = [
                name for name in self.folder.names(_RELEASES) if name.endswith(".json")
            ]
            number = int(names[-1].removesuffix(".json")) if names else 0
        while self.folder.has(_release_file(number + 1)):
            number += 1
        if number > self._known["number"]:
            self._known = self._read_release(number)
        return self._known

    def _read_release(self, number: int) -> Release:
        release = json.loads(self.folder.read_text(_release_file(number)))
        tables = {
            name: _EMPTY_TABLE_ENTRY | table
            for name, table in release["tables"].items()
        }
        return release | {"tables": tables}

    def _history(self) -> Iterator[Release]:
        """Yield the retained releases, newest first."""
        number = self.load_no
        while self.folder.has(_release_file(number)):
            yield self._read_release(number)
            number -= 1

    def _try_release(
        self,
        loads: Mapping[str, Load],
        targets: Mapping[str, OwnedFolder],
        metrics: Mapping[str, Mapping[str, Any]],
        properties: Mapping[str, Any],
    ) -> bool:
        release = deepcopy(self._release())
        release.update(number=release["number"] + 1, time=datetime.now(UTC).timestamp())
        release["properties"].update(properties)
        for name, load in loads.items():
            existing = release["tables"].get(
                name, _EMPTY_TABLE_ENTRY | {"partition_by": load.partition_by}
            )
            table = _build_table_entry(
                name, existing, load, targets[name], metrics[name]["row_count"]
            )
            release["tables"][name] = table | {"load_no": release["number"]}
        return self.folder.create_text(
            _release_file(release["number"]), json.dumps(release)
        )


WarehouseLike = str | PathLike | PublishedTables | None


def open_warehouse(spark: SparkSession, warehouse: WarehouseLike) -> PublishedTables:
    """Return the given warehouse, open one by path, or create one in the shared folder if None."""
    if isinstance(warehouse, PublishedTables):
        return warehouse
    return Warehouse(spark, resolve_output_path(spark, warehouse, "warehouse"))


def open_updatable(spark: SparkSession, warehouse: WarehouseLike) -> Warehouse:
    """Like ``open_warehouse``, for jobs that need partial updates or time travel."""
    opened = open_warehouse(spark, warehouse)
    if not isinstance(opened, Warehouse):
        raise TypeError("This job needs a warehouse folder")
    return opened


def is_warehouse(folder: Folder) -> bool:
    return folder.has(_RELEASES)


def _release_file(number: int) -> str:
    return f"{_RELEASES}/{number:012d}.json"


def _all_folders(table: TableEntry) -> list[str]:
    return [*table["folders"], *table["deltas"]]


def _as_load_with_layout(df: DataFrame, table: TableEntry) -> Load:
    return Load(df, **{setting: table[setting] for setting in _LAYOUT_KEYS})


def _write_loads(
    spark: SparkSession, loads: Mapping[str, Load], targets: Mapping[str, OwnedFolder]
) -> dict[str, dict[str, Any]]:
    try:
        return run_concurrently(
            spark, lambda name: _write(loads[name], targets[name].path), loads
        )
    except Exception:
        for target in targets.values():
            target.remove()
        raise


def _write(load: Load, path: str) -> dict[str, Any]:
    df = load.rows
    partition_columns = [load.partition_by] if load.partition_by else []
    if partition_columns:
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        df = df.hint("rebalance", *partition_columns)
    if load.sort_by:
        df = df.sortWithinPartitions(
            *partition_columns, *map(F.asc_nulls_last, load.sort_by)
        )
    observation = Observation()
    metrics = (metric.alias(name) for name, metric in load.all_measures().items())
    df.observe(observation, *metrics).write.partitionBy(partition_columns).parquet(path)
    return observation.get


def _build_table_entry(
    name: str, existing: TableEntry, load: Load, target: OwnedFolder, row_count: int
) -> TableEntry:
    """Build a table's manifest entry for the release that publishes ``load``."""
    folder = f"{_LOADS}/{target.name}"
    if load.delta:
        if existing["folders"] != load.delta.base:
            raise RuntimeError(
                f"{name} was replaced while its changes were computed; run again"
            )
        return existing | {
            "key": load.delta.key,
            "deltas": {**load.delta.earlier, folder: row_count},
        }

    folders = [folder]
    if load.partition_by:
        folders = [f"{folder}/{entry}" for entry in target.names() if "=" in entry]
    if load.replacing is not None:
        if existing["partition_by"] != load.partition_by:
            raise ValueError(
                f"{name} isn't stored by {load.partition_by}; load it whole first"
            )
        if existing["deltas"]:
            raise ValueError(
                f"{name} has changes that aren't in its folders; compact it first"
            )
        replaced = set(
            _filter_folders_by_partition(existing["folders"], load.replacing)
        )
        retained = [folder for folder in existing["folders"] if folder not in replaced]
        # The row count is only used to trigger compaction, so an estimate is enough.
        row_count += (
            existing["rows"] * len(retained) // max(len(existing["folders"]), 1)
        )
        folders = retained + folders
    layout = {setting: getattr(load, setting) for setting in _LAYOUT_KEYS}
    return layout | {
        "schema": load.rows.schema.jsonValue(),
        "folders": folders,
        "rows": row_count,
    }


def _filter_folders_by_partition(
    folders: Sequence[str], partitions: Collection[object]
) -> list[str]:
    partition_values = set(map(str, partitions))
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]


def _parse_partition_value(folder: str) -> str:
    return folder.rsplit("=", 1)[-1]
