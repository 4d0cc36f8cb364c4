"""Load specifications and the interface shared by all warehouse implementations."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delta:
    """Marks a load as changes by ``key`` on top of ``base`` directories and ``earlier`` deltas."""

    key: Sequence[str]
    base: Sequence[str]
    earlier: Mapping[str, int]


@dataclass(frozen=True)
class Load:
    """A DataFrame to publish and how to write it to the target table.

    ``partition_by`` creates one directory per value of that column (such as a month). ``replacing``
    then lists the partitions to overwrite; an empty collection makes the load an append. Without
    ``replacing`` or ``delta``, the load overwrites the whole table. ``hidden`` columns are internal
    job metadata, not exposed to readers. ``measures`` are aggregate metrics collected on write.
    """

    rows: DataFrame
    partition_by: str | None = None
    replacing: Collection[object] | None = None
    sort_by: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    hidden: Sequence[str] = ()
    measures: Mapping[str, Column] = field(default_factory=dict)
    delta: Delta | None = None

    def all_measures(self) -> dict[str, Column]:
        return {"row_count": F.count("*"), **self.measures}


Loads = Mapping[str, DataFrame | Load]


def as_load(table: DataFrame | Load) -> Load:
    return table if isinstance(table, Load) else Load(table)


class PublishedTables(Mapping[str, DataFrame]):
    """Base class for warehouses that publish and read tables by name.

    ``measured`` holds the ``row_count`` and metrics of each table's last load via this instance.
    """

    def __init__(self) -> None:
        self.measured: dict[str, dict[str, Any]] = {}

    @abstractmethod
    def publish(self, tables: Loads) -> dict[str, int]:
        """Write the tables, and return the number of rows written to each."""

    def snapshot(self, names: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Return the current version of the named tables (all tables by default)."""
        return {name: self[name] for name in names or self}

    def register_views(
        self, names: Collection[str] | None = None
    ) -> dict[str, DataFrame]:
        """Register a snapshot of the named tables (all tables by default) as temporary views."""
        tables = self.snapshot(names)
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return tables

    def _report(self, metrics_by_table: Mapping[str, dict[str, Any]]) -> dict[str, int]:
        self.measured.update(metrics_by_table)
        for name, metrics in metrics_by_table.items():
            log.info("Loaded %s: %d rows", name, metrics["row_count"])
        return {
            name: metrics["row_count"] for name, metrics in metrics_by_table.items()
        }
