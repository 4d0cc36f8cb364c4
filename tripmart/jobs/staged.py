"""Star schema refresh split into separately schedulable extract, transform and load stages."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import normalize_missing, normalize_timestamps
from tripmart.plans import STAR_SCHEMAS, StarSchema, as_loads, route_star
from tripmart.session import run_concurrently
from tripmart.sources import (
    SourceLike,
    Tables,
    WarehouseLike,
    open_source,
    open_warehouse,
)
from tripmart.sources.json_snapshots import read_records, write_snapshot
from tripmart.sources.schemas import SOURCE_SCHEMAS, conform
from tripmart.storage import Folder
from tripmart.workspace import intermediate_tables, materialize, resolve_output_path

log = logging.getLogger(__name__)

STAGES = ("extract", "transform", "load")


class StagedRefresh(ABC):
    """A scheduled ETL run whose stages share data only through the ``handoff`` staging directory.

    Each stage writes a completion marker there, so rerunning a stage or the whole job skips
    completed stages. Use a new directory for each scheduled run.
    """

    star: StarSchema

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike | None,
        warehouse: WarehouseLike = None,
        handoff: str | None = None,
    ):
        self.spark = spark
        self.source = source
        self.warehouse = open_warehouse(spark, warehouse)
        self.handoff = Folder(spark, resolve_output_path(spark, handoff, "handoff"))
        self.extracted = self.handoff / "extracted"
        self.transformed = self.handoff / "transformed"

    def run(self, retries: int = 1) -> None:
        """Run all stages that haven't finished."""
        for stage in STAGES:
            self.run_stage(stage, retries)

    def run_stage(self, stage: str, retries: int = 1) -> None:
        """Run one stage, retrying up to ``retries`` times before re-raising the error."""
        for upstream_stage in STAGES[: STAGES.index(stage)]:
            if not self.finished(upstream_stage):
                raise RuntimeError(
                    f"Can't {stage} before {upstream_stage} has finished"
                )
        while not self.finished(stage):
            try:
                with intermediate_tables():
                    getattr(self, stage)()
            except Exception as exc:
                if not retries:
                    raise
                retries -= 1
                log.warning(
                    "Stage %s failed with %s; trying again", stage, type(exc).__name__
                )
            else:
                self.handoff.create_text(f"{stage}.finished", "")

    def finished(self, stage: str) -> bool:
        return self.handoff.has(f"{stage}.finished")

    def _sources(self) -> Tables:
        return open_source(self.spark, self.source).snapshot(self.star.sources)

    @abstractmethod
    def extract(self) -> None:
        """Copy the source tables to the staging directory."""

    @abstractmethod
    def transform(self) -> None:
        """Build the star from the extracted tables only and write it to the staging directory."""

    @abstractmethod
    def load(self) -> None:
        """Replace the warehouse's tables with the transformed ones."""


class StagedDestinationRefresh(StagedRefresh):
    """Destination star refresh, staged as Parquet with timestamps as second-precision strings."""

    star = STAR_SCHEMAS["destinations"]

    def extract(self) -> None:
        tables = self._sources()
        cleaned_tables = {
            name: normalize_missing(normalize_timestamps(tables[name]))
            for name in tables
        }
        self._write(cleaned_tables, self.extracted)

    def transform(self) -> None:
        tables = self._read(self.star.sources, self.extracted)
        star_tables = {
            name: builder(tables) for name, builder in self.star.builders.items()
        }
        self._write(star_tables, self.transformed)

    def load(self) -> None:
        self.warehouse.publish(
            as_loads(self._read(self.star.builders, self.transformed))
        )

    def _write(self, tables: Tables, path: str) -> None:
        def write_table(name: str) -> None:
            tables[name].write.parquet(f"{path}/{name}", mode="overwrite")

        run_concurrently(self.spark, write_table, tables)

    def _read(self, names: Iterable[str], path: str) -> Tables:
        return run_concurrently(
            self.spark, lambda name: self.spark.read.parquet(f"{path}/{name}"), names
        )


class StagedRouteRefresh(StagedRefresh):
    """Route star refresh, staged as JSON. Sign-up dates are strings that retain the time of day."""

    star = STAR_SCHEMAS["routes"]

    def extract(self) -> None:
        write_snapshot(self.spark, self._sources(), self.extracted, compressed=True)

    def transform(self) -> None:
        records = read_records(self.spark, self.extracted, self.star.sources)
        tables = {name: conform(df, name) for name, df in records.items()}
        # JSON parsing is slow, so materialize the stops once for the dimension, fact and row count.
        stops = tables["route_details"].select(SOURCE_SCHEMAS["route_details"].names)
        observation = Observation()
        tables["route_details"] = materialize(
            stops.observe(observation, F.count("*").alias("stops"))
        )
        builders = {
            **self.star.builders,
            "dim_users": partial(route_star.dim_users, keep_time=True),
            "routes_fact": partial(
                route_star.routes_fact, stop_count=observation.get["stops"]
            ),
        }
        star_tables = {name: builder(tables) for name, builder in builders.items()}
        write_snapshot(self.spark, star_tables, self.transformed, compressed=True)

    def load(self) -> None:
        records = read_records(self.spark, self.transformed, self.star.builders)
        self.warehouse.publish(as_loads(records))


STAGED_REFRESHES = {
    "destinations": StagedDestinationRefresh,
    "routes": StagedRouteRefresh,
}


def staged_refresh(
    spark: SparkSession,
    star: str,
    source: SourceLike | None = None,
    warehouse: WarehouseLike = None,
    handoff: str | None = None,
    stages: Sequence[str] = STAGES,
    retries: int = 1,
) -> None:
    """Run the given stages of a scheduled star schema refresh. Only extract requires ``source``."""
    job = STAGED_REFRESHES[star](spark, source, warehouse, handoff)
    for stage in stages:
        job.run_stage(stage, retries)
