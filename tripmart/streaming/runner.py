"""Exactly-once micro-batch writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmart.session import overridden
from tripmart.sources import Loads, ParquetSource, Tables, WarehouseLike, open_updatable
from tripmart.sources.schemas import empty_table
from tripmart.sources.warehouse import DEFAULT_GRACE_PERIOD
from tripmart.storage import Folder
from tripmart.workspace import intermediate_tables

BATCHES_BETWEEN_CLEANUPS = 50


@dataclass(frozen=True)
class Pace:
    """Trigger settings. With ``every``, such as ``"5 minutes"``, the query runs until stopped."""

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A streaming job from a source folder to a warehouse that stores its table and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str | PathLike,
        warehouse: WarehouseLike,
        trigger_config: Pace,
        spark_conf: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.warehouse = open_updatable(spark, warehouse)
        self._name = name
        self._source = str(source)
        self._pace = trigger_config
        self._settings = spark_conf or {}
        self._checkpoint = Folder(spark, self.warehouse.folder / f"_streams/{name}")
        self._last_batch = f"{name}.last_batch"

    def arrivals(self, table: str) -> DataFrame:
        return ParquetSource(self.spark, self._source).stream(
            table, self._pace.files_per_batch
        )

    def current(self, *tables: str) -> Tables:
        """Take a fresh snapshot of source tables, so that a long-running stream sees new files."""
        return ParquetSource(self.spark, self._source).snapshot(tables)

    def maintain(
        self,
        stream: DataFrame,
        initialize: Callable[[DataFrame], Loads],
        update: Callable[[DataFrame], Loads],
        output_mode: str = "append",
    ) -> None:
        """Publish the result of ``initialize`` for the first batch and ``update`` for later ones.

        The batch ID is committed together with the tables. If the job stops before Spark has
        checkpointed the batch, the replay is detected by that ID and skipped. If the checkpoint
        is lost, the stream reprocesses all files, and readers see the old tables until its first
        batch is committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                self._publish(initialize, batch_df, batch_id)
            # Complete-mode batches are idempotent, and must be computed to advance the state.
            elif (
                output_mode == "complete"
                or batch_id > self.warehouse.properties[self._last_batch]
            ):
                self._publish(update, batch_df, batch_id)
            if batch_id and batch_id % BATCHES_BETWEEN_CLEANUPS == 0:
                self.warehouse.free_own_loads(DEFAULT_GRACE_PERIOD)

        self.run(stream.writeStream.outputMode(output_mode).foreachBatch(process_batch))
        if self._name not in self.warehouse:
            self._publish(initialize, empty_table(self.spark, stream.schema), -1)

    def has_checkpoint(self) -> bool:
        return self._checkpoint.has("metadata")

    def run(self, writer: DataStreamWriter) -> None:
        interval = self._pace.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query captures the session config when it starts.
        with overridden(self.spark, self._settings):
            query = writer.trigger(**trigger).start(
                checkpointLocation=self._checkpoint.path
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _publish(
        self,
        build_loads: Callable[[DataFrame], Loads],
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        with intermediate_tables():
            self.warehouse.publish(build_loads(batch_df), {self._last_batch: batch_id})
