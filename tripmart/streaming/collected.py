"""Streaming ingestion of collected CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.collected import LISTING_COLUMNS
from tripmart.sources import WarehouseLike
from tripmart.sources.csv_files import CsvFiles, read_written_csv, writer_options
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

RECORDS_TABLE = "collected_records"


def stream_collected_files(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseLike = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new file's records exactly once to the UTF-8 CSV folder ``collected_records``.

    The sink's schema is fixed, so any extra columns are stored as JSON in ``other_fields``.
    Returns the record, name and price counts per file. Raises if the output already exists but
    its checkpoint is missing.
    """
    job = StreamJob(spark, RECORDS_TABLE, source, warehouse, pace)
    extra_fields = F.map_filter(
        "as_written", lambda name, _: ~name.isin(*LISTING_COLUMNS)
    )
    records = (
        CsvFiles(job.arrivals("collected_files"))
        .records(LISTING_COLUMNS, keep=["file_name"], as_written=True, spread=False)
        .withColumn(
            "other_fields", F.when(F.size(extra_fields) > 0, F.to_json(extra_fields))
        )
        .drop("as_written")
    )
    output_path = job.warehouse.folder / RECORDS_TABLE
    # With a new checkpoint, Spark would skip batches whose IDs are in the sink's metadata log.
    if (
        job.warehouse.folder.names(f"{RECORDS_TABLE}/_spark_metadata")
        and not job.has_checkpoint()
    ):
        recovery_hint = "Restore it, or move that folder away to rebuild it"
        raise RuntimeError(f"The checkpoint of {output_path} is lost. {recovery_hint}")
    options = writer_options(len(records.columns))
    job.run(records.writeStream.format("csv").options(path=output_path, **options))
    return (
        read_written_csv(spark, output_path, records.schema)
        .groupBy(F.coalesce("file_name", F.lit("")).alias("file_name"))
        .agg(
            F.count("*").alias("records"),
            F.count("name").alias("named_records"),
            F.count("entry_price").alias("priced_records"),
        )
    )
