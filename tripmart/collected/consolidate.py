"""Consolidate collected CSV files into a single dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.collected import LISTING_COLUMNS
from tripmart.operators.groups import with_group_aggregates
from tripmart.sources import SourceLike, open_source
from tripmart.sources.csv_files import (
    LATIN_1,
    CsvFiles,
    read_files,
    read_written_csv,
    write_csv,
)
from tripmart.sources.csv_records import positional_column_names
from tripmart.storage import require_no_path_overlap
from tripmart.workspace import intermediate_tables, materialize, resolve_output_path


def merge_csv_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    output: str,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Merge the given files, overwrite ``output`` as UTF-8 CSV, and return the written records.

    Columns are aligned by header name. Duplicates and raw values are preserved.
    """
    return _merge_csv_files(read_files(spark, paths), encoding, output, leading=())


def merge_collected_csv(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Merge the files in the source's ``collected_files`` table, as ``merge_csv_files`` does.

    The output has the standard listing columns followed by any extra columns. Only the standard
    columns are returned.
    """
    files = open_source(spark, source)["collected_files"]
    output = resolve_output_path(spark, output, "collected-csv")
    merged = _merge_csv_files(files, LATIN_1, output, leading=LISTING_COLUMNS)
    listings = merged.toDF(*positional_column_names(merged.columns)).select(
        positional_column_names(LISTING_COLUMNS)
    )
    return listings.toDF(*LISTING_COLUMNS)


def infer_collected_types(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Infer each column's type across all collected files and count its non-numeric values."""
    return CsvFiles(open_source(spark, source)["collected_files"]).column_types()


def resent_collected_files(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return byte-identical duplicates of earlier files, each with its ``original_file``.

    Merging does not deduplicate, so each such file duplicates all of its records. Empty files are
    ignored.
    """
    files = (
        open_source(spark, source)["collected_files"]
        .withColumns(
            {"bytes": F.length("csv_bytes"), "digest": F.sha2("csv_bytes", 256)}
        )
        .where(F.col("bytes") > 0)
        .select("file_name", "modified_at", "bytes", "digest")
    )
    earliest_file = F.min(F.struct("modified_at", "file_name"))["file_name"]
    return (
        with_group_aggregates(
            materialize(files), ["digest"], original_file=earliest_file
        )
        .where(F.col("file_name") != F.col("original_file"))
        .select("file_name", "modified_at", "bytes", "original_file")
    )


@intermediate_tables()
def _merge_csv_files(
    files: DataFrame, encoding: str, output: str, leading: Sequence[str]
) -> DataFrame:
    require_no_path_overlap(files, output)
    # Parse everything before writing, so a malformed file leaves the previous output intact.
    records = CsvFiles(files, encoding).stored_table(leading)
    if not records.columns:
        records = records.withColumns(dict.fromkeys(LISTING_COLUMNS, F.lit("")))
    write_csv(records, output)
    return read_written_csv(files.sparkSession, output, records.schema)
