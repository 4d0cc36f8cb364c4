"""Read CSV files with differing headers, and write CSV losslessly.

Spark's CSV reader aligns columns across files by position, can't read files stored in a table, and
can't distinguish a short record (valid) from an extra field or an unclosed quote (malformed).
Files are therefore read as binary and parsed within each task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import MapType, StringType, StructField, StructType

from tripmart.session import overridden
from tripmart.sources.csv_records import (
    MISSING_TOKENS,
    positional_column_names,
    record_batches,
)
from tripmart.storage import require_no_path_overlap
from tripmart.workspace import materialize

LATIN_1 = "latin-1"
# Maximum number of columns that Spark's CSV reader accepts.
MAX_COLUMNS = 20480

_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
_NUMBER_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"

_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}


def read_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, directories or globs into ``file_name``, ``modified_at`` and ``csv_bytes``."""
    paths = paths if isinstance(paths, str) else list(paths)
    return _select_file_columns(spark.read.format("binaryFile").load(paths))


def stream_files(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream a directory's existing and new files, with the same columns as ``read_files``."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return _select_file_columns(reader.format("binaryFile").schema(schema).load(path))


def _select_file_columns(files_df: DataFrame) -> DataFrame:
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return files_df.select("path", modified_at, "content").toDF(
        "file_name", "modified_at", "csv_bytes"
    )


class CsvFiles:
    """Parser for a DataFrame of CSV files that aligns columns by exact header name."""

    def __init__(self, files_df: DataFrame, encoding: str = LATIN_1):
        self._files = files_df
        self._encoding = encoding

    def column_names(self) -> list[str]:
        """Return distinct header names in order of first appearance, with files sorted by name."""
        return _collect_header_names(self._parsed([], unwritten=[]))

    def records(
        self,
        names: Sequence[str],
        keep: Sequence[str] = (),
        as_written: bool = False,
        spread: bool = True,
    ) -> DataFrame:
        """Return one row per record, with the ``keep`` columns followed by the ``names`` columns.

        ``keep`` may list ``record_no`` and file-level columns. A value is null if it is absent from
        the file or record, or is a missing-value token. ``as_written`` adds a map column of that
        name with all the record's raw fields, tokens included.

        Quoted line breaks make a file unsplittable, so ``spread`` rebalances its records across
        tasks after parsing. This is unnecessary if the next step shuffles or stores them.
        """
        df = self._parsed(names, keep, [] if as_written else None).where(
            "record_no > 0"
        )
        value_columns = (
            F.col(column).alias(name)
            for column, name in zip(positional_column_names(names), names)
        )
        df = df.hint("rebalance") if spread else df
        return df.select(*keep, *value_columns, *(["as_written"] if as_written else []))

    def stored_table(self, leading_names: Sequence[str]) -> DataFrame:
        """Parse all records in one pass, returning the ``leading_names`` columns before the rest.

        The remaining column names are known only after that pass, so its result is materialized.
        """
        parsed_df = materialize(self._parsed(leading_names, unwritten=leading_names))
        extra_names = _collect_header_names(parsed_df)
        raw_values = (F.col("as_written")[name] for name in extra_names)
        extra_columns = (
            F.when(~value.isin(*MISSING_TOKENS), value) for value in raw_values
        )
        df = parsed_df.where("record_no > 0").select(
            *positional_column_names(leading_names), *extra_columns
        )
        return df.toDF(*leading_names, *extra_names)

    def column_types(self) -> DataFrame:
        """Infer the narrowest type that fits each column's values, with the supporting counts."""
        is_header = F.col("record_no") == 0
        field = F.col("field")
        value = F.when(~is_header & ~field.isin(*MISSING_TOKENS), field)
        stats_df = (
            self._parsed([], unwritten=[])
            .select("record_no", F.explode("as_written").alias("column_name", "field"))
            .groupBy("column_name")
            .agg(
                F.count_if(is_header).alias("files"),
                F.count(value).alias("filled"),
                F.count_if(~value.rlike(_NUMBER_PATTERN)).alias("non_numeric"),
                F.bool_and(value.rlike(_INTEGER_PATTERN)).alias("all_whole"),
            )
        )
        inferred = F.when(F.col("non_numeric") > 0, "string").when(
            F.col("all_whole"), "bigint"
        )
        return stats_df.withColumn("inferred_type", inferred.otherwise("double")).drop(
            "all_whole"
        )

    def _parsed(
        self,
        names: Sequence[str],
        keep: Sequence[str] = (),
        unwritten: Sequence[str] | None = None,
    ) -> DataFrame:
        file_columns = [
            name for name in dict.fromkeys(["file_name", *keep]) if name != "record_no"
        ]
        files_df = self._files.select(*file_columns, "csv_bytes")
        schema = StructType(files_df.schema.fields[:-1]).add("record_no", "long")
        for column in positional_column_names(names):
            schema.add(column, StringType())
        if unwritten is not None:
            schema.add("as_written", MapType(StringType(), StringType()))
        parse = partial(
            record_batches, encoding=self._encoding, names=names, unwritten=unwritten
        )
        return files_df.mapInArrow(parse, schema)


def _collect_header_names(parsed_df: DataFrame) -> list[str]:
    names = F.posexplode(F.map_keys("as_written")).alias("position", "column_name")
    first_seen = F.min(F.struct("file_name", "position")).alias("first")
    headers_df = parsed_df.where("record_no = 0").select("file_name", names)
    rows = (
        headers_df.groupBy("column_name")
        .agg(first_seen)
        .orderBy("first")
        .take(MAX_COLUMNS + 1)
    )
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"Over {MAX_COLUMNS} different column names; do files lack a header?"
        )
    return [row.column_name for row in rows]


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str = LATIN_1,
    schema: StructType | None = None,
) -> DataFrame:
    """Read CSV files into one DataFrame. Without a schema, types are inferred from all values."""
    files = CsvFiles(read_files(spark, paths), encoding)
    if schema is None:
        types = dict.fromkeys(files.column_names())
        types.update(
            files.column_types().select("column_name", "inferred_type").take(len(types))
        )
    else:
        types = {field.name: field.dataType for field in schema}
    raw_df = files.records(list(types)).toDF(*positional_column_names(types))
    return raw_df.select(
        *(raw_df[i].cast(types[name]).alias(name) for i, name in enumerate(types))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV, preserving quotes, line breaks and surrounding spaces."""
    require_no_path_overlap(df, path)
    settings = (
        {"spark.sql.caseSensitive": True} if _has_case_collisions(df.columns) else {}
    )
    with overridden(df.sparkSession, settings):
        df.write.options(**writer_options(len(df.columns))).csv(path, mode="overwrite")


def writer_options(num_columns: int) -> dict[str, object]:
    """Return the ``write_csv`` options for a given column count, also usable for streaming."""
    return {
        **_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "emptyValue": "",
        # A record with a single empty field would otherwise be a blank line, which readers skip.
        "quoteAll": num_columns == 1,
    }


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, matching columns by position. Only empty fields become null."""
    names = (
        positional_column_names(schema)
        if _has_case_collisions(schema.names)
        else schema.names
    )
    read_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(names, schema)]
    )
    df = spark.read.options(**_DIALECT).csv(
        path, read_schema, multiLine=True, mode="FAILFAST"
    )
    return df.toDF(*schema.names)


def _has_case_collisions(names: Sequence[str]) -> bool:
    return len({name.lower() for name in names}) < len(names)
