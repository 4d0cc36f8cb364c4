"""JSON table snapshots, the interchange format between pipeline stages."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tripmart.functions.times import duration_to_text
from tripmart.operators.cleaning import (
    TIMESTAMP_TYPES,
    normalize_missing,
    normalize_timestamps,
)
from tripmart.operators.profiling import FLOAT_TYPES
from tripmart.session import run_concurrently
from tripmart.sources.schemas import VISIT_TIME_COLUMNS, conform
from tripmart.sources.tables import Tables
from tripmart.storage import Folder, require_no_path_overlap

# Gzip is not splittable, so cap the file size to let a table be read in parallel.
RECORDS_PER_GZIP_FILE = 250_000

_SCHEMA_FILE = "_schema"
# Higher compression levels are much slower for little additional saving.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FIVE"}
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def to_json_records(df: DataFrame) -> DataFrame:
    """Format timestamps (to the second) and durations as strings, and replace NaN with null."""
    durations = {
        field.name: duration_to_text(field.name)
        for field in df.schema
        if field.name in VISIT_TIME_COLUMNS and isinstance(field.dataType, IntegralType)
    }
    return normalize_missing(normalize_timestamps(df)).withColumns(durations)


def write_snapshot(
    spark: SparkSession, tables: Tables, path: str, compressed: bool = False
) -> None:
    """Overwrite one JSON Lines directory per table. Records include every column, even if null.

    Repeated field names make up most of the output, so ``compressed`` files are far smaller.
    The readers accept both compressed and uncompressed files.
    """
    folder = Folder(spark, path)
    options = (
        {**_GZIP_OPTIONS, "maxRecordsPerFile": RECORDS_PER_GZIP_FILE}
        if compressed
        else {}
    )

    def write_table(name: str) -> None:
        records_df = to_json_records(tables[name])
        require_no_path_overlap(records_df, folder / name)
        writer = records_df.write.options(**options)
        writer.json(folder / name, mode="overwrite", ignoreNullFields=False)
        folder.create_text(f"{name}/{_SCHEMA_FILE}", records_df.schema.json())

    run_concurrently(spark, write_table, tables)


def read_records(
    spark: SparkSession, path: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read ``write_snapshot`` output with its stored schemas, leaving time columns as strings."""
    folder = Folder(spark, path)

    def load_schema(name: str) -> StructType:
        return StructType.fromJson(
            json.loads(folder.read_text(f"{name}/{_SCHEMA_FILE}"))
        )

    return {name: _read(spark, folder / name, load_schema(name)) for name in names}


def read_snapshot(
    spark: SparkSession, path: str, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Read tables and conform them to their declared schemas. Malformed JSON fails the job."""
    return {
        name: conform(
            _read(spark, f"{path}/{name}", _record_schema(schema)), name, schema
        )
        for name, schema in schemas.items()
    }


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, failing on any non-blank line that is not exactly one JSON object.

    Spark's parser ignores anything after the first value on a line. Each line is therefore wrapped
    in an array with a random sentinel object, which must be parsed as the second element.
    Floats are parsed as strings, which accepts a quoted "Infinity" but rejects an unquoted NaN.
    """
    sentinel = f"end_{uuid4().hex}"
    parse_schema = StructType().add(sentinel, BooleanType())
    for field in schema:
        is_float = isinstance(field.dataType, FLOAT_TYPES)
        parse_schema.add(field.name, StringType() if is_float else field.dataType)
    wrapped = F.concat(F.lit("["), "value", F.lit(f',{{"{sentinel}":true}}]'))
    lines_df = spark.read.text(path).where(F.col("value").rlike(r"\S"))
    # Wrapping from_json in a generator parses each line once, whichever columns are selected.
    parsed = F.explode(
        F.array(F.from_json(wrapped, ArrayType(parse_schema), _STRICT_READ_OPTIONS))
    )
    pair = F.col("pair")
    is_valid = F.get(pair, 0).isNotNull() & F.get(pair, 1)[sentinel]
    message = f"[MALFORMED_RECORD] A line in {path} is not one JSON object"
    valid_df = lines_df.select(parsed.alias("pair")).where(
        F.assert_true(is_valid, message).isNull()
    )
    return valid_df.select(
        *(pair[0][f.name].cast(f.dataType).alias(f.name) for f in schema)
    )


def _record_schema(schema: StructType) -> StructType:
    def to_json_field(field: StructField) -> StructField:
        is_time = (
            isinstance(field.dataType, TIMESTAMP_TYPES)
            or field.name in VISIT_TIME_COLUMNS
        )
        return StructField(field.name, StringType()) if is_time else field

    return StructType([to_json_field(field) for field in schema])
