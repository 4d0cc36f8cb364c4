"""Schema-driven cleaning of whole DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType, TimestampType

from tripmart.functions import named
from tripmart.functions.numbers import nan_to_null
from tripmart.functions.times import format_timestamp, try_parse_timestamp
from tripmart.operators.profiling import (
    FLOAT_TYPES,
    columns_of_type,
    timestamp_evidence,
)

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = columns_of_type(df, FLOAT_TYPES)
    return df.withColumns({name: nan_to_null(named(name)) for name in float_cols})


def normalize_timestamps(
    df: DataFrame, detect: bool = False, extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Format every timestamp column as a ``yyyy-MM-dd HH:mm:ss`` string.

    With ``detect``, string columns whose values all parse as timestamps are reformatted too.
    Detecting them requires a full table scan.
    """
    timestamps = {name: named(name) for name in columns_of_type(df, TIMESTAMP_TYPES)}
    if detect:
        for row in (
            timestamp_evidence(df, extra_formats).where("is_timestamp").collect()
        ):
            timestamps[row.column_name] = try_parse_timestamp(
                named(row.column_name), extra_formats
            )
    return df.withColumns(
        {name: format_timestamp(column) for name, column in timestamps.items()}
    )
