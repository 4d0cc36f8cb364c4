"""Source table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions import named
from tripmart.functions.times import duration_to_seconds, epoch_seconds, parse_timestamp

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()

AUDIT_COLUMNS = ("created_at", "updated_at", "deleted_at")
# Start and end times of a stop, in seconds since midnight of the route's first day.
VISIT_TIME_COLUMNS = ("visit_start", "visit_end")
# Maps each application lookup table to its ``kind`` value in the combined ``lookups`` table.
LOOKUP_KINDS = {
    "facilities": "facility",
    "provinces": "province",
    "cities": "city",
    "subdistricts": "subdistrict",
}

_AUDIT = dict.fromkeys(AUDIT_COLUMNS, _TIME)
_DESTINATION = {
    "category_id": _LONG,
    "name": _TEXT,
    "description": _TEXT,
    "open_time": _TEXT,
    "close_time": _TEXT,
    "entry_price": _DOUBLE,
    "longitude": _DOUBLE,
    "latitude": _DOUBLE,
    "visit_count": _LONG,
}


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(*column) for column in {"id": _LONG, **columns}.items()]
    )


SOURCE_SCHEMAS = {
    "destinations": _table(**_DESTINATION, **_AUDIT),
    "categories": _table(name=_TEXT, url=_TEXT, **_AUDIT),
    "lookups": _table(kind=_TEXT, name=_TEXT, url=_TEXT),
    "facilities": _table(name=_TEXT, url=_TEXT),
    "provinces": _table(name=_TEXT),
    "cities": _table(name=_TEXT),
    "subdistricts": _table(name=_TEXT),
    # Copied as is, with no required columns.
    "admins": StructType(),
    "destination_media": _table(destination_id=_LONG, url=_TEXT, type=_TEXT, **_AUDIT),
    "destination_facilities": _table(destination_id=_LONG, facility_id=_LONG),
    "destination_addresses": _table(
        destination_id=_LONG,
        province_id=_LONG,
        city_id=_LONG,
        subdistrict_id=_LONG,
        street_name=_TEXT,
        postal_code=_TEXT,
    ),
    "users": _table(
        email=_TEXT,
        username=_TEXT,
        fullname=_TEXT,
        phone_number=_TEXT,
        gender=_TEXT,
        city=_TEXT,
        province=_TEXT,
        created_at=_TIME,
    ),
    "routes": _table(
        user_id=_LONG,
        name=_TEXT,
        start_longitude=_DOUBLE,
        start_latitude=_DOUBLE,
        price=_DOUBLE,
        created_at=_TIME,
    ),
    "route_details": _table(
        route_id=_LONG,
        destination_id=_LONG,
        longitude=_DOUBLE,
        latitude=_DOUBLE,
        duration=_LONG,
        stop_order=IntegerType(),
        visit_start=_LONG,
        visit_end=_LONG,
    ),
    "destination_extracts": _table(
        **_DESTINATION, **dict.fromkeys(AUDIT_COLUMNS, _TEXT), extracted_at=_TIME
    ),
    "collected_files": StructType()
    .add("file_name", _TEXT)
    .add("modified_at", _TIME)
    .add("csv_bytes", BinaryType()),
}


class SchemaError(ValueError):
    """Raised when a table is missing a required column."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune joins and unions involving it."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).where(F.lit(False))


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "table"
) -> None:
    actual_columns = set(df.columns)
    if missing := [name for name in names if name not in actual_columns]:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def conform(
    df: DataFrame, table_name: str, schema: StructType | None = None
) -> DataFrame:
    """Validate a table against its declared schema, then cast and reorder its columns to match.

    Extra columns are kept after the declared ones. String keys, such as UUIDs, and decimal prices
    keep their original types.
    """
    if schema is None:
        schema = SOURCE_SCHEMAS.get(table_name, StructType())
    if "stop_order" in schema.names and "stop_order" not in df.columns:
        df = df.withColumnRenamed("order", "stop_order")
    require_columns(df, schema.names, table_name)
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: _cast_to_declared_type(field, actual_types[field.name])
        for field in schema
        if not _is_compatible_type(field, actual_types[field.name])
    }
    if casts:
        df = df.withColumns(casts)
    column_order = [
        *schema.names,
        *(name for name in actual_types if name not in schema.names),
    ]
    return (
        df
        if column_order == list(actual_types)
        else df.select(*map(named, column_order))
    )


def _is_compatible_type(field: StructField, actual_type: DataType) -> bool:
    is_string_key = actual_type == _TEXT and (
        field.name == "id" or field.name.endswith("_id")
    )
    is_decimal_price = isinstance(actual_type, DecimalType) and field.name.endswith(
        "price"
    )
    return actual_type == field.dataType or is_string_key or is_decimal_price


def _cast_to_declared_type(field: StructField, actual_type: DataType) -> Column:
    column = named(field.name)
    if field.name in VISIT_TIME_COLUMNS:
        if actual_type == _TEXT:
            return duration_to_seconds(column)
        if isinstance(actual_type, DayTimeIntervalType):
            return column.cast(DayTimeIntervalType()).cast(_LONG)
        if isinstance(actual_type, (TimestampType, TimestampNTZType)):
            # JDBC returns a TIME column as a timestamp on 1970-01-01.
            return epoch_seconds(column.cast(_TIME))
    if field.dataType == _TIME and actual_type == _TEXT:
        return parse_timestamp(column)
    return column.cast(field.dataType)
