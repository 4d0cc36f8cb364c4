"""Test helpers for comparing results and building small source folders."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.session import BLOCK_ROWS_SETTING
from tripmart.sources.schemas import LOOKUP_KINDS, SOURCE_SCHEMAS
from tripmart.statements import load_statement

STORED_TABLES = [name for name in SOURCE_SCHEMAS if name not in LOOKUP_KINDS]
ADMINS_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("username", pa.string()),
        ("password_hash", pa.string()),
        ("created_at", pa.timestamp("us")),
    ]
)

# Treat keys with a few dozen rows as hot, so small inputs exercise the block-splitting paths.
SMALL_BLOCKS = {BLOCK_ROWS_SETTING: 25}
DST_TIME_ZONE = {"spark.sql.session.timeZone": "America/New_York"}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
# Treat any partition well above the median size as skewed, and disable auto-broadcast joins.
AGGRESSIVE_SKEW_JOIN = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}

Rows = Sequence[Mapping[str, object]]


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a local DataFrame via Arrow, so reading it does not start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Create an Arrow table with the source table's schema, filling missing fields with null."""
    schema = (
        ADMINS_SCHEMA if name == "admins" else to_arrow_schema(SOURCE_SCHEMAS[name])
    )
    return pa.Table.from_pylist(list(rows), schema)


def add_file(
    folder: Path | str, name: str, rows: Rows, age: timedelta = timedelta()
) -> None:
    """Add a Parquet part file to a table, backdating its modification time by `age`."""
    table_path = Path(folder) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    file_path = table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet"
    pq.write_table(create_arrow_table(name, rows), file_path)
    mtime = file_path.stat().st_mtime - age.total_seconds()
    os.utime(file_path, (mtime, mtime))


def write_source(folder: Path, **tables: Rows) -> str:
    """Write a source folder with the given rows, leaving all other tables empty."""
    for name in STORED_TABLES:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a source folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in STORED_TABLES:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return run_sql(folder, sql)[1]


def assert_matches_statement(result: DataFrame, name: str, folder: str) -> None:
    assert_matches_sql(result, load_statement(name), folder)


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    columns, rows = run_sql(folder, sql)
    assert result.columns == columns
    assert_same_rows(result, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_survives_lost_shuffles(df: DataFrame) -> None:
    """Assert that a query returns the same rows after losing one map output from every shuffle."""
    expected = df.collect()
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().valuesIterator()
    invalidated = []
    while shuffles.hasNext():
        if (shuffle := shuffles.next()).numAvailableMapOutputs():
            shuffle.removeMapOutput(0, server_id)
            invalidated.append((shuffle, shuffle.numAvailableMapOutputs()))
    tracker.incrementEpoch()
    assert_same_rows(df, expected)
    assert any(
        shuffle.numAvailableMapOutputs() > remaining
        for shuffle, remaining in invalidated
    )


def great_circle_km(one: Sequence[float], other: Sequence[float]) -> float:
    """Return the haversine distance in kilometres between two (latitude, longitude) points."""
    lat_term, lon_term = (math.sin(math.radians(b - a) / 2) for a, b in zip(one, other))
    cos_product = math.cos(math.radians(one[0])) * math.cos(math.radians(other[0]))
    return (
        2
        * 6371
        * math.asin(min(1.0, math.sqrt(lat_term**2 + cos_product * lon_term**2)))
    )


def brute_force_groups(ids, edges) -> list[tuple]:
    """Return each ID with the minimum ID and size of its connected component."""
    components = {id_: {id_} for id_ in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (id_, min(component), len(component)) for id_, component in components.items()
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Run the query and return the column names and number of rows written for each shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    stats = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((list(node.schema().fieldNames()), records_written))
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return stats


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [None if isinstance(value, float) else value for value in row]
        floats = [
            f"{value + 0:.9e}" if isinstance(value, float) else "" for value in row
        ]
        return repr(non_floats), repr(floats)

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
