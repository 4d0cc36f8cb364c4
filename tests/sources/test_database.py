"""Tests for JDBC reads and writes against an in-memory Derby database."""

from __future__ import annotations

from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from tripmart.jobs.refresh import refresh_destination_star, refresh_route_star
from tripmart.sources import ConnectorWarehouse


@pytest.fixture
def url():
    return f"jdbc:derby:memory:test{uuid4().hex};create=true"


def execute(spark, url: str, *statements: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_database_error_leaves_all_tables_unchanged(spark, url):
    warehouse = ConnectorWarehouse(spark, "jdbc", {"url": url})
    warehouse.publish({"a": spark.range(1), "b": spark.range(2)})
    execute(spark, url, 'ALTER TABLE b ADD CHECK ("id" < 5)')
    with pytest.raises(Exception, match="check constraint"):
        warehouse.publish({"a": spark.range(3), "b": spark.range(9)})
    assert [df.count() for df in warehouse.values()] == [1, 2]
    warehouse.publish({"a": spark.range(3).toDF("n"), "b": spark.range(4)})
    assert warehouse["a"].columns == ["n"] and warehouse["b"].count() == 4
    user_tables_query = "(SELECT 1 n FROM sys.systables WHERE tabletype = 'T') t"
    assert spark.read.jdbc(url, user_tables_query).count() == 2
