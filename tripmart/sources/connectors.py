"""Publishing to a database or cloud warehouse."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.session import run_concurrently
from tripmart.sources.loads import Loads, PublishedTables, as_load
from tripmart.workspace import (
    MaterializedTable,
    intermediate_tables,
    materialize_with_metrics,
)


class ConnectorWarehouse(PublishedTables):
    """Tables in a database or cloud warehouse, accessed through a Spark connector.

    ``table_option`` is the connector's option for the table name, and ``prefix`` is prepended to
    each name. All tables are materialized before any target is modified. Over JDBC they are then
    written to staging tables, whose rows replace the target rows in a single transaction; a target
    is emptied beforehand only if its schema changes. Other connectors overwrite the tables
    sequentially, with whatever atomicity the connector provides.

    ``in`` checks whether a table exists in the sink. Connectors can't list tables, so iteration
    yields only those published or found through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        connector: str,
        options: Mapping[str, str],
        *,
        table_option: str = "dbtable",
        prefix: str = "",
    ):
        super().__init__()
        self.spark = spark
        self._connector = connector
        self._options = dict(options)
        self._table_option = table_option
        self._prefix = prefix
        self._known: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.spark.read.format(self._connector)
            .options(**self._address(name))
            .load()
        )

    def __contains__(self, name: object) -> bool:
        if self._schema(name) is None:
            return False
        self._known.add(name)
        return True

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._known))

    def __len__(self) -> int:
        return len(self._known)

    @intermediate_tables()
    def publish(self, tables: Loads) -> dict[str, int]:
        loads = {name: as_load(table) for name, table in tables.items()}
        if any(load.replacing is not None or load.delta for load in loads.values()):
            raise ValueError("A connector warehouse can only replace whole tables")

        def materialize_load(name: str) -> MaterializedTable:
            return materialize_with_metrics(
                loads[name].rows.drop(*loads[name].hidden), **loads[name].all_measures()
            )

        materialized = run_concurrently(self.spark, materialize_load, loads)
        if self._connector == "jdbc":
            self._swap_in({name: table.rows for name, table in materialized.items()})
        else:
            for name, table in materialized.items():
                self._write(name, table.rows, "overwrite")
        self._known.update(loads)
        return self._report(
            {name: table.measures for name, table in materialized.items()}
        )

    def _swap_in(self, tables: Mapping[str, DataFrame]) -> None:
        staging_names = {name: f"{name}_{uuid4().hex[:8]}" for name in tables}
        try:
            for name, df in tables.items():
                self._write(staging_names[name], df, "errorifexists")
            statements = []
            for name, staging in staging_names.items():
                if self._schema(name) != self._schema(staging):
                    self._write(name, tables[name].limit(0), "overwrite")
                target, source = self._prefix + name, self._prefix + staging
                statements += [
                    f"DELETE FROM {target}",
                    f"INSERT INTO {target} SELECT * FROM {source}",
                ]
            self._in_one_transaction(statements)
        finally:
            created = [
                staging for staging in staging_names.values() if self._schema(staging)
            ]
            self._in_one_transaction(
                [f"DROP TABLE {self._prefix}{staging}" for staging in created]
            )

    def _in_one_transaction(self, statements: list[str]) -> None:
        java = self.spark._jvm.java
        props = java.util.Properties()
        props.putAll(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self._options["url"], props)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                for statement in statements:
                    conn.createStatement().execute(statement)
                conn.commit()
            finally:
                conn.rollback()

    def _schema(self, name: str) -> StructType | None:
        try:
            return self[name].schema
        except (PySparkException, Py4JJavaError):
            return None

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        df.write.format(self._connector).options(**self._address(name)).save(mode=mode)

    def _address(self, name: str) -> dict[str, str]:
        return {**self._options, self._table_option: self._prefix + name}
