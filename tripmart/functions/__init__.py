"""Column expressions. All use built-in Spark functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots and backticks are literal."""
    return F.col("`" + name.replace("`", "``") + "`")
