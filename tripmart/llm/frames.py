"""Helpers for adding result columns to document DataFrames, regardless of their other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import split_skewed_joins
from tripmart.workspace import materialize_with_metrics

Model = TypeVar("Model")

BROADCAST_ROWS_SETTING = "spark.tripmart.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that doesn't collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for number in count() if (name := f"_spare{number}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = unused_column_name(df)
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add its other columns. Unmatched rows get nulls.

    The join is null-safe. Adaptive query execution splits skewed keys.
    """
    split_skewed_joins(df.sparkSession)
    key_col = unused_column_name(df)
    keyed = df.withColumn(key_col, key)
    struct_col = unused_column_name(keyed)
    entries = lookup_df.select(F.struct("*").alias(struct_col))
    joined = keyed.join(
        entries, F.col(key_col).eqNullSafe(F.col(struct_col)["key"]), "left"
    )
    enriched = joined.withColumn(struct_col, F.col(struct_col).dropFields("key"))
    return _flatten_struct(enriched.drop(key_col), struct_col)


def row_key() -> Column:
    """Hash a document's id and text into a key that distinguishes rows with duplicate or null ids."""
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.concat_ws(":", id_text, "text"), 256))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the threshold."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return F.broadcast(df) if row_count <= int(threshold) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small enough."""
    materialized = materialize_with_metrics(df, row_count=F.count("*"))
    return broadcast_if_small(materialized.rows, materialized.measures["row_count"])


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF that Spark evaluates only once per row.

    The UDF is marked nondeterministic so the optimizer doesn't repeat it in filters on its result.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a fixed-size model with its classes, so executors don't need them installed."""
    pickled_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled_model.value)


def sum_count_vectors(
    df: DataFrame, count_fn: Callable[[pa.Array], np.ndarray], vector_size: int
) -> np.ndarray:
    """Sum fixed-size count vectors over a single-column DataFrame, per partition then globally."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vector_size, np.int64)
        for batch in batches:
            counts += count_fn(batch.column(0))
        indices = np.flatnonzero(counts)
        yield pa.record_batch([indices, counts[indices]], ["cell", "n"])

    by_cell = df.mapInArrow(count_partition, "cell long, n long").groupBy("cell")
    indices, sums = by_cell.sum("n").toArrow().columns
    totals = np.zeros(vector_size, np.int64)
    totals[indices.to_numpy()] = sums.to_numpy()
    return totals


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
