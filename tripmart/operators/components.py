"""Connected components, for grouping transitively linked duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.groups import with_group_aggregates
from tripmart.session import get_block_rows, register_module_by_value
from tripmart.workspace import materialize_with_metrics

register_module_by_value(__name__)


def with_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_id`` (the smallest ``id`` in each row's component) and ``group_size``.

    ``edges`` holds pairs of ids in columns ``a`` and ``b``. An isolated id forms its own component.
    """
    stars = _contract_to_stars(edges)
    roots = stars.select(F.col("low").alias("high"), "low").distinct()
    members = stars.unionByName(roots).toDF("id", "group_id")
    components = with_group_aggregates(members, ["group_id"], group_size=F.count("*"))
    singleton_defaults = {"group_id": F.col("id"), "group_size": F.lit(1)}
    filled_cols = {
        name: F.coalesce(name, value) for name, value in singleton_defaults.items()
    }
    return df.join(components, "id", "left").withColumns(filled_cols)


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges until every ``high`` id points directly at its component's root, ``low``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten a path by a constant factor per iteration. Edges are
    also contracted within each partition between iterations, so far fewer iterations are needed.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    current = materialize_with_metrics(
        _contract_within_partitions(oriented_edges), size=F.count("*")
    )
    num_blocks = 1 + current.measures["size"] // get_block_rows(edges.sparkSession)
    if len(current.rows.inputFiles()) > 2 * num_blocks:
        # Small partitions contract poorly. Coalesce them into full blocks, which needs no shuffle.
        previous = current
        current = materialize_with_metrics(
            _contract_edge_blocks(current.rows.coalesce(num_blocks))
        )
        previous.folder.remove()
    while not _is_star_forest(current.rows):
        previous = current
        current = materialize_with_metrics(
            _contract_within_partitions(_small_star(_large_star(previous.rows)))
        )
        previous.folder.remove()
    return current.rows.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], smallest=F.min("neighbour")
    )
    larger_neighbours = neighbours.where(F.col("neighbour") > F.col("node"))
    new_edges = larger_neighbours.select(
        F.col("neighbour").alias("high"), F.least("smallest", "node").alias("low")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_group_aggregates(edges, ["high"], smallest=F.min("low")).select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    min_neighbour = F.min("neighbour")
    max_neighbour = F.max("neighbour")
    not_converged = (min_neighbour < F.col("node")) & (min_neighbour != max_neighbour)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(not_converged.alias("unfinished"))
    )
    return not nodes.where("unfinished").count()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    return _contract_edge_blocks(edges.where(F.col("high") != F.col("low")).distinct())


def _contract_edge_blocks(edges: DataFrame) -> DataFrame:
    contract = partial(
        _contract_arrow_batches, edges_per_block=get_block_rows(edges.sparkSession)
    )
    return edges.mapInArrow(contract, edges.schema)


def _contract_arrow_batches(
    batches: Iterator[pa.RecordBatch], edges_per_block: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= edges_per_block:
            yield _block_to_stars(buffer[:edges_per_block])
            buffer = buffer[edges_per_block:]
    if buffer:
        yield _block_to_stars(buffer)


def _block_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Contract a block of edges into one star per component using vectorized union-find."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    ids, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    parent = np.arange(len(ids))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    non_root = parent != np.arange(len(ids))
    return pa.record_batch([ids[non_root], ids[parent[non_root]]], schema=edges.schema)
