"""PageRank and shortest paths over an edge table of ``source``, ``target`` and ``weight``.

Both algorithms use iterative message passing. The edges are partitioned once and cached, and
several hops run as one Spark job. Node state is checkpointed to the shared folder between jobs, so
losing an executor reruns at most one job. The hops run in an isolated session, whose configuration
doesn't affect the caller's.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.groups import aggregate_by_key, union_by_name
from tripmart.session import get_block_rows
from tripmart.workspace import (
    MaterializedTable,
    materialize,
    create_isolated_session,
    materialize_with_metrics,
)

HOPS_PER_JOB = 15
JOBS_BEFORE_SHORTCUTS = 2
# A contraction pass that removes fewer nodes than this costs more than the hops it saves.
MIN_SHORTCUTS = 8
# Small graphs are still parallelized across cores, down to this many edges per task.
MIN_EDGES_PER_TASK = 20_000

_PATH_LENGTH_COLUMNS = ("weight", "hops")
# High-degree nodes are sharded up front, and all hops share a plan that is built and compiled once.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.constraintPropagation.enabled": False,
}


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, a random walk's stationary probability.

    With probability ``damping`` the walk follows an edge, in proportion to its weight. Otherwise,
    or at a dangling node, it teleports to a random node. The L1 error is at most ``tolerance``.
    """
    with _partition_graph(edges, weight=F.col("weight") / F.col("weight_out")) as graph:
        if not graph.node_count:
            return edges.select(
                F.col("source").alias("node"), F.lit(0.0).alias("score")
            )
        rank = F.col("rank")
        metric_aggs = {
            "mass": F.sum(rank),
            "stuck": F.sum(F.when(F.col("shards") == 0, rank).otherwise(0.0)),
            "change": F.sum(F.abs(rank - F.col("earlier"))),
        }
        # Scores are proportional to the solution of rank = teleport + damping * inflow for any
        # teleport mass. Deriving it from the current ranks speeds up convergence.
        ranks, teleport_mass = (
            graph.nodes.withColumn("rank", F.lit(1 / graph.node_count)),
            1 - damping,
        )
        previous_folder = None
        while True:
            aggregates = {
                "rank": teleport_mass / graph.node_count
                + damping * F.sum(rank * F.col("weight")),
                "earlier": F.max(F.when(F.col("stay"), rank)),
            }
            for _ in range(HOPS_PER_JOB):
                ranks = graph.hop(ranks, aggregates)
            ranks, metrics, folder = checkpoint = materialize_with_metrics(
                ranks, **metric_aggs
            )
            if previous_folder:
                previous_folder.remove()
            previous_folder = folder
            if (
                2 * metrics["change"] * damping / (1 - damping)
                <= tolerance * metrics["mass"]
            ):
                score = (rank / metrics["mass"]).alias("score")
                return checkpoint.in_session(edges.sparkSession).select("node", score)
            teleport_mass = (1 - damping) * metrics["mass"] + damping * metrics["stuck"]


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins``, with its best path's ``cost`` and ``hops``.

    The best path has the lowest cost, then the fewest hops. Weights must be non-negative. Only
    nodes improved in the last hop propagate their cost, until no node improves. If convergence is
    slow, shortcut edges are added across the remaining chains.
    """
    edges = edges.select("source", "target", "weight", F.lit(1).alias("hops"))
    zero_cost = F.lit(0).cast(edges.schema["weight"].dataType)
    initial_path = F.struct(
        zero_cost.alias("cost"), F.lit(0).alias("hops"), F.lit(True).alias("fresh")
    )
    best_paths = materialize_with_metrics(
        origins.select("node", initial_path.alias("best"))
    )
    best_paths = _relax_paths(edges, best_paths, range(JOBS_BEFORE_SHORTCUTS))
    if best_paths.measures["fresh"]:
        visited = best_paths.in_session(edges.sparkSession).where(~F.col("best.fresh"))
        remaining_edges = edges.join(
            visited.select(F.col("node").alias("source")), "source", "left_anti"
        )
        with_shortcuts = union_by_name([edges, *build_chain_shortcuts(remaining_edges)])
        best_paths = _relax_paths(with_shortcuts, best_paths, itertools.count())
    return best_paths.in_session(edges.sparkSession).select(
        "node", "best.cost", "best.hops"
    )


def _relax_paths(
    edges: DataFrame, best_paths: MaterializedTable, jobs: Iterable[int]
) -> MaterializedTable:
    """Relax edges until no node's ``best`` path is ``fresh`` or ``jobs`` is exhausted.

    Within a job, the state holds only the frontier and the nodes it improves. Inactive nodes stay
    materialized and are only used to prune candidates that don't improve on their best path.
    """
    is_real_edge = ~F.col("stay")
    is_active = F.col("best.fresh")
    # False sorts first, so a candidate that ties with the known path doesn't reactivate the node.
    candidate = F.struct(
        (F.col("best.cost") + F.col("weight")).alias("cost"),
        (F.col("best.hops") + F.col("hops")).alias("hops"),
        is_real_edge.alias("fresh"),
    )
    metric_aggs = {"fresh": F.count_if(is_active), "settled": F.count_if(~is_active)}
    with _partition_graph(edges, weight=F.col("weight"), hops=F.col("hops")) as graph:
        for _ in jobs:
            known_paths = best_paths.in_session(graph.nodes.sparkSession)
            inactive = known_paths.where(~is_active).toDF("node", "bar")
            state = graph.nodes.join(known_paths.where(is_active), "node")
            for _ in range(HOPS_PER_JOB):
                state = graph.hop(
                    state, {"best": F.min(candidate)}, sending=~is_real_edge | is_active
                )
                if best_paths.measures.get("settled"):
                    state = state.join(inactive.hint("shuffle_hash"), "node", "left")
                    state = state.where(
                        F.col("bar").isNull() | (F.col("best") < F.col("bar"))
                    )
            paths = state.select("node", "best").union(inactive)
            previous_paths = best_paths
            best_paths = materialize_with_metrics(
                paths.groupBy("node").agg(F.min("best").alias("best")), **metric_aggs
            )
            previous_paths.folder.remove()
            if not best_paths.measures["fresh"]:
                break
    return best_paths


def build_chain_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges that bypass chain nodes, so long chains are traversed in few hops.

    A chain node has an in-degree and out-degree of at most two. Each pass contracts an independent
    set of these nodes and connects their neighbours, as in Geisberger et al., "Contraction
    Hierarchies" (2008). This adds at most four edges per chain node, and none for other nodes.
    Every shortcut preserves the cost and hop count of a real path, so results are unchanged.
    """
    is_outgoing = F.col("out")
    endpoints = F.stack(
        F.lit(2), "source", "target", F.lit(True), "target", "source", F.lit(False)
    )
    is_chain_node = F.count_if(is_outgoing).between(1, 2) & F.count_if(
        ~is_outgoing
    ).between(1, 2)
    edges, chain_nodes = materialize(edges), None
    for seed in itertools.count():
        node_hash, neighbour_hash = (
            F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node", "other")
        )
        adjacency = edges.select(endpoints.alias("node", "other", "out"))
        nodes = aggregate_by_key(
            adjacency,
            ["node"],
            few=is_chain_node,
            taken=F.bool_and(node_hash < neighbour_hash),
        )
        nodes = (
            nodes
            if chain_nodes is None
            else nodes.join(chain_nodes, "node", "left_semi")
        )
        chain_nodes, metrics, _ = materialize_with_metrics(
            nodes.where("few").drop("few"), taken=F.count_if("taken")
        )
        if metrics["taken"] < MIN_SHORTCUTS:
            return

        flagged = edges.drop("via")
        for endpoint in ("source", "target"):
            flagged = flagged.join(
                chain_nodes.toDF(endpoint, f"{endpoint}_taken"), endpoint, "left"
            )
        flagged = flagged.dropna("all", subset=["source_taken", "target_taken"]).fillna(
            False
        )
        in_edges = flagged.where("target_taken").withColumnRenamed("target", "via")
        out_edges = flagged.where("source_taken").select(
            "source", "target", F.struct(*_PATH_LENGTH_COLUMNS)
        )
        path_lengths = {
            name: F.col(name) + F.col("more")[name] for name in _PATH_LENGTH_COLUMNS
        }
        shortcuts = in_edges.join(
            out_edges.toDF("via", "target", "more"), "via"
        ).withColumns(path_lengths)
        edges = materialize(
            union_by_name(
                [flagged.where("NOT source_taken AND NOT target_taken"), shortcuts]
            )
            .where(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg(F.min(F.struct(*_PATH_LENGTH_COLUMNS, "via")).alias("path"))
            .select("source", "target", "path.*")
        )
        yield edges.dropna(subset="via").drop("via")


@dataclass
class _PartitionedGraph:
    """Edges partitioned by source, with a high-degree node's edges split across ``shards``.

    Every node also has a zero-weight self-loop, flagged ``stay``, to retain its row between hops.
    """

    nodes: DataFrame
    node_count: int
    edges: DataFrame
    keys: list[str]

    def hop(
        self,
        state: DataFrame,
        aggregates: dict[str, Column],
        sending: Column | None = None,
    ) -> DataFrame:
        """Join node state to the edges, filter by ``sending``, and aggregate messages by target."""
        if "shard" in self.keys:
            last_shard = F.greatest(F.col("shards") - 1, F.lit(0))
            state = state.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), last_shard))
            )
        # A partition has at most two nodes per edge, which bounds the size of its hash table.
        messages = self.edges.join(state.hint("shuffle_hash"), self.keys)
        messages = messages if sending is None else messages.where(sending)
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        by_target = messages.groupBy(F.col("target").alias("node"))
        return by_target.agg(*agg_exprs, F.max("target_shards").alias("shards"))


@contextmanager
def _partition_graph(edges: DataFrame, **values: Column) -> Iterator[_PartitionedGraph]:
    """Partition and cache a graph, with ``values`` as its edge attributes.

    The expressions may reference ``weight_out``, the total outgoing weight of the edge's source.
    """
    spark = edges.sparkSession
    edges, edge_metrics, _ = materialize_with_metrics(edges, edges=F.count("*"))
    endpoints = F.stack(F.lit(2), "source", "weight", "target", F.lit(None)).alias(
        "node", "out"
    )
    edges_per_task = get_block_rows(spark, edge_metrics["edges"])
    num_shards = F.ceil(F.count("out") / edges_per_task).cast("int")
    nodes, node_metrics, _ = materialized_nodes = materialize_with_metrics(
        aggregate_by_key(
            edges.select(endpoints),
            ["node"],
            shards=num_shards,
            weight_out=F.sum("out"),
        ),
        nodes=F.count("*"),
        hubs=F.count_if(F.col("shards") > 1),
    )

    target_columns = [
        F.col("node").alias("target"),
        F.col("shards").alias("target_shards"),
    ]
    shard = F.pmod(F.hash("target"), "shards")
    sharded_edges = (
        edges.withColumnRenamed("source", "node")
        .join(nodes, "node")
        .join(nodes.select(*target_columns), "target")
        .select("node", shard, "target", "target_shards", *values.values())
    )
    zeros = (F.lit(0).alias(name) for name in values)
    self_loops = nodes.select("node", F.lit(0).alias("shard"), *target_columns, *zeros)
    all_edges = self_loops.withColumn("stay", F.lit(True)).union(
        sharded_edges.withColumn("stay", F.lit(False))
    )
    materialized_edges = materialize_with_metrics(all_edges)

    partition_keys = ["node", "shard"] if node_metrics["hubs"] else ["node"]
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        edge_metrics["edges"] // MIN_EDGES_PER_TASK,
    )
    num_partitions = max(
        2, parallelism, math.ceil(edge_metrics["edges"] / edges_per_task)
    )
    isolated_spark = create_isolated_session(
        spark, {**_STATIC_PLAN_CONF, "spark.sql.shuffle.partitions": num_partitions}
    )
    all_edges = (
        materialized_edges.in_session(isolated_spark)
        .repartition(*partition_keys)
        .persist()
    )
    try:
        yield _PartitionedGraph(
            materialized_nodes.in_session(isolated_spark).drop("weight_out"),
            node_metrics["nodes"],
            all_edges,
            partition_keys,
        )
    finally:
        all_edges.unpersist()
