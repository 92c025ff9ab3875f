"""Connected components of members that share groups, such as accounts that share addresses.

The input has distinct rows ``(member, group)`` with integer members. Groups are never expanded into pairwise
edges. Every iteration is materialized to shared storage, so losing an executor recomputes at most one step.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators import graph_steps
from eventlens.operators.salting import with_group_totals
from eventlens.storage.scratch import materialize, release_scratch_tables

# Serialize graph_steps by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_steps)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``member`` and ``component`` (its smallest member ID) for each member that shares a group with another.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which need a polylogarithmic number of iterations even on long
    chains and never increase the edge count. Between iterations, each task also contracts its partition's edges.
    """
    stars = with_group_totals(memberships, ["group"], low=F.min("member"))
    edges = stars.filter(F.col("member") != F.col("low")).select(
        F.col("member").alias("high"), "low"
    )
    stale_tables = []
    while True:
        # Sort for determinism, so a retried task contracts the same chunks as the original attempt.
        partitioned_edges = edges.hint("rebalance", "high").sortWithinPartitions(
            "high", "low"
        )
        edges = materialize(
            partitioned_edges.mapInArrow(
                graph_steps.contract_links, "high long, low long"
            ).distinct()
        )
        release_scratch_tables(*stale_tables)
        if _is_star_forest(edges):
            break
        edges, stale_tables = _small_star(_large_star(edges)), [edges]
    members = edges.select(
        F.explode(F.array("high", "low")).alias("member"),
        F.col("low").alias("component"),
    )
    return members.distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return nodes.filter(
        (F.col("degree") > 1) & (F.col("smallest") < F.col("node"))
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges), ["node"], low=F.min(F.least("node", "neighbour"))
    )
    return edges_with_min.filter(F.col("neighbour") > F.col("node")).withColumnRenamed(
        "neighbour", "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_totals(edges, ["high"], smallest=F.min("low"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(new_high.alias("high"), F.col("smallest").alias("low"))
