"""Connected components using only DataFrame operations, for nodes of any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.salting import with_group_totals
from eventlens.storage.scratch import materialize, release_scratch_tables


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the ``(source, target)`` edges with its ``component``, labelled by its smallest node.

    Self-loops and edges with a null endpoint are ignored. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until the graph is a star forest. The steps
    never increase the edge count, shorten paths geometrically, and spread high-degree nodes across many tasks.
    Each iteration is materialized to shared storage and replaces the previous one.
    """
    endpoints = F.greatest("source", "target").alias("high"), F.least(
        "source", "target"
    ).alias("low")
    current_edges = materialize(
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )
    while not _is_star_forest(current_edges):
        large_star_edges = materialize(_large_star(current_edges))
        release_scratch_tables(current_edges)
        current_edges = materialize(_small_star(large_star_edges).distinct())
        release_scratch_tables(large_star_edges)
    roots = current_edges.select(F.col("low").alias("high"), "low").distinct()
    return current_edges.unionByName(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return not nodes.filter(
        (F.col("degree") > 1) & (F.col("smallest") < F.col("node"))
    ).count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges), ["node"], low=F.min(F.least("node", "neighbour"))
    )
    return edges_with_min.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"), "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_totals(edges, ["high"], smallest=F.min("low"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(new_high.alias("high"), F.col("smallest").alias("low"))
