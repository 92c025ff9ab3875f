"""PageRank by power iteration."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import floor_div
from eventlens.operators.salting import with_group_totals
from eventlens.session import get_shuffle_partitions
from eventlens.storage.scratch import (
    checkpoint_with_metric,
    materialize,
    materialize_measured,
    release_scratch_tables,
)

MAX_BROADCAST_NODES = 1_000_000
_LINKS_PER_TASK = 250_000


def pagerank(
    edges: DataFrame,
    damping: float,
    iterations: int,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return ``node``, ``weight_in`` and PageRank ``score`` for distinct edges ``(source, target, weight)``.

    A score is the rank received over incoming edges plus a uniform base score. The base score covers
    teleportation and the rank of dangling nodes, which is exactly the mass not propagated along edges.
    Each iteration is thus one join and one aggregation, checkpointed to truncate the lineage.

    Broadcast scores pass through the driver in every iteration, so ``broadcast_nodes`` limits their
    total count across all iterations. Above that limit, scores are shuffled between executors instead.
    """
    edges = materialize(edges).hint("merge")
    links = with_group_totals(
        edges, ["source"], weight_out=F.sum("weight"), links_out=F.count("*")
    )
    links, link_count = materialize_measured(links, F.count("*"))
    endpoints = links.select(
        F.stack(F.lit(2), "source", F.lit(0).cast("long"), "target", "weight").alias(
            "node", "weight"
        )
    )
    nodes, node_count = materialize_measured(
        endpoints.groupBy("node").agg(F.sum("weight").alias("weight_in")), F.count("*")
    )

    inflow_df = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
    base_score = 1 / max(node_count, 1)
    stale_tables = []
    node_inflow = F.coalesce("inflow", F.lit(0.0))
    transition_prob = F.col("weight") / F.col("weight_out")
    # Apply the base score after aggregating, so all iterations reuse the same generated code on the edges.
    agg_exprs = F.sum(node_inflow * transition_prob).alias("from_inflow"), F.sum(
        transition_prob
    ).alias("per_base")
    with _partition_and_cache_edges(
        links, link_count, few_nodes=node_count * iterations <= broadcast_nodes
    ) as join_edges:
        for _ in range(iterations if node_count else 0):
            contributions = (
                join_edges(inflow_df.withColumnRenamed("node", "source"))
                .groupBy("target")
                .agg(*agg_exprs)
            )
            damped_inflow = damping * (
                F.col("from_inflow") + base_score * F.col("per_base")
            )
            contributions, total_inflow = checkpoint_with_metric(
                contributions, F.sum(damped_inflow)
            )
            release_scratch_tables(*stale_tables)
            stale_tables = [contributions]
            inflow_df = contributions.select(
                F.col("target").alias("node"), damped_inflow.alias("inflow")
            )
            base_score = (1 - total_inflow) / node_count
    scored_df = nodes.join(inflow_df.hint("merge"), "node", "left")
    return scored_df.select(
        "node", "weight_in", (node_inflow + base_score).alias("score")
    )


@contextmanager
def _partition_and_cache_edges(
    links: DataFrame, link_count: int, few_nodes: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Repartition and cache the edges once, and yield a function that joins one row per ``source`` to them.

    With ``few_nodes``, nodes are broadcast and edges are partitioned by target, so iterations need no shuffle.
    Otherwise edges are partitioned by source. High-degree sources are salted, with their row replicated per bucket.
    """
    num_partitions = min(
        link_count // _LINKS_PER_TASK + 1, get_shuffle_partitions(links.sparkSession)
    )
    if few_nodes:
        cached_edges = links.repartition(num_partitions, "target").persist()

        def join_edges(sources: DataFrame) -> DataFrame:
            return cached_edges.join(F.broadcast(sources), "source", "left")

    else:
        salted_edges = links.withColumn(
            "piece",
            F.pmod(F.xxhash64("target"), floor_div("links_out", _LINKS_PER_TASK) + 1),
        )
        salt_buckets = materialize(salted_edges.select("source", "piece").distinct())
        cached_edges = salted_edges.repartition(
            num_partitions, *salt_buckets.columns
        ).persist()

        def join_edges(sources: DataFrame) -> DataFrame:
            replicated_sources = salt_buckets.join(
                sources.hint("shuffle_hash"), "source"
            )
            return cached_edges.join(
                replicated_sources.hint("shuffle_hash"), salt_buckets.columns, "left"
            )

    try:
        yield join_edges
    finally:
        cached_edges.unpersist()
