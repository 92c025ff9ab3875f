"""Multi-source shortest paths among members that share groups, such as accounts that share addresses.

A breadth-first search needs as many iterations as the longest chain has edges, so chains are first contracted
by pointer doubling. The search then moves between junction nodes and joins only its frontier.
Members and groups form a bipartite graph, so groups are never expanded into pairwise edges.

Every join here has a shuffle join hint. Both sides grow with the graph, yet their compressed files look small
enough to broadcast, which would send them through the driver in every iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.salting import with_group_totals
from eventlens.operators.union import union_all
from eventlens.storage.scratch import (
    materialize,
    materialize_measured,
    release_scratch_tables,
)

_LABEL_PARTS = 8
_JUNCTIONS_AT_ONCE = 4


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``member``, ``hops`` and ``source`` for each member reachable from the distinct members in ``sources``.

    ``memberships`` has distinct rows ``(member, group)``. ``source`` is the nearest source, with ties going to the
    smallest. The iteration count grows with the logarithm of the longest chain's length and with the maximum number
    of junctions on a shortest path.
    """
    null_member, null_group = (
        F.lit(None).cast(memberships.schema[name].dataType)
        for name in ("member", "group")
    )
    member_node = _make_node(F.col("member"), null_group)
    group_node = _make_node(null_member, F.col("group"))
    initial_label = F.struct(F.lit(0).alias("length"), F.col("member").alias("source"))
    label_tables = [
        materialize(
            sources.select(member_node.alias("node"), initial_label.alias("label"))
        )
    ]
    edges = memberships.select(
        F.stack(F.lit(2), member_node, group_node, group_node, member_node).alias(
            "node", "next"
        )
    )
    shortcuts = _contract_chains(edges, label_tables[0].select("node"))
    while True:
        candidates = label_tables[-1]
        for _ in range(_JUNCTIONS_AT_ONCE):
            candidates = _min_label_per_node(
                candidates, _propagate_labels(candidates, shortcuts)
            )
        known_labels = (
            union_all(*label_tables).toDF("known_node", "known_label").hint("merge")
        )
        not_improved = (F.col("node") == F.col("known_node")) & (
            F.col("label") >= F.col("known_label")
        )
        frontier, frontier_size = materialize_measured(
            candidates.join(known_labels, not_improved, "left_anti"), F.count("*")
        )
        if not frontier_size:
            break
        if len(label_tables) == _LABEL_PARTS:
            stale_tables = label_tables
            label_tables = [materialize(_min_label_per_node(*label_tables))]
            release_scratch_tables(*stale_tables)
        label_tables.append(frontier)
    release_scratch_tables(shortcuts, frontier)
    hops = F.shiftright("label.length", 1).alias("hops")
    return (
        _min_label_per_node(*label_tables)
        .filter(F.isnotnull("node.member"))
        .select("node.member", hops, "label.source")
    )


def _make_node(member: Column, group: Column) -> Column:
    return F.struct(member.alias("member"), group.alias("group"))


def _min_label_per_node(*labels: DataFrame) -> DataFrame:
    return union_all(*labels).groupBy("node").agg(F.min("label").alias("label"))


def _propagate_labels(labels: DataFrame, shortcuts: DataFrame) -> DataFrame:
    propagated_label = F.struct(
        (F.col("label.length") + F.col("length")).alias("length"), "label.source"
    )
    # Each node has one label, so the build side is not skewed. A hash join avoids sorting the shortcuts at every step.
    endpoint_labels = labels.withColumnRenamed("node", "end").hint("shuffle_hash")
    return shortcuts.join(endpoint_labels, "end").select(
        "node", propagated_label.alias("label")
    )


def _contract_chains(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """For each edge from a ``node``, find the junction at the ``end`` of its chain and the ``length`` in edges.

    An interior chain node is a non-source node with exactly two neighbours that are not dead ends. Each active
    walk (non-null ``onward``) is joined to the walk starting at its endpoint, which doubles its length. Walks on a
    cycle without a junction never terminate, so doubling stops once an iteration completes no further walks.
    """
    sources = sources.hint("merge")
    annotated_edges = edges.join(
        sources.withColumn("is_source", F.lit(True)), "node", "left"
    )
    annotated_edges = with_group_totals(
        annotated_edges.hint("merge"), ["node"], degree=F.count("*")
    )
    traversable_node = F.when((F.col("degree") > 1) | F.col("is_source"), F.col("node"))
    agg_exprs = (
        F.count(traversable_node).alias("ways"),
        F.min(traversable_node).alias("one"),
        F.max(traversable_node).alias("other"),
    )
    interior_nodes = (
        annotated_edges.groupBy("next").agg(*agg_exprs).filter(F.col("ways") == 2)
    )
    interior_nodes = interior_nodes.join(sources.toDF("next"), "next", "left_anti")
    next_hop = F.when(F.col("node") == F.col("one"), F.col("other")).when(
        F.col("node") == F.col("other"), F.col("one")
    )
    walks = edges.join(interior_nodes.hint("merge"), "next", "left").select(
        "node",
        "next",
        F.col("next").alias("end"),
        next_hop.alias("onward"),
        F.lit(1).alias("length"),
    )
    walks, active_count = materialize_measured(walks, F.count("onward"))
    while active_count:
        continuations = walks.toDF(
            "end", "onward", "far_end", "far_onward", "far_length"
        ).hint("merge")
        extended_walks = walks.join(continuations, ["end", "onward"]).select(
            "node",
            "next",
            "far_end",
            "far_onward",
            F.col("length") + F.col("far_length"),
        )
        stale_walks = walks
        previous_active_count = active_count
        walks, active_count = materialize_measured(
            walks.filter(F.isnull("onward")).union(extended_walks), F.count("onward")
        )
        release_scratch_tables(stale_walks)
        if active_count == previous_active_count:
            break
    return walks
