"""Item ranking by PageRank over navigation transitions rather than by view count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import MINUTE
from eventlens.operators.pagerank import pagerank
from eventlens.operators.scan import OrderedScan, nearest
from eventlens.plans.activity import views


def count_item_transitions(behavior_log: DataFrame, max_gap: int) -> DataFrame:
    """Count users' consecutive views of different items within ``max_gap`` seconds as (``source``, ``target``, ``weight``) edges."""
    item_views = views(behavior_log, "user_id", "item_id").select(
        "seq", "user_id", "item_id", "event_time"
    )
    scan = OrderedScan(item_views, ["user_id"], ["event_time", "seq"])
    view_pairs = scan.preceding(
        previous=nearest(F.struct("item_id", "event_time"))
    ).rows
    item_changed = F.col("previous.item_id") != F.col("item_id")
    return (
        view_pairs.filter(
            item_changed
            & (F.col("event_time") - F.col("previous.event_time") <= max_gap)
        )
        .groupBy(
            F.col("previous.item_id").alias("source"), F.col("item_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )


def item_navigation_rank(
    behavior_log: DataFrame,
    *,
    max_gap: int = 30 * MINUTE,
    damping: float = 0.85,
    iterations: int = 20
) -> DataFrame:
    """Return each item's PageRank in the transition graph and its number of incoming transitions."""
    ranks = pagerank(count_item_transitions(behavior_log, max_gap), damping, iterations)
    return ranks.select(
        F.col("node").alias("item_id"), F.col("weight_in").alias("moves_in"), "score"
    )
