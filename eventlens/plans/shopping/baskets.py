"""Market basket analysis of items purchased by the same users.

A reseller who buys most of the catalog would generate nearly all item pairs, few of which have any other buyer.
To avoid this blowup, the largest baskets are not expanded into pairs. Each item instead stores a list of its bulk
buyers. Pairs shared only by bulk buyers come from the intersection of two bulk baskets, where every pair is
guaranteed to have at least two buyers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.operators.salting import salted_join, with_group_totals
from eventlens.operators.union import union_all
from eventlens.plans.activity import BUY, behavior_is
from eventlens.storage.scratch import materialize, materialize_measured

_BULK_BUYER_THRESHOLD = 32
_ITEMS_PER_PIECE = 256


def items_bought_together(
    behavior_log: DataFrame, *, min_buyers: int = 2, bulk_items: int = 1000
) -> DataFrame:
    """Return both directions of each item pair with at least ``min_buyers`` shared buyers, for cross-selling.

    ``confidence`` is the fraction of the item's buyers who also bought the other item, and ``lift`` is its ratio to
    the same fraction among all buyers. Counts are exact; ``bulk_items`` only sets the minimum size of a bulk basket.
    """
    if min_buyers < 2:
        raise ValueError("min_buyers must be at least 2")
    purchases = behavior_log.filter(
        behavior_is(BUY) & all_not_null("user_id", "item_id")
    ).select("user_id", "item_id")
    purchases = materialize(purchases.distinct())
    basket_sizes, total_buyers = materialize_measured(
        purchases.groupBy("user_id").count(), F.count("*")
    )
    bulk_buyers = (
        basket_sizes.filter(F.col("count") >= bulk_items)
        .orderBy(F.desc("count"), "user_id")
        .limit(_BULK_BUYER_THRESHOLD)
    )
    bulk_buyers = bulk_buyers.select("user_id", F.col("user_id").alias("bulk_buyer"))
    flagged_purchases = purchases.join(
        F.broadcast(materialize(bulk_buyers)), "user_id", "left"
    )
    item_aggs = F.count("*").alias("buyers"), F.collect_list("bulk_buyer").alias("bulk")
    item_stats = materialize(
        flagged_purchases.groupBy("item_id")
        .agg(*item_aggs)
        .filter(F.col("buyers") >= min_buyers)
    )

    regular_purchases = salted_join(
        flagged_purchases.filter(F.isnull("bulk_buyer")), item_stats, ["item_id"]
    )
    bulk_intersections = (
        item_stats.withColumn("one", F.explode("bulk"))
        .withColumn("other", F.explode("bulk"))
        .filter("one < other")
    )
    basket_items = union_all(regular_purchases, bulk_intersections).select(
        F.struct("user_id", "one", "other").alias("holder"), "item_id"
    )
    pairs = _generate_item_pairs(materialize(basket_items)).groupBy(
        "item_id", "other_item_id"
    )
    pairs = materialize(pairs.agg(F.count("holder.user_id").alias("ordinary_buyers")))

    other_item_stats = item_stats.toDF("other_item_id", "other_buyers", "other_bulk")
    enriched_pairs = salted_join(
        salted_join(pairs, item_stats, ["item_id"]), other_item_stats, ["other_item_id"]
    )
    shared_buyers = F.col("ordinary_buyers") + F.size(
        F.array_intersect("bulk", "other_bulk")
    )
    confidence = shared_buyers / F.col("buyers")
    return enriched_pairs.filter(shared_buyers >= min_buyers).select(
        "item_id",
        "other_item_id",
        shared_buyers.alias("shared_buyers"),
        confidence.alias("confidence"),
        (confidence * total_buyers / F.col("other_buyers")).alias("lift"),
    )


def _generate_item_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate all item pairs per ``holder``. Large baskets are hash-bucketed to spread bucket pairs across tasks."""
    with_bucket_count = with_group_totals(
        basket_items, ["holder"], pieces=F.ceil(F.count("*") / _ITEMS_PER_PIECE)
    )
    buckets = with_bucket_count.groupBy(
        "holder", "pieces", F.pmod(F.xxhash64("item_id"), "pieces").alias("piece")
    )
    buckets = buckets.agg(F.collect_list("item_id").alias("items"))
    other_bucket_id = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias(
        "partner"
    )
    replicated = buckets.select("holder", "piece", other_bucket_id, "items")
    bucket_pairs = replicated.join(
        replicated.toDF("holder", "partner", "piece", "other_items"),
        ["holder", "piece", "partner"],
    )
    item_pairs = bucket_pairs.withColumn("item_id", F.explode("items")).withColumn(
        "other_item_id", F.explode("other_items")
    )
    return item_pairs.filter(F.col("item_id") != F.col("other_item_id"))
