"""Batch session, cart and purchase analytics over the behavior log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import HOUR, MINUTE, floor_div
from eventlens.operators.asof import last_match, next_match
from eventlens.operators.union import union_all
from eventlens.plans.activity import BUY, CART, VIEW, filter_by_behavior, behavior_is
from eventlens.plans.ads.screening import DAILY_CLICK_LIMIT, screened_clicks
from eventlens.storage.scratch import materialize

SESSION_GAP = 30 * MINUTE
_USER_ITEM_KEYS = ["user_id", "item_id"]


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions for a session's start, end and event counts."""
    return [
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("event_count"),
        F.count_if(behavior_is(VIEW)).alias("views"),
        F.count_if(behavior_is(BUY)).alias("buys"),
    ]


def visitor_sessions(behavior_log: DataFrame, *, gap: int = SESSION_GAP) -> DataFrame:
    """Group each user's events into sessions in which consecutive events are at most ``gap`` seconds apart.

    Events in the same gap-sized time bucket always share a session, so they are pre-aggregated and only
    one row per user and bucket is sorted.
    """
    time_buckets = (
        behavior_log.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", floor_div("event_time", gap + 1).alias("period"))
        .agg(*session_aggregates())
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    exceeds_gap = F.col("session_start") - F.lag("session_end").over(user_window) > gap
    return (
        time_buckets.withColumn("after_pause", exceeds_gap)
        .withColumn("visit", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in ("event_count", "views", "buys")),
        )
        .drop("visit")
    )


def label_cart_outcomes(behavior_log: DataFrame, *, within: int = HOUR) -> DataFrame:
    """Flag each cart event as ``bought`` if the user bought the item less than ``within`` seconds later."""
    carts = filter_by_behavior(behavior_log, CART, *_USER_ITEM_KEYS).drop("behavior")
    purchases = filter_by_behavior(behavior_log, BUY).select(
        "seq", *_USER_ITEM_KEYS, "event_time"
    )
    matched = next_match(carts, purchases, _USER_ITEM_KEYS, (0, within - 1))
    return matched.select(*carts.columns, F.col("match").isNotNull().alias("bought"))


def purchase_funnel(behavior_log: DataFrame) -> DataFrame:
    """Count users per item at each step of the view, cart, buy funnel. Steps may share a timestamp."""
    event_time = F.col("event_time")
    funnel_events = behavior_log.filter(
        all_not_null(*_USER_ITEM_KEYS, "event_time")
        & F.col("behavior").isin(VIEW, CART, BUY)
    )
    # Only the first view and last purchase matter, so pre-aggregate them into one row, plus one per distinct cart time.
    preaggregated = funnel_events.groupBy(
        *_USER_ITEM_KEYS, F.when(behavior_is(CART), event_time).alias("cart_time")
    ).agg(
        F.min(F.when(behavior_is(VIEW), event_time)).alias("first_view"),
        F.max(F.when(behavior_is(BUY), event_time)).alias("last_buy"),
    )
    viewed_at = F.min("first_view").over(Window.partitionBy(*_USER_ITEM_KEYS))
    journeys = (
        preaggregated.withColumn("viewed_at", viewed_at)
        .filter(all_not_null("viewed_at"))
        .groupBy(*_USER_ITEM_KEYS)
        .agg(
            F.min(
                F.when(F.col("cart_time") >= F.col("viewed_at"), F.col("cart_time"))
            ).alias("carted_at"),
            F.max("last_buy").alias("last_buy"),
        )
    )
    funnel_counts = journeys.groupBy("item_id").agg(
        F.count("*").alias("viewers"),
        F.count("carted_at").alias("carters"),
        F.count_if(F.col("last_buy") >= F.col("carted_at")).alias("buyers"),
    )
    return funnel_counts.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def ad_purchase_attribution(
    behavior_log: DataFrame, ad_click_log: DataFrame, *, within: int = HOUR
) -> DataFrame:
    """Attribute each purchase to the buyer's last ad click less than ``within`` seconds earlier, if any."""
    purchases = filter_by_behavior(behavior_log, BUY, "user_id").select(
        "seq", "user_id", "item_id", "event_time"
    )
    clicks = ad_click_log.filter(all_not_null("ad_id")).select(
        "seq", "user_id", "ad_id", "event_time"
    )
    return last_match(purchases, clicks, ["user_id"], (1 - within, 0)).select(
        F.col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        F.col("event_time").alias("buy_time"),
        F.col("match.seq").alias("click_seq"),
        F.col("match.ad_id").alias("ad_id"),
        (F.col("event_time") - F.col("match.event_time")).alias("delay_seconds"),
    )


def ad_conversion(
    behavior_log: DataFrame,
    ad_click_log: DataFrame,
    *,
    within: int = HOUR,
    limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Count clicks and attributed purchases per ad. Clicks over the daily limit are excluded from both."""
    clicks = ad_click_log.filter(all_not_null("ad_id")).select(
        "seq", "user_id", "ad_id", "event_time"
    )
    valid_clicks = materialize(screened_clicks(clicks, limit=limit))
    attributed_purchases = ad_purchase_attribution(
        behavior_log, valid_clicks, within=within
    ).filter(all_not_null("ad_id"))
    return (
        union_all(
            valid_clicks.select("ad_id"),
            attributed_purchases.select("ad_id", F.col("user_id").alias("buyer")),
        )
        .groupBy("ad_id")
        .agg(
            F.count_if(F.col("buyer").isNull()).alias("click_count"),
            F.count("buyer").alias("purchases"),
            F.count_distinct("buyer").alias("buyers"),
        )
        .withColumn("purchases_per_click", F.col("purchases") / F.col("click_count"))
    )
