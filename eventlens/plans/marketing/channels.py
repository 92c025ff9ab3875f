"""Channel metrics over the stored marketing log. Channels are grouped by their raw value, including null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import HOUR, floor_div, window_end_ms
from eventlens.operators.salting import group_by_salted, with_group_totals
from eventlens.operators.scan import OrderedScan, total
from eventlens.storage.scratch import materialize

# Behaviour values as they appear in the log. Matching is exact.
BROWSE = "BROWSE"
CLICK = "CLICK"
PURCHASE = "PURCHASE"
UNINSTALL = "UNINSTALL"


def filter_active_events(marketing_log: DataFrame) -> DataFrame:
    """Drop uninstalls and rows without a timestamp, and add ``event_time`` in whole epoch seconds."""
    active_events = marketing_log.filter(
        all_not_null("event_time_ms") & ~_behavior_is(UNINSTALL)
    )
    return active_events.withColumn("event_time", floor_div("event_time_ms", 1000))


def channel_activity_share(marketing_log: DataFrame, *, size: int = HOUR) -> DataFrame:
    """Compute each channel's hourly event counts by behaviour and its share of the hourly total."""
    counts = (
        filter_active_events(marketing_log)
        .groupBy(window_end_ms("event_time", size), "channel")
        .agg(
            F.count("*").alias("event_count"),
            *(
                F.count_if(_behavior_is(behavior)).alias(f"{behavior.lower()}_count")
                for behavior in (BROWSE, CLICK, PURCHASE)
            ),
        )
    )
    with_totals = with_group_totals(
        counts, ["window_end_ms"], hour_count=F.sum("event_count")
    )
    return with_totals.select(
        *counts.columns,
        (F.col("event_count") / F.col("hour_count")).alias("activity_share"),
    )


def channel_conversion(marketing_log: DataFrame) -> DataFrame:
    """Compute purchase and uninstall rates by first-touch channel, counting each user's events on any channel."""
    users = (
        marketing_log.filter(all_not_null("event_time_ms") & (F.col("user_id") != ""))
        .groupBy("user_id")
        .agg(
            F.min_by("channel", F.struct("event_time_ms", "seq")).alias("channel"),
            F.bool_or(_behavior_is(PURCHASE)).alias("bought"),
            F.bool_or(_behavior_is(UNINSTALL)).alias("uninstalled"),
        )
    )
    return users.groupBy("channel").agg(
        F.count("*").alias("user_count"),
        F.count_if("bought").alias("buyers"),
        F.count_if("uninstalled").alias("uninstallers"),
        (F.count_if("bought") / F.count("*")).alias("purchase_rate"),
        (F.count_if("uninstalled") / F.count("*")).alias("uninstall_rate"),
    )


def approx_channel_overlap(
    marketing_log: DataFrame, *, precision: int = 15
) -> DataFrame:
    """Estimate the combined and shared audience of each channel pair, using one theta sketch per channel.

    A sketch keeps ``2 ** precision`` hashes; by default the standard error is 0.6% of the combined
    audience. Only sketches are joined, once per result row, which avoids a user-level self-join.
    """
    audience_events = marketing_log.filter(
        all_not_null("channel") & (F.col("user_id") != "") & ~_behavior_is(UNINSTALL)
    )
    partial_sketches = group_by_salted(audience_events, "channel").agg(
        F.theta_sketch_agg("user_id", precision).alias("audience")
    )
    sketches = materialize(
        partial_sketches.groupBy("channel").agg(
            F.theta_union_agg("audience", precision).alias("audience")
        )
    )
    indexed_sketches = (
        OrderedScan(sketches, [], ["channel"]).preceding(place=total(F.lit(1))).rows
    )
    left = indexed_sketches.toDF("channel_a", "audience_a", "place")
    right = (
        indexed_sketches.toDF("channel_b", "audience_b", "place")
        .filter(F.col("place") > 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("place") - 1)))
    )
    union_estimate = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", precision)
    )
    intersection_estimate = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    return (
        left.join(right, "place")
        .withColumn("reach_estimate", union_estimate)
        .select(
            "channel_a",
            "channel_b",
            "reach_estimate",
            F.least(intersection_estimate, "reach_estimate").alias("shared_estimate"),
        )
    )


def _behavior_is(behavior: str) -> Column:
    return F.col("behavior").eqNullSafe(behavior)
