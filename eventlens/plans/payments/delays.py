"""Confirmation latency of payment providers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import HOUR
from eventlens.operators.windows import Sliding
from eventlens.plans.payments.matching import (
    LATE,
    union_payments_and_receipts,
    has_transaction,
)


def compute_receipt_delays(order_log: DataFrame, receipt_log: DataFrame) -> DataFrame:
    """Return the first ``pay_time`` and the first receipt's channel and ``delay`` for each transaction in both logs."""
    is_receipt = F.col("is_receipt")
    pay_time = F.col("pay_time")
    return (
        union_payments_and_receipts(order_log, receipt_log.filter(has_transaction()))
        .groupBy("tx_id")
        .agg(
            F.min(
                F.when(is_receipt, F.struct("event_time", "seq", "pay_channel"))
            ).alias("receipt"),
            F.min(F.when(~is_receipt, F.col("event_time"))).alias("pay_time"),
        )
        .filter(all_not_null("receipt", "pay_time"))
        .select(
            "receipt.pay_channel",
            pay_time,
            (F.col("receipt.event_time") - pay_time).alias("delay"),
        )
    )


def delay_quantiles(
    order_log: DataFrame,
    receipt_log: DataFrame,
    *,
    percents: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate receipt delay percentiles per channel, within ``1 / accuracy`` in rank, for tuning match tolerances."""
    delay_percentiles = F.percentile_approx(
        "delay", [percent / 100 for percent in percents], accuracy
    )
    return (
        compute_receipt_delays(order_log, receipt_log)
        .groupBy("pay_channel")
        .agg(
            F.count("*").alias("transaction_count"),
            F.map_from_arrays(F.lit(list(percents)), delay_percentiles).alias("delays"),
        )
        .select("*", F.explode("delays").alias("pct", "delay_seconds"))
        .select("pay_channel", "pct", "transaction_count", "delay_seconds")
    )


def provider_slowdowns(
    order_log: DataFrame,
    receipt_log: DataFrame,
    *,
    size: int = 4 * HOUR,
    slide: int = HOUR,
    late: int = LATE,
    max_chance: float = 0.001,
) -> DataFrame:
    """Return payment-time windows in which a channel's late receipt rate is significantly above its baseline.

    This distinguishes provider outages from routine delays, although both result in unmatched payments.
    A window is reported if the Chernoff bound on the probability of that many late receipts is at most ``max_chance``.
    """
    windows = Sliding(size, slide)
    pay_time = F.col("pay_time")
    channel_window = Window.partitionBy("pay_channel")
    tx_count = F.col("transaction_count")
    late_count = F.col("late_receipts")
    window_range = windows.first_holding(pay_time).alias("first"), windows.last_holding(
        pay_time
    ).alias("last")
    window_counts = (
        compute_receipt_delays(order_log, receipt_log)
        .groupBy("pay_channel", *window_range)
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(F.col("delay") > late).alias("late_receipts"),
        )
        .filter(F.col("first") <= F.col("last"))
        .withColumn("number", F.explode(F.sequence("first", "last")))
        .groupBy("pay_channel", windows.end_of(F.col("number")).alias("window_end"))
        .agg(
            F.sum(tx_count).alias("transaction_count"),
            F.sum(late_count).alias("late_receipts"),
        )
        # Each channel now has one row per window, so the partition size is bounded by the log's time range.
        .withColumn(
            "usual_share",
            F.sum(late_count).over(channel_window)
            / F.sum(tx_count).over(channel_window),
        )
    )
    expected_late = tx_count * F.col("usual_share")
    divergence = _kl_divergence_term(late_count, expected_late) + _kl_divergence_term(
        tx_count - late_count, tx_count - expected_late
    )
    return window_counts.filter(
        (late_count > expected_late) & (divergence >= -math.log(max_chance))
    )


def _kl_divergence_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
