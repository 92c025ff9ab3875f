"""Audit of out-of-order events, used to validate the lateness thresholds of the streaming jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.arrival import with_arrival_clock
from eventlens.operators.union import union_all
from eventlens.sources.logs import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
    Log,
)
from eventlens.storage.scratch import materialize


def late_row_audit(
    logs: Mapping[Log, DataFrame], limits: tuple[int, ...] = (3, 60)
) -> DataFrame:
    """Count rows per log that have a null timestamp, are out of order, or lag by at least each of ``limits`` seconds."""
    arrivals = materialize(
        union_all(*(_aggregate_by_seq(log, df) for log, df in logs.items()))
    )
    lag_ms = F.greatest(F.col("clock") - F.col("time_ms"), F.lit(0))
    delivery_count = F.col("copies")
    conditions = {
        "row_count": F.lit(True),
        "untimed_rows": F.col("time_ms").isNull(),
        "out_of_order_rows": lag_ms > 0,
        **{f"late_{limit}s_rows": lag_ms >= limit * 1000 for limit in limits},
    }
    counts = (
        F.sum(F.when(condition, delivery_count).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    # Add a zero-count placeholder row per log so that empty logs still appear in the report.
    placeholders = arrivals.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([log.name for log in logs])).alias("log_name"),
        F.lit(0).alias("copies"),
    )
    return (
        union_all(
            with_arrival_clock(arrivals, "time_ms", per=["log_name"]), placeholders
        )
        .groupBy("log_name")
        .agg(*counts, F.max(lag_ms).alias("max_lag_ms"))
    )


def audit_all_logs(
    behavior_log: DataFrame,
    marketing_log: DataFrame,
    ad_click_log: DataFrame,
    login_log: DataFrame,
    order_log: DataFrame,
    receipt_log: DataFrame,
    *,
    limits: tuple[int, ...] = (3, 60),
) -> DataFrame:
    """Compute out-of-order and lateness metrics for each of the six source logs."""
    logs = {
        BEHAVIOR: behavior_log,
        MARKETING: marketing_log,
        AD_CLICKS: ad_click_log,
        LOGINS: login_log,
        ORDERS: order_log,
        RECEIPTS: receipt_log,
    }
    return late_row_audit(logs, limits)


def _aggregate_by_seq(log: Log, df: DataFrame) -> DataFrame:
    """Return one row per ``seq``. Redelivered duplicates share a ``seq``, so they are counted rather than sorted."""
    event_times = df.select(
        F.lit(log.name).alias("log_name"), "seq", log.time_ms().alias("time_ms")
    )
    if not log.redelivers:
        return event_times.withColumn("copies", F.lit(1))
    return event_times.groupBy(*event_times.columns).agg(F.count("*").alias("copies"))
