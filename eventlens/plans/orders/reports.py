"""Batch reports over the stored order log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import HOUR, MINUTE, floor_to
from eventlens.plans.orders import status


def order_outcomes_by_hour(
    order_log: DataFrame, *, timeout: int = status.TIMEOUT
) -> DataFrame:
    """Return order counts by status and the exact median and p90 payment delay for each creation hour.

    Percentiles are computed from an hourly histogram of delays with one-second buckets.
    """
    delay = F.col("delay")
    order_count = F.col("orders")
    hour_window = Window.partitionBy("hour_start")
    paid_count = F.sum(F.when(delay.isNotNull(), order_count))
    histogram = (
        status.aggregate_order_times(order_log)
        .withColumn("status", status.final_status(timeout))
        .filter(F.col("status") != status.PAY_WITHOUT_CREATE)
        .withColumn("delay", F.col("pay_time") - F.col("create_time"))
        .groupBy(floor_to("create_time", HOUR).alias("hour_start"), "status", delay)
        .agg(F.count("*").alias("orders"))
        .withColumns(
            {
                "up_to_here": paid_count.over(hour_window.orderBy(delay)),
                "in_hour": paid_count.over(hour_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to_here") * 100 >= F.col("in_hour") * percent, delay)
        )

    def count_orders_with_status(order_status: str) -> Column:
        return F.sum(
            F.when(F.col("status") == order_status, order_count).otherwise(0)
        ).alias(order_status)

    return histogram.groupBy("hour_start").agg(
        F.sum(order_count).alias("order_count"),
        *map(
            count_orders_with_status, (status.PAID, status.PAID_LATE, status.TIMED_OUT)
        ),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )


def open_order_backlog(
    order_log: DataFrame, *, timeout: int = status.TIMEOUT, step: int = MINUTE
) -> DataFrame:
    """Return the number of orders awaiting payment and the age of the oldest at each multiple of ``step`` seconds."""
    create_time = F.col("create_time")
    close_time = F.least("pay_time", create_time + timeout)
    return (
        status.aggregate_order_times(order_log)
        .filter(all_not_null("create_time"))
        .groupBy(
            floor_to(create_time + step - 1, step).alias("first"),
            floor_to(close_time - 1, step).alias("last"),
        )
        .agg(F.count("*").alias("orders"), F.min(create_time).alias("oldest"))
        .filter(F.col("first") <= F.col("last"))
        .withColumn("at_time", F.explode(F.sequence("first", "last", F.lit(step))))
        .groupBy("at_time")
        .agg(
            F.sum("orders").alias("open_orders"),
            (F.col("at_time") - F.min("oldest")).alias("oldest_wait_seconds"),
        )
    )
