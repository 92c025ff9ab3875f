"""Order queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.union import union_all
from eventlens.plans.orders import jobs, reports, status
from eventlens.sources.logs import ORDERS
from eventlens.storage.scratch import create_scratch_folder
from eventlens.storage.sinks import publish_routes, split_routes
from eventlens.streaming.runner import JobRun, RunOptions, replay


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log and return the union of both outputs: orders paid within 15 minutes and timeouts."""
    return union_all(*replay(spark, jobs.OrderTimeoutJob(), data_dir).values())


def orders_paid_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find create events with a payment within 15 minutes, in batch mode."""
    return jobs.OrderTimeoutJob().backfill(ORDERS.load(spark, data_dir))["paid"]


def orders_timed_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find create events with no payment within 15 minutes, in batch mode."""
    return jobs.OrderTimeoutJob().backfill(ORDERS.load(spark, data_dir))["timed_out"]


def order_payment_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log and return each order's final status from both outputs."""
    return union_all(*replay(spark, jobs.OrderStatusJob(), data_dir).values())


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's final status in batch mode."""
    return status.with_status(
        status.aggregate_order_times(ORDERS.load(spark, data_dir)), status.TIMEOUT
    )


def route_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route final statuses to a main output and a side output for orders not paid on time, then read them back."""
    orders = order_payment_status(spark, data_dir)
    routes = split_routes(
        orders, "main", {"orderTimeOut": F.col("status") != status.PAID}
    )
    return publish_routes(routes, create_scratch_folder(spark, "routes"))


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log and return the notice history plus provisional timeouts due after the log ends."""
    outputs = replay(spark, jobs.OrderNoticesJob(), data_dir)
    return outputs["history"].unionByName(outputs["provisional"])


def labelled_stream_printout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log through the timeout job and return its labelled output lines."""
    output_dir = create_scratch_folder(spark, "printout")
    options = RunOptions(print_to="files")
    return (
        JobRun(
            spark, jobs.OrderTimeoutJob(), [ORDERS.path(data_dir)], output_dir, options
        )
        .start()
        .printout.read()
    )


def order_timeouts_dropping_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeouts raised with three seconds of allowed lateness, flagging false positives."""
    return status.timeouts_dropping_late_rows(ORDERS.load(spark, data_dir))


def order_outcomes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order outcomes and time to payment by creation hour."""
    return reports.order_outcomes_by_hour(ORDERS.load(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    return reports.open_order_backlog(ORDERS.load(spark, data_dir))
