"""Order status classification. A payment is on time if ``create_time <= pay_time < create_time + timeout``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import MINUTE
from eventlens.operators.arrival import with_arrival_clock
from eventlens.operators.scan import OrderedScan, least, nearest
from eventlens.storage.scratch import materialize

TIMEOUT = 15 * MINUTE

# Event type values as they appear in the log. Comparisons require an exact match.
CREATE, PAY = "create", "pay"

PAID = "paid"
PAID_LATE = "paid_late"
PAY_WITHOUT_CREATE = "pay_without_create"
TIMED_OUT = "timed_out"

# Downstream consumers depend on these exact messages, including the misspellings.
STATUS_MESSAGES = {
    PAID: "order pay success",
    PAID_LATE: "payed but already timeout",
    PAY_WITHOUT_CREATE: "payed but not found create log",
    TIMED_OUT: "order time out",
}


def is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def filter_create_and_pay_events(order_log: DataFrame) -> DataFrame:
    """Return create and pay events with a non-null order ID and event time."""
    return order_log.filter(
        all_not_null("order_id", "event_time") & F.col("event_type").isin(CREATE, PAY)
    )


def aggregate_order_times(order_log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest ``create_time`` and ``pay_time`` for each order, plus any ``extra_aggs``."""
    min_time_aggs = (
        F.min(F.when(is_event_type(event_type), F.col("event_time"))).alias(
            f"{event_type}_time"
        )
        for event_type in (CREATE, PAY)
    )
    return (
        filter_create_and_pay_events(order_log)
        .groupBy("order_id")
        .agg(*min_time_aggs, *extra_aggs)
    )


def final_status(timeout: int) -> Column:
    """Derive an order's final status from the `aggregate_order_times` columns, assuming no further events."""
    create_time = F.col("create_time")
    pay_time = F.col("pay_time")
    return (
        F.when(pay_time.isNull(), TIMED_OUT)
        .when(create_time.isNull() | (pay_time < create_time), PAY_WITHOUT_CREATE)
        .when(pay_time < create_time + timeout, PAID)
        .otherwise(PAID_LATE)
    )


def with_status(order_times: DataFrame, timeout: int) -> DataFrame:
    """Add ``status`` and ``result_msg`` columns to the output of `aggregate_order_times`."""
    message_map = F.create_map(
        *(F.lit(text) for pair in STATUS_MESSAGES.items() for text in pair)
    )
    return order_times.withColumn("status", final_status(timeout)).withColumn(
        "result_msg", message_map[F.col("status")]
    )


def build_order_notices(order_times: DataFrame, timeout: int) -> DataFrame:
    """Build the status notices for each order, with ``latest`` flagging the most recent one.

    An order paid late produces two notices: a timeout at its deadline, followed by the late payment.
    """
    status = F.col("status")
    revision_count = F.when(status == PAID_LATE, 2).otherwise(1)
    is_latest = F.col("revision") == revision_count
    notice_status = F.when(is_latest, status).otherwise(TIMED_OUT)
    notice_time = F.when(
        notice_status == TIMED_OUT, F.col("create_time") + timeout
    ).otherwise(F.col("pay_time"))
    return (
        order_times.withColumn("status", final_status(timeout))
        .withColumn("revision", F.explode(F.sequence(F.lit(1), revision_count)))
        .withColumns(
            {"status": notice_status, "notice_time": notice_time, "latest": is_latest}
        )
        .select("order_id", "revision", "status", "notice_time", "latest")
    )


def creates_with_pay(order_log: DataFrame, *, timeout: int = TIMEOUT) -> DataFrame:
    """Return every create event, including duplicates, with its first on-time ``pay_time``, or null if none exists."""
    event_time = F.col("event_time")
    events = filter_create_and_pay_events(order_log).select(
        "seq", "order_id", event_time, is_event_type(PAY).alias("is_pay")
    )
    scan = OrderedScan(events, ["order_id"], ["event_time", "is_pay", "seq"])
    create_events = scan.following(
        next_pay=least(F.when(F.col("is_pay"), event_time))
    ).rows.filter(~F.col("is_pay"))
    return create_events.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        event_time.alias("create_time"),
        F.when(F.col("next_pay") - event_time < timeout, F.col("next_pay")).alias(
            "pay_time"
        ),
    )


def timeouts_dropping_late_rows(
    order_log: DataFrame, *, timeout: int = TIMEOUT, lateness: int = 3
) -> DataFrame:
    """Return the timeouts raised when rows at least ``lateness`` seconds behind the arrival clock are dropped.

    ``false_alarm`` flags timeouts whose payment was made on time but dropped as late data.
    """
    log_with_clock = with_arrival_clock(
        order_log.select("seq", "order_id", "event_type", "event_time")
    )
    is_dropped = (F.col("clock") >= F.col("event_time") + lateness).eqNullSafe(True)
    events = filter_create_and_pay_events(log_with_clock).withColumns(
        {"is_pay": is_event_type(PAY), "dropped": is_dropped}
    )
    events = materialize(events.drop("event_type", "clock"))
    is_pay = F.col("is_pay")
    is_retained = ~F.col("dropped")
    deadline = F.col("event_time") + timeout
    scan = OrderedScan(events, ["order_id"], ["event_time", "is_pay", "seq"]).following(
        any_pay=nearest(F.when(is_pay, F.col("event_time"))),
        kept_pay=nearest(F.when(is_pay & is_retained, F.col("event_time"))),
    )

    def is_before_deadline(pay_time_col: str) -> Column:
        return (F.col(pay_time_col) < deadline).eqNullSafe(True)

    return scan.rows.filter(
        ~is_pay & is_retained & ~is_before_deadline("kept_pay")
    ).select(
        F.col("seq").alias("create_seq"),
        "order_id",
        deadline.alias("deadline"),
        is_before_deadline("any_pay").alias("false_alarm"),
    )
