"""Combined feed of click, order and payment alerts, with a named output for each alert type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.plans.ads.screening import DAILY_CLICK_LIMIT, click_warnings
from eventlens.plans.orders.status import TIMEOUT, creates_with_pay
from eventlens.plans.payments.matching import (
    EARLY,
    LATE,
    union_payments_and_receipts,
    with_match_flags,
)
from eventlens.storage.scratch import materialize
from eventlens.storage.sinks import publish_routes


def publish_alerts(
    ad_click_log: DataFrame,
    order_log: DataFrame,
    receipt_log: DataFrame,
    output: str,
    *,
    limit: int = DAILY_CLICK_LIMIT,
    timeout: int = TIMEOUT,
    early: int = EARLY,
    late: int = LATE,
) -> DataFrame:
    """Write each route's alerts to ``<output>/<route>``, overwriting previous runs, and return all alerts.

    Each alert contains the source event's sequence number, the affected entity's ID and the time its wait expired.
    """
    unpaid_orders = creates_with_pay(order_log, timeout=timeout).filter(
        F.col("pay_time").isNull()
    )
    unpaid_orders = unpaid_orders.withColumnsRenamed(
        {"create_seq": "seq", "create_time": "event_time"}
    )
    unmatched = with_match_flags(
        union_payments_and_receipts(order_log, receipt_log), early, late
    ).filter(~F.col("in_time"))
    unmatched = materialize(
        unmatched.select("seq", "tx_id", "event_time", "is_receipt")
    )
    # Downstream consumers subscribe to these route names.
    routes = {
        "blacklist": _build_alerts(
            click_warnings(ad_click_log, limit=limit), "user_id", 0
        ),
        "orderTimeOut": _build_alerts(unpaid_orders, "order_id", timeout),
        "unmatchedPays": _build_alerts(
            unmatched.filter(~F.col("is_receipt")), "tx_id", late
        ),
        "unmatchedReceipt": _build_alerts(
            unmatched.filter("is_receipt"), "tx_id", early
        ),
    }
    return publish_routes(routes, output)


def _build_alerts(events: DataFrame, subject_col: str, delay_seconds: int) -> DataFrame:
    return events.select(
        F.col("seq").alias("source_seq"),
        F.col(subject_col).cast("string").alias("subject"),
        (F.col("event_time") + delay_seconds).alias("alert_time"),
    )
