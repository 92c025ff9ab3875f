"""Matching of payments to receipts by transaction ID.

The gap is receipt time minus payment time. It is within tolerance from ``-early`` to ``late`` seconds, inclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import utc_date
from eventlens.operators.asof import bidirectional_asof_join
from eventlens.operators.scan import OrderedScan, greatest, least, nearest
from eventlens.operators.union import union_all

EARLY, LATE = 3, 5
MATCHED, REPLACED = "matched", "replaced"
UNMATCHED_PAYMENT = "unmatched_payment"
UNMATCHED_RECEIPT = "unmatched_receipt"

_SORT_COLUMNS = ["event_time", "is_receipt", "seq"]
_MAX_TIMESTAMP = 2**63 - 1


def has_transaction() -> Column:
    return F.col("tx_id") != ""


def filter_payments(order_log: DataFrame) -> DataFrame:
    """Return order events that have an event time and a transaction ID, regardless of event type."""
    return order_log.filter(all_not_null("event_time") & has_transaction())


def union_payments_and_receipts(
    order_log: DataFrame, receipt_log: DataFrame
) -> DataFrame:
    """Union payments and timestamped receipts, adding an ``is_receipt`` flag. Also supports streaming DataFrames."""
    common_columns = ["seq", "tx_id", "event_time"]
    return union_all(
        filter_payments(order_log).select(
            *common_columns, F.lit(False).alias("is_receipt"), "order_id"
        ),
        receipt_log.filter(all_not_null("event_time")).select(
            *common_columns, F.lit(True).alias("is_receipt"), "pay_channel"
        ),
    )


def with_match_flags(events: DataFrame, early: int, late: int) -> DataFrame:
    """Flag whether each event has any counterpart (``has_counterpart``) and one within tolerance (``in_time``).

    Only the nearest preceding and following counterparts matter, so a single shuffle handles both sides.
    """
    is_receipt = F.col("is_receipt")
    event_time = F.col("event_time")
    receipt_time = F.when(is_receipt, event_time)
    pay_time = F.when(~is_receipt, event_time)
    scan = OrderedScan(events, ["tx_id"], _SORT_COLUMNS).around(
        {"received_before": greatest(receipt_time), "paid_before": greatest(pay_time)},
        {"received_after": least(receipt_time), "paid_after": least(pay_time)},
    )
    gaps = [
        F.when(is_receipt, event_time - F.col(f"paid_{direction}")).otherwise(
            F.col(f"received_{direction}") - event_time
        )
        for direction in ("before", "after")
    ]
    has_counterpart = F.coalesce(*gaps).isNotNull().alias("has_counterpart")
    return scan.rows.select(
        *events.columns,
        has_counterpart,
        _any_gap_within_tolerance(gaps, early, late).alias("in_time"),
    )


def reconcile(events: DataFrame, waits: tuple[int, int] | None) -> DataFrame:
    """Match each event with the pending event on the other side, consuming both. Every event appears exactly once.

    An event with no match becomes pending and replaces any pending event on its own side. Receipts expire after
    ``waits[0]`` seconds and payments after ``waits[1]``; neither expires if ``waits`` is None. ``ended_at`` is the
    second in which the pending event was matched, replaced or expired.

    No sequential state is needed. A transaction's events split into runs that alternate sides within tolerance.
    Nothing on the other side is pending when a run starts, so the pending events are those on its first event's side.
    """
    is_receipt = F.col("is_receipt")
    previous_event = F.col("previous")
    current_event = F.struct(*events.drop("tx_id").columns)

    def get_expiry_time(event: Column) -> Column:
        return (
            event.event_time + F.when(event.is_receipt, waits[0]).otherwise(waits[1])
            if waits
            else F.lit(_MAX_TIMESTAMP)
        )

    def is_within_tolerance(earlier: Column, later: Column) -> Column:
        return (
            has_transaction() & (later.event_time <= get_expiry_time(earlier))
        ).eqNullSafe(True)

    continues_run = (
        is_within_tolerance(previous_event, current_event)
        & (previous_event.is_receipt != is_receipt)
    ).eqNullSafe(True)
    run_start_side = F.when(~continues_run, is_receipt)
    pending_events = (
        OrderedScan(events, ["tx_id"], _SORT_COLUMNS)
        .around(
            {"previous": nearest(F.struct(is_receipt, "event_time"))},
            {"following": nearest(current_event)},
        )
        .preceding(stretch_side=nearest(run_start_side))
        .rows.filter(F.coalesce(run_start_side, "stretch_side") == is_receipt)
        .withColumn(
            "comer",
            F.when(
                is_within_tolerance(current_event, F.col("following")),
                F.col("following"),
            ),
        )
    )
    next_event = F.col("comer")
    counterpart = F.when(next_event.is_receipt != is_receipt, next_event)
    payment = F.when(is_receipt, counterpart).otherwise(current_event)
    receipt = F.when(is_receipt, current_event).otherwise(counterpart)
    unmatched_status = F.when(is_receipt, UNMATCHED_RECEIPT).otherwise(
        UNMATCHED_PAYMENT
    )
    return pending_events.select(
        F.when(next_event.isNull(), unmatched_status)
        .when(counterpart.isNull(), REPLACED)
        .otherwise(MATCHED)
        .alias("status"),
        "tx_id",
        payment.seq.alias("pay_seq"),
        payment.order_id.alias("order_id"),
        payment.event_time.alias("pay_time"),
        receipt.seq.alias("receipt_seq"),
        receipt.pay_channel.alias("pay_channel"),
        receipt.event_time.alias("receipt_time"),
        F.coalesce(next_event.event_time, get_expiry_time(current_event)).alias(
            "ended_at"
        ),
    )


def unmatched_payments(
    order_log: DataFrame,
    receipt_log: DataFrame,
    *,
    early: int = EARLY,
    late: int = LATE,
) -> DataFrame:
    """Return payments with no receipt within tolerance, each with the nearest receipt for its transaction."""
    receipts = receipt_log.select("seq", "tx_id", "event_time")
    return _find_unmatched_rows(
        filter_payments(order_log), receipts, 1, early, late
    ).select(
        F.col("seq").alias("pay_seq"),
        "order_id",
        "tx_id",
        F.col("event_time").alias("pay_time"),
        F.col("closest.row.seq").alias("nearest_receipt_seq"),
        *_gap_and_reason("no_receipt"),
    )


def unmatched_receipts(
    order_log: DataFrame,
    receipt_log: DataFrame,
    *,
    early: int = EARLY,
    late: int = LATE,
) -> DataFrame:
    """Return receipts with no payment within tolerance, each with the nearest payment for its transaction."""
    payments = filter_payments(order_log).select(
        "seq", "tx_id", "event_time", "order_id"
    )
    return _find_unmatched_rows(
        receipt_log.filter(all_not_null("event_time")), payments, -1, early, late
    ).select(
        F.col("seq").alias("receipt_seq"),
        "tx_id",
        "pay_channel",
        F.col("event_time").alias("receipt_time"),
        F.col("closest.row.seq").alias("nearest_pay_seq"),
        F.col("closest.row.order_id").alias("order_id"),
        *_gap_and_reason("no_payment"),
    )


def daily_reconciliation_summary(
    order_log: DataFrame,
    receipt_log: DataFrame,
    *,
    early: int = EARLY,
    late: int = LATE,
) -> DataFrame:
    """Return control totals by day, side and payment channel. Each event is counted once."""
    is_within_tolerance = F.col("in_time")
    has_no_counterpart = ~F.col("has_counterpart")
    side = F.when(F.col("is_receipt"), "receipt").otherwise("payment")
    return (
        with_match_flags(
            union_payments_and_receipts(order_log, receipt_log), early, late
        )
        .groupBy(
            utc_date("event_time").alias("event_day"), side.alias("side"), "pay_channel"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_within_tolerance).alias("in_time"),
            F.count_if(~is_within_tolerance & ~has_no_counterpart).alias("out_of_time"),
            F.count_if(has_no_counterpart).alias("no_counterpart"),
        )
    )


def pair_one_to_one(order_log: DataFrame, receipt_log: DataFrame) -> DataFrame:
    """Match each event with the pending event on the other side, with no time limit.

    An event with no match becomes pending and replaces any pending event on its own side.
    """
    status = F.when(F.col("status").isin(MATCHED, REPLACED), F.col("status")).otherwise(
        "unmatched"
    )
    gap = F.col("receipt_time") - F.col("pay_time")
    reconciled = reconcile(
        union_payments_and_receipts(order_log, receipt_log), waits=None
    )
    return reconciled.select(
        status.alias("status"),
        "tx_id",
        "pay_seq",
        "receipt_seq",
        gap.alias("gap_seconds"),
    )


def _any_gap_within_tolerance(gaps: list[Column], early: int, late: int) -> Column:
    return F.greatest(F.lit(False), *(gap.between(-early, late) for gap in gaps))


def _find_unmatched_rows(
    events: DataFrame, counterparts: DataFrame, gap_sign: int, early: int, late: int
) -> DataFrame:
    """Return events with no counterpart within tolerance, plus the ``closest`` one. ``gap_sign`` is 1 for payments."""
    neighbours = [F.col("before"), F.col("after")]
    gaps = [(row.event_time - F.col("event_time")) * gap_sign for row in neighbours]
    candidates = (
        F.when(
            row.isNotNull(),
            F.struct(
                F.abs(gap), row.seq.alias("seq"), gap.alias("gap"), row.alias("row")
            ),
        )
        for row, gap in zip(neighbours, gaps)
    )
    unmatched = bidirectional_asof_join(events, counterparts, ["tx_id"]).filter(
        ~_any_gap_within_tolerance(gaps, early, late)
    )
    return unmatched.withColumn("closest", F.least(*candidates))


def _gap_and_reason(missing_reason: str) -> tuple[Column, Column]:
    gap = F.col("closest.gap")
    reason = (
        F.when(gap.isNull(), missing_reason)
        .when(gap < 0, "receipt_early")
        .otherwise("receipt_late")
    )
    return gap.alias("gap_seconds"), reason.alias("reason")
