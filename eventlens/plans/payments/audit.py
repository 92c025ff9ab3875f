"""Payment audit views for accounting: the settlement ledger and duplicate payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.operators.asof import next_match
from eventlens.operators.salting import with_group_totals
from eventlens.plans.orders.status import (
    PAY,
    TIMEOUT,
    filter_create_and_pay_events,
    final_status,
    aggregate_order_times,
    is_event_type,
)
from eventlens.plans.payments.matching import EARLY, LATE, has_transaction
from eventlens.storage.scratch import materialize
from eventlens.storage.tables import Table


def build_settlement_ledger(
    order_log: DataFrame,
    receipt_log: DataFrame,
    *,
    timeout: int = TIMEOUT,
    early: int = EARLY,
    late: int = LATE,
) -> DataFrame:
    """Return one row per order with its first create, first payment and that payment's first receipt within tolerance."""
    first_pay_tx = F.min_by(
        "tx_id", F.when(is_event_type(PAY), F.struct("event_time", "seq"))
    ).alias("tx_id")
    orders = materialize(aggregate_order_times(order_log, first_pay_tx))
    payments = orders.withColumns(
        {"seq": F.col("order_id"), "event_time": F.col("pay_time")}
    )
    return next_match(
        payments, receipt_log.filter(has_transaction()), ["tx_id"], (-early, late)
    ).select(
        *orders.columns,
        F.col("match.event_time").alias("receipt_time"),
        F.col("match.pay_channel").alias("pay_channel"),
        final_status(timeout).alias("status"),
        F.col("match").isNotNull().alias("settled"),
    )


def update_ledger(
    order_log: DataFrame,
    receipt_log: DataFrame,
    output: str,
    *,
    timeout: int = TIMEOUT,
    early: int = EARLY,
    late: int = LATE,
) -> DataFrame:
    """Upsert a batch into the stored ledger and return the full ledger.

    An order's events and receipt may arrive in any batch, so source events are stored alongside the ledger.
    Only orders that appear in the batch, or whose transaction has a receipt in it, are recomputed and rewritten.
    """
    ledger = Table(order_log.sparkSession, output)
    new_orders = filter_create_and_pay_events(order_log)
    new_receipts = receipt_log.filter(all_not_null("event_time") & has_transaction())
    order_history = _append_and_read_table(new_orders, f"{output}/orders")
    receipt_history = _append_and_read_table(new_receipts, f"{output}/receipts")
    if ledger.exists():
        orders_with_new_receipts = order_history.filter(has_transaction()).join(
            new_receipts, "tx_id", "left_semi"
        )
        order_history = order_history.join(
            new_orders.unionByName(orders_with_new_receipts), "order_id", "left_semi"
        )
    ledger.upsert(
        build_settlement_ledger(
            order_history, receipt_history, timeout=timeout, early=early, late=late
        ),
        ["order_id"],
    )
    return ledger.read()


def duplicate_payments(order_log: DataFrame) -> DataFrame:
    """Return order-transaction pairs where the order has multiple transactions or the transaction has multiple orders."""
    pairs = (
        order_log.filter(
            is_event_type(PAY) & all_not_null("order_id") & has_transaction()
        )
        .groupBy("order_id", "tx_id")
        .agg(
            F.count("*").alias("pay_rows"), F.min("event_time").alias("first_pay_time")
        )
    )
    pairs = with_group_totals(pairs, ["order_id"], order_tx_count=F.count("*"))
    pairs = with_group_totals(pairs, ["tx_id"], tx_order_count=F.count("*"))
    duplicates = pairs.filter(F.greatest("order_tx_count", "tx_order_count") > 1)
    return duplicates.select(
        "order_id",
        "tx_id",
        "order_tx_count",
        "tx_order_count",
        "pay_rows",
        "first_pay_time",
    )


def _append_and_read_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to a table and return the full table. Duplicate rows do not affect ledger entries."""
    table = Table(df.sparkSession, path)
    table.append(df)
    return table.read()
