"""Payment queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.union import union_all
from eventlens.plans.payments import audit, delays, matching
from eventlens.plans.payments.jobs import ReconciliationJob
from eventlens.sources.logs import ORDERS, RECEIPTS
from eventlens.storage.scratch import create_scratch_folder
from eventlens.streaming.runner import replay


def payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order log events that qualify as payments."""
    return matching.filter_payments(ORDERS.load(spark, data_dir))


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs and union all four outputs: matches, unmatched payments, unmatched receipts and replaced events."""
    return union_all(*replay(spark, ReconciliationJob(), data_dir).values())


def matched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched payment-receipt pairs, computed in a single batch."""
    reconciled = matching.reconcile(
        matching.union_payments_and_receipts(*_load_logs(spark, data_dir)),
        (matching.EARLY, matching.LATE),
    )
    return reconciled.filter(reconciled.status == matching.MATCHED).drop("ended_at")


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no receipt within tolerance, including the nearest receipt for follow-up."""
    return matching.unmatched_payments(*_load_logs(spark, data_dir))


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no payment within tolerance, including the nearest payment for follow-up."""
    return matching.unmatched_receipts(*_load_logs(spark, data_dir))


def reconciliation_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments and receipts one-to-one with no time limit."""
    return matching.pair_one_to_one(*_load_logs(spark, data_dir))


def daily_reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily control totals for payments and receipts."""
    return matching.daily_reconciliation_summary(*_load_logs(spark, data_dir))


def order_settlement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger that tracks each order from creation to receipt."""
    return audit.update_ledger(
        *_load_logs(spark, data_dir), create_scratch_folder(spark, "ledger")
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders paid with multiple transactions and transactions linked to multiple orders."""
    return audit.duplicate_payments(ORDERS.load(spark, data_dir))


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 receipt delay for each payment channel."""
    return delays.delay_quantiles(*_load_logs(spark, data_dir))


def provider_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows in which a payment channel's late receipt rate is significantly above its baseline."""
    return delays.provider_slowdowns(*_load_logs(spark, data_dir))


def _load_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ORDERS.load(spark, data_dir), RECEIPTS.load(spark, data_dir)
