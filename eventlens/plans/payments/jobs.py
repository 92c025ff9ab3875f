"""Streaming reconciliation of payments and receipts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.plans.payments import matching
from eventlens.sources.logs import ORDERS, RECEIPTS
from eventlens.streaming.outputs import CarryoverState, Outputs
from eventlens.streaming.sequences import DECIDED_AT, SequenceJob

_STATUS_BY_OUTPUT = {
    "matched": matching.MATCHED,
    "unmatched_payments": matching.UNMATCHED_PAYMENT,
    "unmatched_receipts": matching.UNMATCHED_RECEIPT,
    "replaced": matching.REPLACED,
}


@dataclass(frozen=True, kw_only=True)
class ReconciliationJob(SequenceJob):
    """Match payments one-to-one with receipts from 3 seconds before to 5 seconds after, and report unmatched events."""

    logs = (ORDERS, RECEIPTS)
    outputs = tuple(_STATUS_BY_OUTPUT)
    subject = ("tx_id",)
    chained = True

    early: int = matching.EARLY
    late: int = matching.LATE

    @property
    def wait(self) -> int:
        return max(self.early, self.late)

    def events(self, order_log: DataFrame, receipt_log: DataFrame) -> DataFrame:
        return matching.union_payments_and_receipts(order_log, receipt_log)

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Watermark each input separately so the slower one sets the global watermark and is not dropped as late.

        As a result, output resumes after a restart only once both inputs have delivered a row.
        """
        is_receipt = F.col("is_receipt")
        return (
            super()
            .watermarked(events.filter(~is_receipt))
            .unionByName(super().watermarked(events.filter(is_receipt)))
        )

    def closing_events(self, template: DataFrame) -> DataFrame:
        return template.withColumn("is_receipt", F.explode(F.lit([False, True])))

    def decide(self, events: DataFrame) -> DataFrame:
        return matching.reconcile(events, (self.early, self.late)).withColumnRenamed(
            "ended_at", DECIDED_AT
        )

    def remember(
        self,
        events: DataFrame,
        finalized: DataFrame,
        horizon: int,
        state: CarryoverState,
    ) -> None:
        """Save only pending events to state, since an already consumed event would be matched again."""
        event_columns = {
            "seq": F.coalesce("pay_seq", "receipt_seq"),
            "event_time": F.coalesce("pay_time", "receipt_time"),
            "is_receipt": F.isnull("pay_time"),
        }
        pending_events = (
            self.decide(events)
            .filter(F.col(DECIDED_AT) > horizon)
            .withColumns(event_columns)
        )
        state.save(pending_events.select(*events.columns), horizon)

    def route(self, results: DataFrame) -> Outputs:
        return {
            name: results.filter(F.col("status") == status)
            for name, status in _STATUS_BY_OUTPUT.items()
        }
