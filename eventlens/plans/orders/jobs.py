"""Streaming checks that orders are paid on time."""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.plans.orders import status
from eventlens.sources.logs import ORDERS
from eventlens.storage.scratch import materialize, materialize_measured
from eventlens.streaming.journal import Revision, RecomputeScope
from eventlens.streaming.outputs import MicroBatch, Outputs
from eventlens.streaming.sequences import DECIDED_AT, SequenceJob, WatermarkBufferedJob
from eventlens.streaming.sliding import get_max_event_time

# Consumers depend on the exact spelling of these messages and labels. Timeouts give the deadline in epoch milliseconds.
PAID_MESSAGE = "payed success"
TIMEOUT_MESSAGE = "time out %d"
RESULT_LINE = "OrderResult(%d,%s)"
RESULT_LABELS = {"paid": "payed", "timed_out": "time out "}

_ANNOUNCED_PATH = "checkpoint/announced"


@dataclass(frozen=True, kw_only=True)
class OrderTimeoutJob(SequenceJob):
    """Report for each create event whether the order was paid within 15 minutes or timed out."""

    logs = (ORDERS,)
    outputs = ("paid", "timed_out")
    labels = RESULT_LABELS
    subject = ("order_id",)
    fall_due_with_events = True

    timeout: int = status.TIMEOUT

    @property
    def wait(self) -> int:
        return self.timeout - 1

    def events(self, order_log: DataFrame) -> DataFrame:
        return status.filter_create_and_pay_events(order_log).select(
            "seq", "order_id", "event_type", "event_time"
        )

    def decide(self, events: DataFrame) -> DataFrame:
        create_time = F.col("create_time")
        pay_time = F.col("pay_time")
        timeout_message = F.format_string(
            TIMEOUT_MESSAGE, (create_time + self.timeout) * 1000
        )
        return status.creates_with_pay(events, timeout=self.timeout).withColumns(
            {
                "result_msg": F.when(pay_time.isNotNull(), PAID_MESSAGE).otherwise(
                    timeout_message
                ),
                DECIDED_AT: F.coalesce(pay_time, create_time + self.wait),
            }
        )

    def route(self, results: DataFrame) -> Outputs:
        is_paid = F.col("pay_time").isNotNull()
        return {"paid": results.filter(is_paid), "timed_out": results.filter(~is_paid)}

    def lines(self, output: str, df: DataFrame) -> DataFrame:
        return _format_result_lines(df)


@dataclass(frozen=True, kw_only=True)
class _OrderLifecycleJob(WatermarkBufferedJob):
    """Track each order's first create event and first payment, however late the payment occurs.

    Only orders still awaiting payment are kept in state between micro-batches. Published orders are written
    to an append-only table and looked up when another event arrives for them.
    """

    logs = (ORDERS,)
    uses_seq = False

    timeout: int = status.TIMEOUT

    @property
    def wait(self) -> int:
        return self.timeout - 1

    @property
    def scope(self) -> RecomputeScope:
        return RecomputeScope(("order_id",), period=None)

    @abstractmethod
    def announce(
        self, changed: DataFrame, previous: DataFrame, batch: MicroBatch
    ) -> None:
        """Publish newly resolved or updated orders. ``previous`` holds the times already published for them."""

    def events(self, order_log: DataFrame) -> DataFrame:
        return status.filter_create_and_pay_events(order_log).select(
            "order_id", "event_type", "event_time"
        )

    def condense(self, events: DataFrame) -> DataFrame:
        return events.groupBy("order_id", "event_type").agg(
            F.min("event_time").alias("event_time")
        )

    def advance(
        self, finalized_events: DataFrame, watermark: int, batch: MicroBatch
    ) -> None:
        state = batch.carry("waiting")
        active = status.aggregate_order_times(finalized_events)
        id_range = F.struct(F.min("order_id"), F.max("order_id"))
        active, (min_id, max_id) = materialize_measured(
            active.unionByName(state.rows(like=active)), id_range
        )
        # When ids increase over time, the range filter lets the scan skip most of the history.
        published = batch.published(_ANNOUNCED_PATH, like=active).filter(
            F.col("order_id").between(min_id, max_id)
        )
        previous = materialize(
            _aggregate_earliest_times(published.join(active, "order_id", "left_semi"))
        )
        order_times = materialize(
            _aggregate_earliest_times(active.unionByName(previous))
        )
        is_resolved = F.col("pay_time").isNotNull() | (
            F.col("create_time") + self.wait <= watermark
        )
        changed = materialize(order_times.filter(is_resolved).subtract(previous))
        self.announce(changed, previous, batch)
        batch.append({_ANNOUNCED_PATH: changed})
        state.save(order_times.filter(~is_resolved), watermark)


@dataclass(frozen=True, kw_only=True)
class OrderStatusJob(_OrderLifecycleJob):
    """Classify each order as paid, paid late, timed out or paid without a create event."""

    outputs = ("paid", "exceptions")

    def results(self, summary: DataFrame) -> Outputs:
        return self._by_status(status.aggregate_order_times(summary))

    def announce(
        self, changed: DataFrame, previous: DataFrame, batch: MicroBatch
    ) -> None:
        batch.upsert(self._by_status(changed), ["order_id"])

    def lines(self, output: str, df: DataFrame) -> DataFrame:
        return _format_result_lines(df)

    def _by_status(self, order_times: DataFrame) -> Outputs:
        orders = status.with_status(order_times, self.timeout)
        is_paid = F.col("status") == status.PAID
        return {"paid": orders.filter(is_paid), "exceptions": orders.filter(~is_paid)}


@dataclass(frozen=True, kw_only=True)
class OrderNoticesJob(_OrderLifecycleJob):
    """Emit a timeout notice at the deadline, and a correction if the payment arrives later.

    During a replay, a timeout whose deadline is after the latest event goes to ``provisional``. It moves to
    ``history`` once event time reaches the deadline. A notice is retracted from ``history`` only if a late event
    invalidates it. ``current`` holds each order's latest notice, including provisional ones.
    """

    outputs = ("history", "current")
    replay_outputs = ("provisional",)

    def results(self, summary: DataFrame) -> Outputs:
        return self._tables(
            status.build_order_notices(
                status.aggregate_order_times(summary), self.timeout
            )
        )

    def announce(
        self, changed: DataFrame, previous: DataFrame, batch: MicroBatch
    ) -> None:
        sent_notices = status.build_order_notices(previous, self.timeout)
        tables = self._tables(
            status.build_order_notices(changed, self.timeout).join(
                sent_notices, ["order_id", "revision"], "left_anti"
            )
        )
        batch.append({"history": tables["history"]})
        batch.upsert({"current": tables["current"]}, ["order_id"])

    def replay(self, events: DataFrame, batch: MicroBatch) -> None:
        state = batch.carry("recent_creates")
        new_events = materialize(self.condense(events), session=batch.folder.spark)
        max_event_time = get_max_event_time(new_events)
        previous_watermark = state.horizon()
        watermark = (
            previous_watermark
            if max_event_time is None
            else max(previous_watermark, max_event_time)
        )
        recent_creates = state.rows(like=new_events)
        is_expired = F.col("event_time") + self.wait <= watermark
        before, after = batch.record(
            "events", new_events.union(recent_creates.filter(is_expired)), self.scope
        )
        previous_notices = (
            None if before is None else self._notices(before, previous_watermark)
        )
        batch.revise(
            Revision(previous_notices, self._notices(after, watermark)),
            self._by_certainty,
        )
        create_events = new_events.filter(status.is_event_type(status.CREATE)).union(
            recent_creates
        )
        state.save(create_events.filter(~is_expired), watermark)

    def _notices(self, events: DataFrame, watermark: int) -> DataFrame:
        is_provisional = (F.col("status") == status.TIMED_OUT) & (
            F.col("notice_time") - 1 > watermark
        )
        return status.build_order_notices(
            status.aggregate_order_times(events), self.timeout
        ).withColumn("premature", is_provisional)

    def _by_certainty(self, notices: DataFrame) -> Outputs:
        filters = {
            "history": ~F.col("premature"),
            "provisional": F.col("premature"),
            "current": F.col("latest"),
        }
        return {
            name: notices.filter(condition).drop("latest", "premature")
            for name, condition in filters.items()
        }

    @staticmethod
    def _tables(notices: DataFrame) -> Outputs:
        return {
            "history": notices.drop("latest"),
            "current": notices.filter("latest").drop("latest"),
        }


def _format_result_lines(df: DataFrame) -> DataFrame:
    return df.select(
        F.format_string(RESULT_LINE, "order_id", "result_msg").alias("line")
    )


def _aggregate_earliest_times(order_times: DataFrame) -> DataFrame:
    return order_times.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in ("create_time", "pay_time"))
    )
