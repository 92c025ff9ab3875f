"""Jobs that evaluate event sequences for patterns, timeouts and matches."""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import with_event_timestamp
from eventlens.storage.scratch import materialize
from eventlens.streaming.job import StreamJob
from eventlens.streaming.journal import RecomputeScope
from eventlens.streaming.outputs import CarryoverState, MicroBatch, Outputs
from eventlens.streaming.sliding import get_max_event_time

DECIDED_AT = "decided_at"
_TIMER = "reminder"


@dataclass(frozen=True, kw_only=True)
class WatermarkBufferedJob(StreamJob):
    """Buffers live events in Spark's state store until the watermark passes their one-second window.

    These finalized events are emitted in event-time order across micro-batches, so no older event can follow.
    State is keyed by the whole event, so a high-volume account does not cause skew.
    """

    uses_seq = True

    lateness: int = 3

    @property
    @abstractmethod
    def wait(self) -> int:
        """Maximum delay, in seconds, between an event and the last decision about it."""

    @abstractmethod
    def advance(self, finalized: DataFrame, horizon: int, batch: MicroBatch) -> None:
        """Process newly finalized events. The input is complete up to second ``horizon``."""

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Watermark events and add a timer for each, which fires after `wait` even if no other event is finalized."""
        timers = events.select(
            (F.col("event_time") + self.wait).alias("event_time"),
            F.lit(True).alias(_TIMER),
        )
        return with_event_timestamp(events, lateness=self.lateness).unionByName(
            with_event_timestamp(timers, lateness=self.lateness + self.wait),
            allowMissingColumns=True,
        )

    def summarise(self, events: DataFrame) -> DataFrame:
        columns = [name for name in events.columns if name != "ts"]
        return (
            events.groupBy(F.window("ts", "1 second"), *columns)
            .count()
            .select(*columns)
        )

    def publish(self, summary: DataFrame, batch: MicroBatch) -> None:
        self.advance(
            summary.filter(F.col(_TIMER).isNull()).drop(_TIMER),
            get_max_event_time(summary),
            batch,
        )

    def recompute(self, events: DataFrame) -> Outputs:
        return self.results(events)


@dataclass(frozen=True, kw_only=True)
class SequenceJob(WatermarkBufferedJob):
    """Applies a batch rule to newly finalized events and those carried over from earlier micro-batches.

    The rule sets ``decided_at`` to the second at which each result became final. A micro-batch publishes
    only the results decided since the previous one, so each is emitted exactly once.

    ``subject`` lists the key columns. If ``fall_due_with_events`` is set, results are decided at an event's time or
    exactly `wait` seconds later, so a live micro-batch evaluates only keys with a new event or an expired timer.
    ``chained`` means that an event's role in the sequence depends on the role of the previous event.
    """

    subject: ClassVar[tuple[str, ...]]
    fall_due_with_events: ClassVar[bool] = False
    chained: ClassVar[bool] = False

    @property
    def scope(self) -> RecomputeScope:
        return RecomputeScope(self.subject, reach=self.memory, chained=self.chained)

    @property
    def memory(self) -> int:
        """Maximum lookback, in seconds, from a result's ``decided_at`` to the oldest event it depends on."""
        return self.wait

    @abstractmethod
    def decide(self, events: DataFrame) -> DataFrame:
        """Return all results, each with ``decided_at``, assuming no more events will arrive."""

    def route(self, results: DataFrame) -> Outputs:
        """Route results to the job's outputs."""
        return {self.outputs[0]: results}

    def remember(
        self,
        events: DataFrame,
        finalized: DataFrame,
        horizon: int,
        state: CarryoverState,
    ) -> None:
        """Save the events that results decided after ``horizon`` may depend on."""
        state.save(
            self._recent(events, horizon),
            horizon,
            additions=self._recent(finalized, horizon),
        )

    def results(self, summary: DataFrame) -> Outputs:
        return self._routed(self.decide(summary))

    def advance(self, finalized: DataFrame, horizon: int, batch: MicroBatch) -> None:
        state = batch.carry("events")
        prev_horizon = state.horizon()
        carryover = self._recent(state.rows(like=finalized), prev_horizon)
        events = candidates = finalized.unionByName(carryover)
        if self.fall_due_with_events:
            timed_out = carryover.filter(
                F.col("event_time").between(
                    prev_horizon - self.wait + 1, horizon - self.wait
                )
            )
            active_keys = materialize(
                finalized.unionByName(timed_out).select(*self.subject).distinct()
            )
            candidates = events.join(active_keys, active_keys.columns, "left_semi")
        results = self.decide(candidates).filter(
            F.col(DECIDED_AT).between(prev_horizon + 1, horizon)
        )
        batch.append(self._routed(results))
        self.remember(events, finalized, horizon, state)

    def _recent(self, events: DataFrame, horizon: int) -> DataFrame:
        return events.filter(F.col("event_time") > horizon - self.memory)

    def _routed(self, results: DataFrame) -> Outputs:
        results = results.drop(DECIDED_AT)
        return self.route(materialize(results) if len(self.outputs) > 1 else results)
