"""Jobs that count events in sliding windows."""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import HOUR, floor_to
from eventlens.operators.windows import (
    Sliding,
    to_window_intervals,
    sum_by_window,
    with_event_timestamp,
)
from eventlens.streaming.job import StreamJob, preaggregate_events
from eventlens.streaming.journal import Revision, RecomputeScope
from eventlens.streaming.outputs import CarryoverState, MicroBatch, Outputs


def aggregate_panes(
    panes: DataFrame,
    windows: Sliding,
    keys: tuple[str, ...],
    end_range: tuple[int, int] | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Aggregate panes into window counts by ``event_time``, weighting each row by ``event_count`` if present."""
    weight = "event_count" if "event_count" in panes.columns else None
    intervals = to_window_intervals(panes, windows, keys, weight=weight)
    # Pre-aggregated counts come from stored tables, whereas raw events may be reparsed from text on every read.
    return sum_by_window(
        intervals,
        windows,
        keys,
        "event_count",
        end_range,
        spread=spread,
        reread=weight is not None,
    )


def count_closed_windows(
    panes: DataFrame, windows: Sliding, horizon: int, state: CarryoverState
) -> DataFrame:
    """Merge a live micro-batch's `preaggregate_events` output into the state; return counts of newly closed windows."""
    keys = tuple(panes.drop("event_time", "event_count").columns)
    panes = panes.unionByName(state.rows(like=panes))
    state.save(panes.filter(F.col("event_time") + windows.size > horizon), horizon)
    return aggregate_panes(panes, windows, keys, (state.horizon(), horizon))


def revise_counts(
    events: Revision,
    windows: Sliding,
    subject: str,
    batch: MicroBatch,
    present: Callable[[DataFrame], Outputs],
) -> None:
    """Update window counts during a replay for events that an upstream step added or retracted.

    Events are grouped by all their columns, and ``present`` may combine counts that share a ``subject`` key.
    """
    keys = tuple(events.after.drop("event_time").columns)
    bucketed = events.map(
        lambda df: df.withColumn("event_time", floor_to("event_time", windows.pane))
    )
    panes = batch.record(
        "panes",
        bucketed.net("event_count"),
        RecomputeScope((subject,), windows.size, reach=windows.size),
    )
    batch.revise(panes, lambda df: present(aggregate_panes(df, windows, keys)))


def get_max_event_time(df: DataFrame) -> int:
    """Return the maximum ``event_time`` of a non-empty micro-batch."""
    return df.agg(F.max("event_time")).first()[0]


@dataclass(frozen=True, kw_only=True)
class SlidingCountJob(StreamJob):
    """Counts events in sliding windows, storing one count per key and pane instead of per key and window.

    An event updates one state row instead of 720 (with the defaults). In live mode, a window is published once, when
    the latest event is ``lateness`` seconds past its end. A late event misses only the windows already published.
    """

    keys: ClassVar[tuple[str, ...]]
    keys_are_independent: ClassVar[bool] = True
    live_output_mode = "update"

    size: int = HOUR
    slide: int = 5

    @property
    def windows(self) -> Sliding:
        return Sliding(self.size, self.slide)

    @property
    def scope(self) -> RecomputeScope:
        return RecomputeScope(
            self.keys if self.keys_are_independent else (),
            period=self.size,
            reach=self.size,
        )

    @property
    def correction_period(self) -> int:
        """Number of seconds during which a published window can still be updated."""
        return 0

    @abstractmethod
    def present(self, counts: DataFrame) -> Outputs:
        """Build the job's outputs from the complete counts for a set of windows."""

    def watermarked(self, events: DataFrame) -> DataFrame:
        return with_event_timestamp(
            events, lateness=self.size + self.lateness + self.correction_period
        )

    def summarise(self, events: DataFrame) -> DataFrame:
        panes = events.groupBy(
            F.window("ts", f"{self.windows.pane} seconds"), *self.keys
        )
        return panes.agg(
            F.max("event_time").alias("event_time"), F.count("*").alias("event_count")
        ).drop("window")

    def results(self, summary: DataFrame) -> Outputs:
        return self.present(self._window_counts(summary))

    def condense(self, events: DataFrame) -> DataFrame:
        return preaggregate_events(events, self.windows.pane)

    def recompute(self, events: DataFrame) -> Outputs:
        return self.results(events)

    def publish(self, summary: DataFrame, batch: MicroBatch) -> None:
        state = batch.carry("panes")
        prev_horizon = state.horizon()
        horizon = max(prev_horizon, get_max_event_time(summary) - self.lateness)
        retention = self.size + self.correction_period
        panes = (
            summary.unionByName(state.rows(like=summary))
            .filter(F.col("event_time") >= prev_horizon - retention)
            .groupBy(
                *self.keys,
                floor_to("event_time", self.windows.pane).alias("event_time"),
            )
            .agg(F.max("event_count").alias("event_count"))
        )
        end_range = (prev_horizon - self.correction_period, horizon)
        if self.windows.last_ended_by(end_range[0]) < self.windows.last_ended_by(
            horizon
        ):
            self.write(self.present(self._window_counts(panes, end_range)), batch)
        state.save(
            panes.filter(F.col("event_time") > horizon - retention),
            horizon,
            additions=summary,
        )

    def write(self, outputs: Outputs, batch: MicroBatch) -> None:
        batch.append(outputs)

    def _window_counts(
        self, panes: DataFrame, end_range: tuple[int, int] | None = None
    ) -> DataFrame:
        """Compute window counts, enabling ``spread`` when `present` compares counts across keys."""
        return aggregate_panes(
            panes,
            self.windows,
            self.keys,
            end_range,
            spread=not self.keys_are_independent,
        )
