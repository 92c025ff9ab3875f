"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import floor_to
from eventlens.operators.windows import with_event_timestamp
from eventlens.sources.logs import Log
from eventlens.storage.sinks import format_csv_line
from eventlens.streaming.journal import RecomputeScope
from eventlens.streaming.outputs import MicroBatch, Outputs

_POSITIVE_PARAMETERS = {"size", "slide", "top", "timeout", "within"}


def preaggregate_events(events: DataFrame, bucket_seconds: int) -> DataFrame:
    """Group events by time bucket and all other columns, returning one row per group with its ``event_count``."""
    grouped = events.groupBy(
        *events.drop("event_time").columns,
        floor_to("event_time", bucket_seconds).alias("event_time"),
    )
    return grouped.agg(F.count("*").alias("event_count"))


def count_events(events: DataFrame) -> Column:
    """Return an aggregate expression that counts events in raw rows or in the output of `preaggregate_events`."""
    return F.sum("event_count") if "event_count" in events.columns else F.count("*")


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """A single streaming aggregation, post-processed with batch DataFrame operations in ``foreachBatch``.

    The aggregation (`summarise`) holds the state and partially aggregates rows before the shuffle. Operations
    that streaming does not support, such as ranking or lag/lead, run afterwards in `results`.

    On live input, the watermark trails the latest event by ``lateness`` seconds, and each micro-batch
    publishes finalized results. A replay never drops late rows, regardless of input order. It uses
    no state store, and each micro-batch recomputes the results within the `scope` of its rows.
    """

    logs: ClassVar[tuple[Log, ...]]
    outputs: ClassVar[tuple[str, ...]]
    uses_seq: ClassVar[bool] = False
    quarantines: ClassVar[bool] = False
    live_output_mode: ClassVar[str] = "append"
    always_live: ClassVar[bool] = False
    replay_outputs: ClassVar[tuple[str, ...]] = ()
    labels: ClassVar[dict[str, str]] = {}

    lateness: int = 0

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            min_value = 1 if name in _POSITIVE_PARAMETERS else 0
            if isinstance(value, int) and value < min_value:
                raise ValueError(f"{name} must be at least {min_value}")

    @property
    @abstractmethod
    def scope(self) -> RecomputeScope:
        """The keys and time range within which events can contribute to the same result."""

    @abstractmethod
    def events(self, *logs: DataFrame) -> DataFrame:
        """Select the rows and columns this job needs, with ``event_time`` in epoch seconds."""

    @abstractmethod
    def summarise(self, events: DataFrame) -> DataFrame:
        """Aggregate the events, which already include the timestamp column ``ts``."""

    @abstractmethod
    def results(self, summary: DataFrame) -> Outputs:
        """Build the named outputs from finalized summary rows."""

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Add the event timestamp and watermark to live events."""
        return with_event_timestamp(events, lateness=self.lateness)

    def closing_events(self, sentinel: DataFrame) -> DataFrame:
        """Return the end-of-input events for a live stream, given a blank ``sentinel`` later than any real event."""
        return sentinel

    def publish(self, summary: DataFrame, batch: MicroBatch) -> None:
        """Write the outputs for the summary rows that a micro-batch finalized or updated."""
        batch.append(self.results(summary))

    def condense(self, events: DataFrame) -> DataFrame:
        """Reduce events with a non-null event time to the rows that a replay must store in its journal."""
        return events

    def recompute(self, events: DataFrame) -> Outputs:
        """Compute the outputs from only these raw or condensed events, which must have a non-null event time."""
        return self.results(self.summarise(with_event_timestamp(events)))

    def replay(self, events: DataFrame, batch: MicroBatch) -> None:
        """Update the outputs from a micro-batch of events with a non-null event time, however late they arrive."""
        batch.revise(
            batch.record("events", self.condense(events), self.scope), self.recompute
        )

    def backfill(self, *logs: DataFrame) -> Outputs:
        """Compute the same outputs as a replay from stored logs in a single batch."""
        return self.recompute(self.events(*logs).filter(all_not_null("event_time")))

    def lines(self, output: str, df: DataFrame) -> DataFrame:
        """Format rows of an output as printable text in a ``line`` column."""
        return df.select(format_csv_line(df.columns))


@dataclass(frozen=True, kw_only=True)
class RunningTotalJob(StreamJob):
    """Publishes running totals in update mode instead of waiting for them to be finalized."""

    live_output_mode = "update"

    def closing_events(self, sentinel: DataFrame) -> DataFrame:
        return sentinel.limit(0)
