"""Streaming jobs for sessionization and abandoned cart detection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import HOUR, MINUTE
from eventlens.plans.activity import BUY, CART
from eventlens.plans.shopping import journeys
from eventlens.sources.logs import BEHAVIOR
from eventlens.streaming.job import StreamJob
from eventlens.streaming.journal import RecomputeScope
from eventlens.streaming.outputs import Outputs
from eventlens.streaming.sequences import DECIDED_AT, SequenceJob


@dataclass(frozen=True, kw_only=True)
class SessionsJob(StreamJob):
    """Group each user's events into sessions that close after more than 30 minutes of inactivity."""

    logs = (BEHAVIOR,)
    outputs = ("sessions",)

    lateness: int = MINUTE
    gap: int = journeys.SESSION_GAP

    @property
    def scope(self) -> RecomputeScope:
        return RecomputeScope(("user_id",), reach=self.gap, chained=True)

    def events(self, behavior_log: DataFrame) -> DataFrame:
        return behavior_log.filter(all_not_null("user_id")).select(
            "user_id", "behavior", "event_time"
        )

    def summarise(self, events: DataFrame) -> DataFrame:
        # Pad the gap by 500 ms so an event exactly one gap later stays in the same session.
        session_window = F.session_window("ts", f"{self.gap * 1000 + 500} milliseconds")
        return (
            events.groupBy("user_id", session_window)
            .agg(*journeys.session_aggregates())
            .drop("session_window")
        )

    def results(self, summary: DataFrame) -> Outputs:
        return {"sessions": summary}

    def recompute(self, events: DataFrame) -> Outputs:
        return self.results(journeys.visitor_sessions(events, gap=self.gap))


@dataclass(frozen=True, kw_only=True)
class AbandonedCartsJob(SequenceJob):
    """Flag items that a user added to the cart but did not purchase within an hour."""

    logs = (BEHAVIOR,)
    outputs = ("abandoned",)
    subject = ("user_id", "item_id")
    fall_due_with_events = True

    lateness: int = MINUTE
    within: int = HOUR

    @property
    def wait(self) -> int:
        return self.within - 1

    def events(self, behavior_log: DataFrame) -> DataFrame:
        cart_and_buy_events = behavior_log.filter(
            all_not_null("user_id", "item_id") & F.col("behavior").isin(CART, BUY)
        )
        return cart_and_buy_events.select(
            "seq", "user_id", "item_id", "behavior", "event_time"
        )

    def decide(self, events: DataFrame) -> DataFrame:
        event_time = F.col("event_time")
        return (
            journeys.label_cart_outcomes(events, within=self.within)
            .filter(~F.col("bought"))
            .select(
                F.col("seq").alias("cart_seq"),
                "user_id",
                "item_id",
                event_time.alias("cart_time"),
                (event_time + self.within).alias("deadline"),
                (event_time + self.wait).alias(DECIDED_AT),
            )
        )
