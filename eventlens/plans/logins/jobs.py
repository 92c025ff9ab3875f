"""Streaming alerts on failed logins."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import MINUTE
from eventlens.plans.logins import patterns
from eventlens.sources.logs import LOGINS
from eventlens.streaming.job import StreamJob, count_events, preaggregate_events
from eventlens.streaming.journal import RecomputeScope
from eventlens.streaming.outputs import CarryoverState, Outputs
from eventlens.streaming.sequences import DECIDED_AT, SequenceJob

# Downstream consumers depend on these exact warning messages.
BURST_MESSAGE = "login fail in %ds for %d times"
PAIR_MESSAGE = "login fail"


@dataclass(frozen=True, kw_only=True)
class _LoginPatternJob(SequenceJob):
    logs = (LOGINS,)
    outputs = ("warnings",)
    subject = ("user_id",)

    def events(self, login_log: DataFrame) -> DataFrame:
        return patterns.filter_valid_attempts(login_log).select(
            "seq", "user_id", "event_type", "event_time"
        )


@dataclass(frozen=True, kw_only=True)
class FailureBurstsJob(_LoginPatternJob):
    """Warn when a user has two or more failed logins within two seconds and no other outcome follows in that span."""

    chained = True

    span: int = 2
    min_failures: int = 2

    @property
    def wait(self) -> int:
        return self.span

    def decide(self, events: DataFrame) -> DataFrame:
        message = F.format_string(BURST_MESSAGE, F.lit(self.span), "failures")
        bursts = patterns.find_failure_bursts(events, self.span, self.min_failures)
        return bursts.withColumns(
            {"warning_msg": message, DECIDED_AT: F.col("first_fail_time") + self.span}
        )

    def remember(
        self,
        events: DataFrame,
        finalized_events: DataFrame,
        watermark: int,
        state: CarryoverState,
    ) -> None:
        """Keep only open bursts in state, since a failure retained from a closed burst would start a new one."""
        failures = patterns.assign_failures_to_bursts(events, self.span)
        state.save(
            failures.filter(F.col("first_fail_time") + self.span > watermark).select(
                *events.columns
            ),
            watermark,
        )


@dataclass(frozen=True, kw_only=True)
class ConsecutiveFailuresJob(_LoginPatternJob):
    """Warn on each pair of consecutive failed logins by a user that are less than two seconds apart."""

    within: int = 2

    @property
    def wait(self) -> int:
        return 0

    @property
    def memory(self) -> int:
        return self.within

    def decide(self, events: DataFrame) -> DataFrame:
        pairs = patterns.failure_pairs(events, within=self.within)
        return pairs.withColumns(
            {"warning_msg": F.lit(PAIR_MESSAGE), DECIDED_AT: F.col("last_fail_time")}
        )


@dataclass(frozen=True, kw_only=True)
class SuccessAfterFailuresJob(_LoginPatternJob):
    """Warn when a run of failed logins ends in a success, a sign that the password was guessed."""

    fall_due_with_events = True

    within: int = MINUTE
    min_failures: int = 3

    @property
    def wait(self) -> int:
        return 0

    @property
    def memory(self) -> int:
        return self.within

    def events(self, login_log: DataFrame) -> DataFrame:
        return patterns.filter_valid_attempts(login_log).select(*LOGINS.columns)

    def decide(self, events: DataFrame) -> DataFrame:
        alerts = patterns.find_successes_after_failures(
            events, within=self.within, min_failures=self.min_failures
        )
        return alerts.withColumn(DECIDED_AT, F.col("success_time"))


@dataclass(frozen=True, kw_only=True)
class AddressFailuresJob(StreamJob):
    """Warn about IP addresses with failed logins on many accounts within minutes, which per-user checks miss."""

    logs = (LOGINS,)
    outputs = ("warnings",)

    lateness: int = 3
    size: int = 5 * MINUTE
    slide: int = MINUTE
    min_accounts: int = 5

    @property
    def scope(self) -> RecomputeScope:
        return RecomputeScope(("ip",), reach=self.size)

    def condense(self, events: DataFrame) -> DataFrame:
        return preaggregate_events(events, math.gcd(self.size, self.slide))

    def events(self, login_log: DataFrame) -> DataFrame:
        failures = patterns.filter_valid_attempts(login_log).filter(
            patterns.outcome_is(patterns.FAIL) & (F.col("ip") != "")
        )
        return failures.select("ip", "user_id", "event_time")

    def summarise(self, events: DataFrame) -> DataFrame:
        window = F.window("ts", f"{self.size} seconds", f"{self.slide} seconds")
        return events.groupBy(window, "ip", "user_id").agg(
            count_events(events).alias("count")
        )

    def results(self, summary: DataFrame) -> Outputs:
        ip_counts = summary.groupBy(
            F.unix_seconds("window.end").alias("window_end"), "ip"
        ).agg(F.count("*").alias("accounts"), F.sum("count").alias("failures"))
        return {"warnings": ip_counts.filter(F.col("accounts") >= self.min_accounts)}
