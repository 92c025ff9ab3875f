"""Click counts per province, with a daily click limit based on arrival time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import (
    DAY,
    HOUR,
    floor_div,
    utc_date,
    format_utc_timestamp,
)
from eventlens.operators.scan import OrderedScan, total
from eventlens.operators.union import union_all
from eventlens.operators.windows import Sliding
from eventlens.plans.ads.screening import DAILY_CLICK_LIMIT, format_warning
from eventlens.sources.logs import AD_CLICKS, CLICK_ARRIVALS
from eventlens.storage.scratch import materialize, materialize_measured
from eventlens.streaming.job import StreamJob, preaggregate_events
from eventlens.streaming.journal import RecomputeScope
from eventlens.streaming.outputs import MicroBatch, Outputs
from eventlens.streaming.sliding import (
    count_closed_windows,
    aggregate_panes,
    revise_counts,
)

_USER_DAY_KEYS = ["user_id", "arrival_day"]


@dataclass(frozen=True, kw_only=True)
class WallClockClicksJob(StreamJob):
    """Count total and over-limit ad clicks per province, applying the limit per user and UTC arrival date.

    A user's clicks across all ads are numbered in arrival order. Those beyond ``limit + grace`` are flagged but not
    blocked, and the first flagged click adds the user to the blacklist. Arrival time is the processing time, unless
    ``arrivals`` points to a table of recorded times, which makes replays deterministic. Clicks
    with a null user ID or no recorded arrival time are not numbered.
    """

    logs = (AD_CLICKS,)
    outputs = ("counts", "blacklist")
    uses_seq = True

    arrivals: str | None = None
    limit: int = DAILY_CLICK_LIMIT
    grace: int = 1
    size: int = HOUR
    slide: int = 5

    @property
    def windows(self) -> Sliding:
        return Sliding(self.size, self.slide)

    @property
    def scope(self) -> RecomputeScope:
        return RecomputeScope(("user_id",), period=DAY, time="arrival")

    def now(self) -> Column:
        """Return the micro-batch's start time, which Spark checkpoints and reuses if it retries the batch."""
        return F.current_timestamp()

    def events(self, ad_click_log: DataFrame) -> DataFrame:
        arrival_time = F.unix_seconds(self.now()).alias("arrival")
        timestamped_clicks = ad_click_log.filter(all_not_null("event_time"))
        return timestamped_clicks.select(
            "seq", "user_id", "ad_id", "province", "event_time", arrival_time
        )

    def watermarked(self, events: DataFrame) -> DataFrame:
        return events

    def summarise(self, events: DataFrame) -> DataFrame:
        """Return the events unchanged. Clicks are numbered in arrival order, so they need no state store buffering."""
        return events

    def condense(self, events: DataFrame) -> DataFrame:
        if self.arrivals is None:
            return events
        min_seq, max_seq = events.agg(F.min("seq"), F.max("seq")).first()
        recorded_arrivals = CLICK_ARRIVALS.read(
            events.sparkSession, self.arrivals
        ).filter(F.col("seq").between(min_seq, max_seq))
        arrivals = recorded_arrivals.select(
            "seq", floor_div("arrival_time_ms", 1000).alias("arrival")
        )
        return events.drop("arrival").join(arrivals, "seq", "left")

    def results(self, summary: DataFrame) -> Outputs:
        clicks = materialize(self._numbered(self.condense(summary)))
        counts = aggregate_panes(
            self._flagged(clicks), self.windows, ("province", "flagged")
        )
        return self._counts(counts) | self._blacklist(clicks)

    def replay(self, events: DataFrame, batch: MicroBatch) -> None:
        affected_events = batch.record("events", self.condense(events), self.scope)
        clicks = affected_events.map(lambda df: materialize(self._numbered(df)))
        batch.revise(clicks, self._blacklist)
        revise_counts(
            clicks.map(self._flagged), self.windows, "province", batch, self._counts
        )

    def publish(self, summary: DataFrame, batch: MicroBatch) -> None:
        count_state = batch.carry("tallies")
        pane_state = batch.carry("panes")
        previous_counts = count_state.rows(
            like=summary.select("user_id", "arrival", F.col("seq").alias("tally"))
        )
        batch_metrics = F.struct(F.max("event_time"), F.max("arrival_day"))
        clicks, (max_event_time, max_arrival_day) = materialize_measured(
            self._numbered(self.condense(summary), previous_counts), batch_metrics
        )

        watermark = max(pane_state.horizon(), max_event_time - self.lateness)
        counts = count_closed_windows(
            preaggregate_events(self._flagged(clicks), self.windows.pane),
            self.windows,
            watermark,
            pane_state,
        )
        batch.append(self._counts(counts) | self._blacklist(clicks))

        running_counts = (
            clicks.filter(all_not_null("number"))
            .select("user_id", "arrival", "number")
            .union(previous_counts)
        )
        current_counts = (
            running_counts
            if max_arrival_day is None
            else running_counts.filter(utc_date("arrival") >= max_arrival_day)
        )
        by_user_day = current_counts.groupBy("user_id", utc_date("arrival"))
        latest_counts = by_user_day.agg(
            F.max("arrival").alias("arrival"), F.max("number").alias("tally")
        )
        count_state.save(latest_counts.select(*previous_counts.columns), watermark)

    def _numbered(self, clicks: DataFrame, *previous_counts: DataFrame) -> DataFrame:
        """Add a running count (``number``) per user and day. Previous counts have a null ``seq``, so they sort first."""
        combined = union_all(
            clicks.withColumn("is_click", F.lit(True)).withColumn("tally", F.lit(1)),
            *previous_counts
        )
        scan = OrderedScan(
            combined.withColumn("arrival_day", utc_date("arrival")),
            _USER_DAY_KEYS,
            ["seq"],
        )
        numbered_clicks = scan.preceding(earlier=total("tally")).rows.filter("is_click")
        return numbered_clicks.withColumn(
            "number", F.when(all_not_null(*_USER_DAY_KEYS), F.col("earlier") + 1)
        )

    def _flagged(self, clicks: DataFrame) -> DataFrame:
        is_flagged = (F.col("number") > self.limit + self.grace).eqNullSafe(True)
        return clicks.select("province", is_flagged.alias("flagged"), "event_time")

    def _blacklist(self, clicks: DataFrame) -> Outputs:
        first_flagged_clicks = clicks.filter(
            F.col("number") == self.limit + self.grace + 1
        )
        return {
            "blacklist": first_flagged_clicks.select(
                *_USER_DAY_KEYS, "seq", "ad_id", format_warning(self.limit)
            )
        }

    @staticmethod
    def _counts(counts: DataFrame) -> Outputs:
        totals = counts.groupBy("window_end", "province").agg(
            F.sum("event_count").alias("click_count"),
            F.sum(F.when(F.col("flagged"), F.col("event_count")).otherwise(0)).alias(
                "flagged_clicks"
            ),
        )
        return {
            "counts": totals.withColumn(
                "window_end", format_utc_timestamp("window_end")
            )
        }
