"""Streaming click counts and click-limit checks."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import DAY, HOUR, utc_date, format_utc_timestamp
from eventlens.operators.quota import (
    first_of_day,
    filter_quota_exempt,
    filter_within_quota,
)
from eventlens.operators.windows import Sliding
from eventlens.plans.ads.screening import (
    DAILY_CLICK_LIMIT,
    USER_AD_KEYS,
    to_warnings,
    click_warnings,
    format_warning,
)
from eventlens.session import run_concurrently
from eventlens.sources.logs import AD_CLICKS
from eventlens.storage.scratch import materialize
from eventlens.streaming.job import RunningTotalJob, preaggregate_events
from eventlens.streaming.journal import RecomputeScope
from eventlens.streaming.outputs import MicroBatch, Outputs
from eventlens.streaming.sequences import WatermarkBufferedJob
from eventlens.streaming.sliding import (
    SlidingCountJob,
    count_closed_windows,
    aggregate_panes,
    revise_counts,
)


@dataclass(frozen=True, kw_only=True)
class ClicksByProvinceJob(SlidingCountJob):
    """Count the last hour's ad clicks per province every five seconds."""

    logs = (AD_CLICKS,)
    outputs = ("counts",)
    keys = ("province",)

    def events(self, ad_click_log: DataFrame) -> DataFrame:
        return ad_click_log.select("province", "event_time")

    def present(self, counts: DataFrame) -> Outputs:
        return _format_province_counts(counts)


@dataclass(frozen=True, kw_only=True)
class ClickWarningsJob(WatermarkBufferedJob):
    """Warn once per user, ad and UTC day, at the first click beyond ``limit + grace``."""

    logs = (AD_CLICKS,)
    outputs = ("blacklist",)

    keys: tuple[str, ...] = USER_AD_KEYS
    limit: int = DAILY_CLICK_LIMIT
    grace: int = 0

    @property
    def wait(self) -> int:
        return 0

    @property
    def scope(self) -> RecomputeScope:
        return RecomputeScope(self.keys, period=DAY)

    def events(self, ad_click_log: DataFrame) -> DataFrame:
        return ad_click_log.filter(all_not_null(*self.keys)).select(
            *dict.fromkeys(["seq", *USER_AD_KEYS, *self.keys, "event_time"])
        )

    def results(self, summary: DataFrame) -> Outputs:
        return self.warnings(summary)

    def warnings(self, clicks: DataFrame) -> Outputs:
        """Build the blacklist output. ``clicks`` must cover complete days."""
        return {
            "blacklist": click_warnings(
                clicks, keys=self.keys, limit=self.limit, grace=self.grace
            )
        }

    def advance(
        self, finalized_events: DataFrame, horizon: int, batch: MicroBatch
    ) -> None:
        self._tally_and_warn(finalized_events, horizon, batch)

    def _tally_and_warn(
        self, clicks: DataFrame, horizon: int, batch: MicroBatch
    ) -> DataFrame:
        """Update the daily counts in state, emit warnings and return the clicks with their daily row number (``place``)."""
        warning_threshold = self.limit + self.grace + 1
        group_keys = [*self.keys, "day"]
        count_state = batch.carry("tallies")

        def get_latest_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy(*group_keys).agg(F.max("tally").alias("tally"))

        new_clicks = materialize(first_of_day(clicks, self.keys, warning_threshold))
        state_columns = [*group_keys, F.col("place").alias("tally")]
        previous_counts = count_state.rows(like=new_clicks.select(state_columns))
        numbered_clicks = materialize(
            new_clicks.join(
                get_latest_counts(
                    previous_counts.join(new_clicks, group_keys, "left_semi")
                ),
                group_keys,
                "left",
            )
            .withColumn("place", F.col("place") + F.coalesce("tally", F.lit(0)))
            .filter(F.col("place") <= warning_threshold)
        )
        batch.append(
            {
                "blacklist": to_warnings(
                    numbered_clicks.filter(F.col("place") == warning_threshold),
                    self.keys,
                    self.limit,
                )
            }
        )
        updated_counts = get_latest_counts(numbered_clicks.select(state_columns))
        is_open_day = F.col("day") >= (horizon + 1) // DAY
        count_state.save(
            get_latest_counts(
                previous_counts.union(updated_counts).filter(is_open_day)
            ),
            horizon,
            additions=updated_counts.filter(is_open_day),
        )
        return numbered_clicks


@dataclass(frozen=True, kw_only=True)
class CleanClicksJob(ClickWarningsJob):
    """Warn about users over the daily click limit and output the click log without their excess clicks.

    If ``block`` is false, the job emits warnings but does not filter out any clicks.
    """

    outputs = ("clicks", "blacklist")

    block: bool = True

    def events(self, ad_click_log: DataFrame) -> DataFrame:
        return ad_click_log.select(*AD_CLICKS.columns)

    def results(self, summary: DataFrame) -> Outputs:
        return self.from_passed(self.passed(summary)) | self.warnings(summary)

    def passed(self, clicks: DataFrame) -> DataFrame:
        """Filter out clicks over the daily limit if ``block`` is set. ``clicks`` must cover complete days."""
        return (
            filter_within_quota(clicks, self.keys, self.limit) if self.block else clicks
        )

    def advance(
        self, finalized_events: DataFrame, horizon: int, batch: MicroBatch
    ) -> None:
        clicks_within_limit = self._tally_and_warn(
            finalized_events, horizon, batch
        ).filter(F.col("place") <= self.limit)
        accepted_clicks = (
            clicks_within_limit.select(*finalized_events.columns).union(
                filter_quota_exempt(finalized_events, self.keys)
            )
            if self.block
            else finalized_events
        )
        self.publish_passed(accepted_clicks, horizon, batch)

    def from_passed(self, accepted_clicks: DataFrame) -> Outputs:
        """Build the outputs from all accepted clicks."""
        return {"clicks": accepted_clicks}

    def publish_passed(
        self, accepted_clicks: DataFrame, horizon: int, batch: MicroBatch
    ) -> None:
        """Write the outputs for the clicks accepted in one micro-batch."""
        batch.append(self.from_passed(accepted_clicks))


@dataclass(frozen=True, kw_only=True)
class ScreenedClicksJob(CleanClicksJob):
    """Warn about users over the daily click limit and count the remaining clicks per province."""

    outputs = ("counts", "blacklist")

    size: int = HOUR
    slide: int = 5

    @property
    def wait(self) -> int:
        return self.size

    @property
    def windows(self) -> Sliding:
        return Sliding(self.size, self.slide)

    def events(self, ad_click_log: DataFrame) -> DataFrame:
        return ad_click_log.select(
            *dict.fromkeys(["seq", *USER_AD_KEYS, *self.keys, "province", "event_time"])
        )

    def from_passed(self, accepted_clicks: DataFrame) -> Outputs:
        return _format_province_counts(
            aggregate_panes(accepted_clicks, self.windows, ("province",))
        )

    def publish_passed(
        self, accepted_clicks: DataFrame, horizon: int, batch: MicroBatch
    ) -> None:
        panes = preaggregate_events(
            accepted_clicks.select("province", "event_time"), self.windows.pane
        )
        batch.append(
            _format_province_counts(
                count_closed_windows(
                    panes, self.windows, horizon + 1, batch.carry("panes")
                )
            )
        )

    def replay(self, events: DataFrame, batch: MicroBatch) -> None:
        """Recompute the affected outputs. Counts can also decrease, as a late event can push a later click over the limit."""
        clicks = batch.record("events", events, self.scope)
        accepted_clicks = clicks.map(
            lambda df: self.passed(df).select("province", "event_time")
        )
        update_counts = partial(
            revise_counts,
            accepted_clicks,
            self.windows,
            "province",
            batch,
            _format_province_counts,
        )
        run_concurrently(
            batch.folder.spark,
            [update_counts, partial(batch.revise, clicks, self.warnings)],
        )


@dataclass(frozen=True, kw_only=True)
class WallClockLimitJob(RunningTotalJob):
    """Warn about users who exceed the click limit within one processing-time UTC day, regardless of event time.

    A bot cannot bypass this check by forging timestamps, but a replay attributes all historical clicks to today.
    Counts are keyed by processing date and evicted from the state store after midnight.
    """

    logs = (AD_CLICKS,)
    outputs = ("blacklist",)
    always_live = True

    keys: tuple[str, ...] = USER_AD_KEYS
    limit: int = DAILY_CLICK_LIMIT

    @property
    def scope(self) -> RecomputeScope:
        return RecomputeScope(self.keys, period=None)

    def now(self) -> Column:
        """Return the micro-batch's start time, which Spark checkpoints and reuses if it retries the batch."""
        return F.current_timestamp()

    def events(self, ad_click_log: DataFrame) -> DataFrame:
        return ad_click_log.filter(all_not_null(*self.keys))

    def backfill(self, ad_click_log: DataFrame) -> Outputs:
        return self.results(self.summarise(self.watermarked(self.events(ad_click_log))))

    def watermarked(self, events: DataFrame) -> DataFrame:
        return events.withColumn("ts", self.now()).withWatermark(
            "ts", f"{self.lateness} seconds"
        )

    def summarise(self, events: DataFrame) -> DataFrame:
        daily_counts = events.groupBy(F.window("ts", "1 day"), *self.keys).agg(
            F.count("*").alias("click_count")
        )
        return daily_counts.filter(F.col("click_count") > self.limit)

    def results(self, summary: DataFrame) -> Outputs:
        day = utc_date(F.unix_seconds("window.start")).alias("tally_day")
        resets_at = F.unix_seconds("window.end").alias("resets_at")
        return {
            "blacklist": summary.select(
                *self.keys, day, "click_count", resets_at, format_warning(self.limit)
            )
        }

    def publish(self, summary: DataFrame, batch: MicroBatch) -> None:
        warnings = self.results(summary)["blacklist"]
        published_warnings = batch.published("blacklist", like=warnings)
        batch.append(
            {
                "blacklist": warnings.join(
                    published_warnings, [*self.keys, "tally_day"], "left_anti"
                )
            }
        )


def _format_province_counts(counts: DataFrame) -> Outputs:
    window_end = format_utc_timestamp("window_end").alias("window_end")
    return {
        "counts": counts.select(
            window_end, "province", F.col("event_count").alias("click_count")
        )
    }
