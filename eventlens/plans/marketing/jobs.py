"""Streaming counts of marketing activity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import format_utc_timestamp
from eventlens.plans.marketing.channels import filter_active_events
from eventlens.sources.logs import MARKETING
from eventlens.streaming.outputs import Outputs
from eventlens.streaming.sliding import SlidingCountJob


@dataclass(frozen=True, kw_only=True)
class MarketingByChannelJob(SlidingCountJob):
    """Count the last hour's app activity per channel and behaviour every five seconds, excluding uninstalls."""

    logs = (MARKETING,)
    outputs = ("counts",)
    keys = ("channel", "behavior")

    def events(self, marketing_log: DataFrame) -> DataFrame:
        return filter_active_events(marketing_log).select(*self.keys, "event_time")

    def present(self, counts: DataFrame) -> Outputs:
        window_bounds = (
            format_utc_timestamp(name).alias(name)
            for name in ("window_start", "window_end")
        )
        return {
            "counts": counts.select(
                *window_bounds, "channel", "behavior", "event_count"
            )
        }


@dataclass(frozen=True, kw_only=True)
class MarketingTotalJob(MarketingByChannelJob):
    """Count the last hour's total app activity every five seconds, excluding uninstalls."""

    keys = ()

    def present(self, counts: DataFrame) -> Outputs:
        return super().present(
            counts.withColumns({"channel": F.lit("total"), "behavior": F.lit("total")})
        )
