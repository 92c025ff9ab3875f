"""Streaming counts of page views and unique visitors per hour."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import HOUR, floor_to, window_end_ms
from eventlens.functions.offsets import BITMAP_SIZE_LOG2, OFFSET_BASE, bitmap_offset
from eventlens.plans.activity import views
from eventlens.sources.logs import BEHAVIOR
from eventlens.streaming.job import (
    RunningTotalJob,
    StreamJob,
    count_events,
    preaggregate_events,
)
from eventlens.streaming.journal import RecomputeScope
from eventlens.streaming.outputs import MicroBatch, Outputs


@dataclass(frozen=True, kw_only=True)
class _HourlyJob(StreamJob):
    logs = (BEHAVIOR,)
    outputs = ("counts",)

    size: int = HOUR

    @property
    def scope(self) -> RecomputeScope:
        return RecomputeScope(period=self.size)

    def condense(self, events: DataFrame) -> DataFrame:
        return preaggregate_events(events, self.size)

    def events(self, behavior_log: DataFrame) -> DataFrame:
        return views(behavior_log, "user_id").select("user_id", "event_time")

    def window(self) -> Column:
        return F.window("ts", f"{self.size} seconds")

    @staticmethod
    def window_end_ms() -> Column:
        return F.unix_millis("window.end").alias("window_end_ms")


@dataclass(frozen=True, kw_only=True)
class PageViewsJob(_HourlyJob):
    """Count page views per hour, including those with a null ``user_id``."""

    def events(self, behavior_log: DataFrame) -> DataFrame:
        return views(behavior_log).select("event_time")

    def summarise(self, events: DataFrame) -> DataFrame:
        return events.groupBy(self.window()).agg(count_events(events).alias("views"))

    def results(self, summary: DataFrame) -> Outputs:
        return {"counts": summary.select(self.window_end_ms(), "views")}


@dataclass(frozen=True, kw_only=True)
class UniqueVisitorsJob(_HourlyJob):
    """Compute the exact unique visitor count per hour.

    State is one row per hour and user, partitioned across all tasks, rather than one growing set per hour.
    """

    def summarise(self, events: DataFrame) -> DataFrame:
        return (
            events.groupBy(self.window(), "user_id")
            .count()
            .select(self.window_end_ms())
        )

    def results(self, summary: DataFrame) -> Outputs:
        return {
            "counts": summary.groupBy("window_end_ms").agg(
                F.count("*").alias("visitors")
            )
        }


@dataclass(frozen=True, kw_only=True)
class BitmapVisitorsJob(_HourlyJob, RunningTotalJob):
    """Upsert running hourly visitor counts while their windows are still open.

    Users are counted by bitmap offset, so the state holds no user IDs and is bounded by the bitmap
    size. Only set bits are stored. Users whose offsets collide are counted once.
    """

    size_log2: int = BITMAP_SIZE_LOG2
    base: int = OFFSET_BASE

    def events(self, behavior_log: DataFrame) -> DataFrame:
        offset = bitmap_offset("user_id", self.size_log2, self.base)
        return super().events(behavior_log).select(offset.alias("offset"), "event_time")

    def summarise(self, events: DataFrame) -> DataFrame:
        # In a streaming query this is the micro-batch's checkpointed start time, so it is stable across retries.
        timestamped = events.withColumn("batch_time", F.current_timestamp())
        grouped_by_offset = timestamped.groupBy(self.window(), "offset")
        updated_bits = grouped_by_offset.agg(
            (F.min("batch_time") == F.max("batch_time")).alias("newly_set")
        )
        return updated_bits.select(self.window_end_ms(), "newly_set")

    def results(self, summary: DataFrame) -> Outputs:
        return {
            "counts": summary.filter("newly_set")
            .groupBy("window_end_ms")
            .agg(F.count("*").alias("visitors"))
        }

    def publish(self, summary: DataFrame, batch: MicroBatch) -> None:
        increments = self.results(summary)["counts"]
        previous_counts = batch.published("counts", like=increments).join(
            increments, "window_end_ms", "left_semi"
        )
        updated_counts = (
            increments.unionByName(previous_counts)
            .groupBy("window_end_ms")
            .agg(F.sum("visitors").alias("visitors"))
        )
        batch.upsert({"counts": updated_counts}, ["window_end_ms"])


@dataclass(frozen=True, kw_only=True)
class EstimatedVisitorsJob(_HourlyJob):
    """Estimate unique visitors with one HyperLogLog sketch per hour.

    A sketch takes at most ``2 ** precision`` bytes. The standard error at the default precision is 0.8%.
    """

    precision: int = 14

    def summarise(self, events: DataFrame) -> DataFrame:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", self.precision))
        return events.groupBy(self.window()).agg(
            F.count("*").alias("views"), estimate.alias("visitors_estimate")
        )

    def results(self, summary: DataFrame) -> Outputs:
        return {
            "counts": summary.select(self.window_end_ms(), "views", "visitors_estimate")
        }

    def condense(self, events: DataFrame) -> DataFrame:
        grouped_by_window = events.groupBy(
            floor_to("event_time", self.size).alias("event_time")
        )
        return grouped_by_window.agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg("user_id", self.precision).alias("sketch"),
        )

    def recompute(self, events: DataFrame) -> Outputs:
        sketches = events if "sketch" in events.columns else self.condense(events)
        estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
            "visitors_estimate"
        )
        grouped_by_window = sketches.groupBy(window_end_ms("event_time", self.size))
        return {
            "counts": grouped_by_window.agg(F.sum("views").alias("views"), estimate)
        }


@dataclass(frozen=True, kw_only=True)
class HourlyTrafficJob(_HourlyJob):
    """Publish views, unique visitors and the most viewed item per hour, quarantining malformed lines."""

    quarantines = True

    def events(self, behavior_log: DataFrame) -> DataFrame:
        """Unpivot each view into a user row and an item row, so state grows with users plus items."""
        unpivoted_ids = F.stack(
            F.lit(2), F.lit(True), "user_id", F.lit(False), "item_id"
        ).alias("is_user", "id")
        return views(behavior_log).select("event_time", unpivoted_ids)

    def summarise(self, events: DataFrame) -> DataFrame:
        return events.groupBy(self.window(), "is_user", "id").agg(
            count_events(events).alias("count")
        )

    def results(self, summary: DataFrame) -> Outputs:
        is_user = F.col("is_user")
        has_id = F.col("id").isNotNull()
        count = F.col("count")
        top_item = F.min(
            F.when(~is_user & has_id, F.struct((-count).alias("minus_views"), "id"))
        )
        hourly_metrics = summary.groupBy(self.window_end_ms()).agg(
            F.sum(F.when(is_user, count)).alias("views"),
            F.count_if(is_user & has_id).alias("visitors"),
            top_item["id"].alias("top_item_id"),
            (-top_item["minus_views"]).alias("top_item_views"),
        )
        return {"counts": hourly_metrics}
