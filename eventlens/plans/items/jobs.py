"""Streaming rankings and view counts of items."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import MINUTE
from eventlens.plans.activity import views
from eventlens.plans.items.rankings import (
    SLIDE,
    TOP_N,
    to_view_counts,
    rank_items,
    format_ranking_reports,
)
from eventlens.sources.logs import BEHAVIOR
from eventlens.storage.scratch import materialize_measured
from eventlens.streaming.outputs import MicroBatch, Outputs
from eventlens.streaming.sliding import SlidingCountJob


@dataclass(frozen=True, kw_only=True)
class _ItemViewsJob(SlidingCountJob):
    logs = (BEHAVIOR,)
    keys = ("item_id",)

    slide: int = SLIDE

    def events(self, behavior_log: DataFrame) -> DataFrame:
        return views(behavior_log, "item_id").select("item_id", "event_time")


@dataclass(frozen=True, kw_only=True)
class _RankingJob(_ItemViewsJob):
    outputs = ("rankings",)
    labels = {"rankings": ""}
    keys_are_independent = False

    top: int = TOP_N

    def present(self, counts: DataFrame) -> Outputs:
        return {"rankings": rank_items(to_view_counts(counts), self.top)}

    def lines(self, output: str, df: DataFrame) -> DataFrame:
        return (
            format_ranking_reports(df)
            .orderBy("window_end_ms")
            .select(F.col("report").alias("line"))
        )


@dataclass(frozen=True, kw_only=True)
class HotItemsJob(_RankingJob):
    """Publish the most viewed items of the last hour every five minutes, emitting one final ranking per window."""

    lateness: int = MINUTE


@dataclass(frozen=True, kw_only=True)
class _CorrectingJob(_ItemViewsJob):
    allowed_lateness: int = MINUTE

    @property
    def correction_period(self) -> int:
        return self.allowed_lateness

    def changes(
        self, df: DataFrame, output_name: str, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        """Return an output's recomputed rows and the subset that is new or changed since it was last published."""
        df, min_window_end_ms = materialize_measured(df, F.min("window_end_ms"))
        return df, df.subtract(
            batch.published(output_name, like=df).filter(
                F.col("window_end_ms") >= F.lit(min_window_end_ms)
            )
        )


@dataclass(frozen=True, kw_only=True)
class CorrectedItemViewsJob(_CorrectingJob):
    """Publish item view counts as soon as a window closes, and upsert those that late views change."""

    outputs = ("counts",)

    def present(self, counts: DataFrame) -> Outputs:
        return {"counts": to_view_counts(counts)}

    def write(self, outputs: Outputs, batch: MicroBatch) -> None:
        _, changed_rows = self.changes(outputs["counts"], "counts", batch)
        batch.upsert({"counts": changed_rows}, ["window_end_ms", "item_id"])


@dataclass(frozen=True, kw_only=True)
class RevisedHotItemsJob(_RankingJob, _CorrectingJob):
    """Publish a window's ranking as soon as it closes, and republish it in full whenever late views change it."""

    def write(self, outputs: Outputs, batch: MicroBatch) -> None:
        rankings, changed_rows = self.changes(outputs["rankings"], "rankings", batch)
        batch.upsert(
            {"rankings": rankings.join(changed_rows, "window_end_ms", "left_semi")},
            ["window_end_ms"],
        )
