"""Item counts and rankings with late-data corrections, simulating a consumer that reads the log in arrival order.

A window closes when the arrival clock reaches its end, and accepts late events until
that clock has advanced another ``allowed_lateness`` seconds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import HOUR, MINUTE
from eventlens.operators.arrival import ArrivalIndex
from eventlens.operators.windows import Sliding, to_window_intervals, sum_by_window
from eventlens.plans.activity import views
from eventlens.plans.items.rankings import SLIDE, TOP_N, to_view_counts, rank_items
from eventlens.storage.scratch import materialize
from eventlens.storage.tables import Table

_AT_CLOSE_DELAY = -1
_WINDOW_ITEM_KEYS = ["window_end_ms", "item_id"]


def publish_corrected_counts(
    behavior_log: DataFrame,
    output: str,
    *,
    size: int = HOUR,
    slide: int = SLIDE,
    allowed_lateness: int = MINUTE
) -> DataFrame:
    """Publish the view counts as of each window's close, then upsert the corrected counts.

    Returns the resulting table, with the accepted ``views`` per window and item and the ``late_views`` among them.
    """
    on_time_counts, late_counts = _split_by_arrival(
        behavior_log, Sliding(size, slide), allowed_lateness
    )
    table = Table(behavior_log.sparkSession, output)
    table.replace(on_time_counts.withColumn("late_views", F.lit(0).cast("long")))
    corrected_counts = (
        table.read()
        .join(late_counts, _WINDOW_ITEM_KEYS, "left_semi")
        .unionByName(
            late_counts.select(
                *_WINDOW_ITEM_KEYS, "views", F.col("views").alias("late_views")
            )
        )
        .groupBy(*_WINDOW_ITEM_KEYS)
        .agg(F.sum("views").alias("views"), F.sum("late_views").alias("late_views"))
    )
    table.upsert(corrected_counts, _WINDOW_ITEM_KEYS)
    return table.read()


def ranking_revisions(
    behavior_log: DataFrame,
    *,
    size: int = HOUR,
    slide: int = SLIDE,
    top: int = TOP_N,
    allowed_lateness: int = MINUTE
) -> DataFrame:
    """Return every revision of each window's ranking, with its publication time on the arrival clock.

    The first revision is emitted when the window closes. Another follows for each second of the
    allowed lateness in which late events change the ranked items, their order or their counts.
    """
    on_time_counts, late_counts = _split_by_arrival(
        behavior_log, Sliding(size, slide), allowed_lateness, spread=True
    )
    # Counts only increase, so an item can rank only if it was in the top N at window close or received late views.
    candidates = (
        rank_items(on_time_counts, top)
        .drop("item_rank")
        .unionByName(on_time_counts.join(late_counts, _WINDOW_ITEM_KEYS, "left_semi"))
    )
    count_deltas = materialize(
        candidates.distinct()
        .withColumn("delay", F.lit(_AT_CLOSE_DELAY))
        .unionByName(late_counts)
    )

    item_window_spec = Window.partitionBy(*_WINDOW_ITEM_KEYS).orderBy("delay")
    running_counts = count_deltas.select(
        *_WINDOW_ITEM_KEYS,
        F.sum("views").over(item_window_spec).alias("views"),
        F.sequence(
            "delay",
            F.lead("delay", default=allowed_lateness).over(item_window_spec) - 1,
        ).alias("delays"),
    ).select(*_WINDOW_ITEM_KEYS, "views", F.explode("delays").alias("delay"))
    rankings = rank_items(
        running_counts.join(count_deltas, ["window_end_ms", "delay"], "left_semi"),
        top,
        within=("delay",),
    )

    ranking_entries = F.sort_array(
        F.collect_list(F.struct("item_rank", "item_id", "views"))
    )
    revision_window_spec = Window.partitionBy("window_end_ms").orderBy("delay")
    return (
        rankings.groupBy("window_end_ms", "delay")
        .agg(ranking_entries.alias("ranking"))
        .withColumn("previous", F.lag("ranking").over(revision_window_spec))
        .filter(~F.col("ranking").eqNullSafe(F.col("previous")))
        .withColumn("revision", F.row_number().over(revision_window_spec))
        .select(
            "window_end_ms",
            "revision",
            (F.col("window_end_ms") + F.greatest("delay", F.lit(0)) * 1000).alias(
                "published_at_ms"
            ),
            F.inline("ranking"),
        )
    )


def _split_by_arrival(
    behavior_log: DataFrame,
    windows: Sliding,
    allowed_lateness: int,
    *,
    spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return on-time and late view counts per window and item, with late counts grouped by ``delay`` in seconds after close."""
    arrival_index = ArrivalIndex(behavior_log)
    flagged_views = arrival_index.mark_overdue(
        views(behavior_log, "item_id").select("seq", "item_id", "event_time"),
        windows.pane,
    )
    late_events = materialize(arrival_index.with_clock(flagged_views.filter("overdue")))
    late_events = to_window_intervals(late_events, windows, ["item_id", "clock"])
    arrival_clock = F.col("clock")
    window_end = windows.end_of(F.col("number"))
    first_open_window = windows.first_holding(arrival_clock)

    on_time_intervals = to_window_intervals(
        flagged_views.filter(~F.col("overdue")), windows, ["item_id"]
    )
    intervals = on_time_intervals.unionByName(
        late_events.withColumn("first", first_open_window).drop("clock")
    )
    on_time_counts = to_view_counts(
        sum_by_window(intervals, windows, ["item_id"], "event_count", spread=spread)
    )

    first_window = F.greatest(
        "first", windows.first_holding(arrival_clock - allowed_lateness)
    )
    last_window = F.least("last", first_open_window - 1)
    late_counts = (
        late_events.filter(first_window <= last_window)
        .withColumn("number", F.explode(F.sequence(first_window, last_window)))
        .groupBy(
            (window_end * 1000).alias("window_end_ms"),
            "item_id",
            (arrival_clock - window_end).alias("delay"),
        )
        .agg(F.count("*").alias("views"))
    )
    return on_time_counts, materialize(late_counts)
