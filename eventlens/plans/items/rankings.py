"""Item view counts and rankings over stored activity. Ties are broken by the smaller item id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import (
    HOUR,
    MINUTE,
    floor_div,
    format_utc_timestamp,
    window_end_ms,
)
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import Sliding, sliding_counts, sliding_count_distinct
from eventlens.plans.activity import views
from eventlens.storage.scratch import materialize

SLIDE = 5 * MINUTE
TOP_N = 3


def to_view_counts(counts: DataFrame) -> DataFrame:
    """Convert per-item window counts to the item report schema."""
    keys = [
        name
        for name in counts.columns
        if name not in ("window_start", "window_end", "event_count")
    ]
    return counts.select(_window_end_ms(), *keys, F.col("event_count").alias("views"))


def rank_items(
    scores: DataFrame, top: int, by: str = "views", within: tuple[str, ...] = ()
) -> DataFrame:
    """Return the ``top`` items per window, further partitioned by the ``within`` columns."""
    partition_cols = ["window_end_ms", *within]
    return top_n(
        scores, partition_cols, [F.desc(by), "item_id"], top, "item_rank"
    ).select(*partition_cols, "item_rank", "item_id", by)


def item_view_counts(
    behavior_log: DataFrame,
    *,
    size: int = HOUR,
    slide: int = SLIDE,
    spread: bool = False
) -> DataFrame:
    """Count views per item and sliding window. ``spread`` splits the work into tasks small enough to rank."""
    counts = sliding_counts(
        views(behavior_log, "item_id"), Sliding(size, slide), ["item_id"], spread=spread
    )
    return to_view_counts(counts)


def hot_items(
    behavior_log: DataFrame, *, size: int = HOUR, slide: int = SLIDE, top: int = TOP_N
) -> DataFrame:
    """Return the most viewed items in each sliding window."""
    return rank_items(
        item_view_counts(behavior_log, size=size, slide=slide, spread=True), top
    )


def hot_items_by_category(
    behavior_log: DataFrame, *, size: int = HOUR, slide: int = SLIDE, top: int = TOP_N
) -> DataFrame:
    """Return the most viewed items per window and category, using the category recorded on each view."""
    keys = ["category_id", "item_id"]
    counts = sliding_counts(
        views(behavior_log, *keys), Sliding(size, slide), keys, spread=True
    )
    return rank_items(to_view_counts(counts), top, within=("category_id",))


def hot_items_by_visitors(
    behavior_log: DataFrame, *, size: int = HOUR, slide: int = SLIDE, top: int = TOP_N
) -> DataFrame:
    """Return the top items per window by distinct viewers, so page reloads cannot inflate the ranking."""
    viewer_counts = sliding_count_distinct(
        views(behavior_log, "item_id"),
        "user_id",
        Sliding(size, slide),
        ["item_id"],
        spread=True,
    )
    return rank_items(
        viewer_counts.select(
            _window_end_ms(), "item_id", F.col("members").alias("visitors")
        ),
        top,
        by="visitors",
    )


def hot_item_streaks(
    behavior_log: DataFrame, *, size: int = HOUR, slide: int = SLIDE, top: int = TOP_N
) -> DataFrame:
    """Return each streak of consecutive windows in which an item was ranked, with its best rank and peak views."""
    # An item is ranked at most once per window, so the log's time range bounds this sort.
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end_ms")
    )
    return (
        hot_items(behavior_log, size=size, slide=slide, top=top)
        .withColumn("streak", floor_div("window_end_ms", slide * 1000) - row_number)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end_ms").alias("first_end_ms"),
            F.max("window_end_ms").alias("last_end_ms"),
            F.count("*").alias("window_count"),
            F.min("item_rank").alias("best_rank"),
            F.max("views").alias("peak_views"),
        )
        .drop("streak")
    )


def rising_items(
    behavior_log: DataFrame, *, size: int = HOUR, top: int = TOP_N
) -> DataFrame:
    """Return the items with the largest increase in views over the previous tumbling window."""
    window_end = F.col("window_end_ms")
    item_window = Window.partitionBy("item_id").orderBy(window_end)
    previous_views = F.when(
        F.lag(window_end).over(item_window) == window_end - size * 1000,
        F.lag("views").over(item_window),
    ).otherwise(0)
    rising = (
        views(behavior_log, "item_id")
        .groupBy("item_id", window_end_ms("event_time", size))
        .agg(F.count("*").alias("views"))
        .withColumn("previous_views", previous_views)
        .filter(F.col("views") > F.col("previous_views"))
    )
    ranked = top_n(
        rising,
        ["window_end_ms"],
        [F.col("previous_views") - F.col("views"), "item_id"],
        top,
        "item_rank",
    )
    return ranked.select(
        "window_end_ms", "item_rank", "item_id", "views", "previous_views"
    )


def format_ranking_reports(rankings: DataFrame) -> DataFrame:
    """Format one text report per window: its end time, followed by one line per ranked item."""
    entries = F.sort_array(F.collect_list(F.struct("item_rank", "item_id", "views")))
    lines = F.transform(
        entries,
        lambda entry: F.format_string(
            "No%d: item=%d views=%d", entry.item_rank, entry.item_id, entry.views
        ),
    )
    heading = F.concat(
        F.lit("Time: "), format_utc_timestamp(floor_div("window_end_ms", 1000))
    )
    return rankings.groupBy("window_end_ms").agg(
        F.concat_ws("\n", heading, lines).alias("report")
    )


def write_hot_items_report(
    behavior_log: DataFrame,
    output: str,
    *,
    size: int = HOUR,
    slide: int = SLIDE,
    top: int = TOP_N
) -> DataFrame:
    """Write each window's ranking as text, in time order, to the new directory ``output``."""
    reports = materialize(
        format_ranking_reports(hot_items(behavior_log, size=size, slide=slide, top=top))
    )
    reports.orderBy("window_end_ms").select("report").write.text(output, lineSep="\n\n")
    return reports


def _window_end_ms() -> Column:
    return (F.col("window_end") * 1000).alias("window_end_ms")
