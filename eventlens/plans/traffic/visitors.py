"""Exact batch visitor metrics over the behavior log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    utc_date,
    window_end_ms,
)
from eventlens.functions.offsets import BITMAP_SIZE_LOG2, bitmap_offset
from eventlens.operators.arrival import ArrivalIndex
from eventlens.operators.scan import OrderedScan, total
from eventlens.operators.windows import Sliding, sliding_counts, sliding_count_distinct
from eventlens.plans.activity import views
from eventlens.storage.scratch import materialize


def window_counts(
    events: DataFrame,
    *,
    size: int = HOUR,
    slide: int | None = None,
    keys: tuple[str, ...] = (),
    time: str = "event_time",
) -> DataFrame:
    """Count the rows of any table per window and key. Uses tumbling windows if ``slide`` is omitted."""
    return sliding_counts(events, Sliding(size, slide or size), keys, time=time)


def running_unique_visitors(
    behavior_log: DataFrame, *, size: int = HOUR, size_log2: int = BITMAP_SIZE_LOG2
) -> DataFrame:
    """Return the running count of set bits in the hour's visitor bitmap after each view, in arrival order."""
    page_views = views(behavior_log, "user_id").select(
        "seq", window_end_ms("event_time", size), "user_id"
    )
    first_seq_per_bit = page_views.groupBy(
        "window_end_ms", bitmap_offset("user_id", size_log2)
    ).agg(F.min("seq").alias("seq"))
    # A marker row sorts just before the view that sets a new bit, so a running count of markers avoids a join.
    markers = materialize(
        first_seq_per_bit.select("seq", "window_end_ms", F.lit(False).alias("is_view"))
    )
    markers_and_views = markers.unionByName(
        page_views.select("seq", "window_end_ms", F.lit(True).alias("is_view"))
    )
    scan = OrderedScan(markers_and_views, ["window_end_ms"], ["seq", "is_view"])
    return (
        scan.preceding(visitors_so_far=total((~F.col("is_view")).cast("long")))
        .rows.filter("is_view")
        .drop("is_view")
    )


def sliding_unique_visitors(
    behavior_log: DataFrame, *, size: int = DAY, slide: int = 5 * MINUTE
) -> DataFrame:
    """Count unique visitors in each sliding window."""
    counts = sliding_count_distinct(
        views(behavior_log), "user_id", Sliding(size, slide)
    )
    return counts.select(
        (F.col("window_end") * 1000).alias("window_end_ms"),
        F.col("members").alias("visitors"),
    )


def page_views_dropping_late_rows(
    behavior_log: DataFrame, *, size: int = HOUR, lateness: int = 0
) -> DataFrame:
    """Compute hourly traffic without late events, and count the late views dropped.

    A window closes once the arrival-order watermark is ``lateness`` seconds past its end.
    """
    flagged_views = ArrivalIndex(behavior_log).mark_overdue(
        views(behavior_log), size, lateness
    )
    is_late = F.col("overdue")
    return flagged_views.groupBy(window_end_ms("event_time", size)).agg(
        F.count_if(~is_late).alias("views"),
        F.count_distinct(F.when(~is_late, F.col("user_id"))).alias("visitors"),
        F.count_if(is_late).alias("dropped_views"),
    )


def _aggregate_hourly_visits(behavior_log: DataFrame) -> DataFrame:
    """Per ``hour``, count views, unique visitors (``present``), and users seen for the first time that day or ever.

    First-occurrence counts are additive, so distinct counts over longer periods can be computed as sums.
    """
    hour = F.col("hour")
    has_user_id = F.col("user_id").isNotNull()
    return (
        views(behavior_log)
        .groupBy("user_id", floor_to("event_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("views"))
        .withColumn(
            "previous", F.lag(hour).over(Window.partitionBy("user_id").orderBy(hour))
        )
        .groupBy(hour)
        .agg(
            F.sum("views").alias("views"),
            F.count_if(has_user_id).alias("present"),
            F.count_if(
                has_user_id & ~floor_to("previous", DAY).eqNullSafe(floor_to(hour, DAY))
            ).alias("first_of_day"),
            F.count_if(has_user_id & F.col("previous").isNull()).alias("new_visitors"),
        )
    )


def traffic_since_midnight(behavior_log: DataFrame) -> DataFrame:
    """Return day-to-date views and exact unique visitors at the end of each hour that has a view."""
    day_to_date_window = Window.partitionBy(floor_to("hour", DAY)).orderBy("hour")
    return _aggregate_hourly_visits(behavior_log).select(
        window_end_ms("hour"),
        F.sum("views").over(day_to_date_window).alias("views"),
        F.sum("first_of_day").over(day_to_date_window).alias("visitors"),
    )


def traffic_rollup(behavior_log: DataFrame) -> DataFrame:
    """Count views, unique visitors and first-time visitors per hour, per day and overall."""
    hourly_metrics = _aggregate_hourly_visits(behavior_log)
    hour = F.col("hour")

    def build_period_struct(grain: str, start: Column, visitors_column: str) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"),
            start.alias("period_start"),
            F.col(visitors_column).alias("visitors"),
        )

    periods = F.array(
        build_period_struct("hour", hour, "present"),
        build_period_struct("day", floor_to(hour, DAY), "first_of_day"),
        build_period_struct("total", F.lit(None).cast("long"), "new_visitors"),
    )
    return (
        hourly_metrics.select("views", "new_visitors", F.inline(periods))
        .groupBy("grain", "period_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("views", "visitors", "new_visitors"))
        )
    )


def visitor_retention(behavior_log: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same day."""
    daily_visitors = (
        views(behavior_log, "user_id")
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
    )
    return (
        daily_visitors.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def bitmap_size_undercount(
    behavior_log: DataFrame, *, sizes_log2: tuple[int, ...] = (10, 15, 20, 25, 30)
) -> DataFrame:
    """Measure the visitor undercount caused by offset collisions, per hour and bitmap size."""
    hourly_visitors = (
        views(behavior_log, "user_id")
        .select(window_end_ms("event_time"), "user_id")
        .distinct()
    )
    # An offset in a smaller bitmap is the low-order bits of the offset in the largest bitmap.
    offsets = [
        F.struct(
            F.lit(size_log2).alias("size_log2"),
            F.col("widest").bitwiseAND(2**size_log2 - 1).alias("offset"),
        )
        for size_log2 in sorted(set(sizes_log2))
    ]
    return (
        hourly_visitors.withColumn("widest", bitmap_offset("user_id", max(sizes_log2)))
        .select("window_end_ms", F.inline(F.array(*offsets)))
        .groupBy("window_end_ms", "size_log2")
        .agg(
            F.count("*").alias("visitors"),
            F.count_distinct("offset").alias("bitmap_visitors"),
        )
        .withColumn("undercount", F.col("visitors") - F.col("bitmap_visitors"))
    )
