"""Peak click window for each ad."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import HOUR
from eventlens.operators.salting import salted_join
from eventlens.operators.windows import (
    Sliding,
    compute_run_length_totals,
    to_window_intervals,
)


def peak_click_hour_by_ad(
    ad_click_log: DataFrame, *, size: int = HOUR, slide: int = 5
) -> DataFrame:
    """Return each ad's peak sliding window with its click and distinct user counts. Ties go to the earliest window.

    The peak is computed from the points where the count changes, which avoids enumerating every window.
    """
    clicks = ad_click_log.filter(all_not_null("ad_id", "event_time"))
    windows = Sliding(size, slide)
    peak_end = F.col("peak_window_end")
    peaks = (
        compute_run_length_totals(
            to_window_intervals(clicks, windows, ["ad_id"]), windows, ["ad_id"]
        )
        .groupBy("ad_id")
        .agg(
            F.max("level").alias("peak_clicks"),
            windows.end_of(F.max_by("first", F.struct("level", -F.col("first")))).alias(
                "peak_window_end"
            ),
        )
    )
    in_peak_window = F.col("event_time").between(peak_end - size, peak_end - 1)
    return (
        salted_join(
            clicks.select("seq", "ad_id", "user_id", "event_time"),
            peaks,
            ["ad_id"],
            "left",
        )
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("click_count"),
            F.max("peak_clicks").alias("peak_clicks"),
            F.max(peak_end).alias("peak_window_end"),
            F.count_distinct(F.when(in_peak_window, F.col("user_id"))).alias(
                "peak_users"
            ),
        )
    )
