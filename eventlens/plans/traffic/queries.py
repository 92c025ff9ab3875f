"""Traffic queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.epoch import HOUR, MINUTE
from eventlens.operators import windows
from eventlens.plans.activity import views
from eventlens.plans.traffic import count_table, forecast, jobs, sketches, visitors
from eventlens.sources.logs import BEHAVIOR, RAW_LINES
from eventlens.storage import sinks
from eventlens.storage.scratch import create_scratch_folder
from eventlens.streaming.runner import replay, run


def page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page view events in the behavior log."""
    return views(BEHAVIOR.load(spark, data_dir))


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and return hourly page view counts."""
    return replay(spark, jobs.PageViewsJob(), data_dir)["counts"]


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly page view counts in batch mode."""
    return jobs.PageViewsJob().backfill(BEHAVIOR.load(spark, data_dir))["counts"]


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hourly page view counts as labelled CSV files and read them back."""
    path = f"{create_scratch_folder(spark, 'export')}/csv"
    sinks.write_results(page_views(spark, data_dir), path, "csv", label="page views")
    return spark.read.csv(
        path, "label string, window_end_ms bigint, views bigint", header=True
    )


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and return exact hourly unique visitor counts."""
    return replay(spark, jobs.UniqueVisitorsJob(), data_dir)["counts"]


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly unique visitor counts in batch mode."""
    return jobs.UniqueVisitorsJob().backfill(BEHAVIOR.load(spark, data_dir))["counts"]


def bitmap_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and return the final bitmap-based hourly visitor counts."""
    return replay(spark, jobs.BitmapVisitorsJob(), data_dir)["counts"]


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bitmap-based hourly visitor counts in batch mode."""
    return jobs.BitmapVisitorsJob().backfill(BEHAVIOR.load(spark, data_dir))["counts"]


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior log and return hourly views and estimated unique visitors."""
    return replay(spark, jobs.EstimatedVisitorsJob(), data_dir)["counts"]


def hourly_traffic_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw behavior log lines and return each hour's views, unique visitors and top item."""
    inputs = [RAW_LINES.path(data_dir)]
    output = create_scratch_folder(spark, "traffic")
    return run(spark, jobs.HourlyTrafficJob(), inputs, output, input_format="lines")[
        "counts"
    ]


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category and behavior in hourly tumbling windows."""
    return windows.tumbling_counts(
        BEHAVIOR.load(spark, data_dir), HOUR, ["category_id", "behavior"]
    )


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows of the generic ``events`` table per type in one-hour windows sliding every seven minutes."""
    events = spark.read.parquet(f"{data_dir}/events.parquet")
    return windows.sliding_counts(
        events, windows.Sliding(HOUR, 7 * MINUTE), ["event_type"], time="ts"
    )


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour's running bitmap-based visitor count after each view."""
    return visitors.running_unique_visitors(BEHAVIOR.load(spark, data_dir))


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique visitor counts in 24-hour windows sliding every five minutes."""
    return visitors.sliding_unique_visitors(BEHAVIOR.load(spark, data_dir))


def page_views_dropping_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic with zero allowed lateness, and count the late views dropped."""
    return visitors.page_views_dropping_late_rows(BEHAVIOR.load(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, unique visitors and first-time visitors per hour, per day and overall."""
    return visitors.traffic_rollup(BEHAVIOR.load(spark, data_dir))


def traffic_since_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-to-date views and unique visitors for each hour."""
    return visitors.traffic_since_midnight(BEHAVIOR.load(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each day's cohort of first-time visitors."""
    return visitors.visitor_retention(BEHAVIOR.load(spark, data_dir))


def bitmap_size_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the undercount of five bitmap sizes against the exact hourly visitor count."""
    return visitors.bitmap_size_undercount(BEHAVIOR.load(spark, data_dir))


def upsert_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the behavior log in three batches and return the table of hourly counts per item."""
    return count_table.upsert_window_counts(
        BEHAVIOR.load(spark, data_dir), create_scratch_folder(spark, "counts"), loads=3
    )


def visitor_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors at four grains from stored hourly sketches."""
    return sketches.store_visitor_sketches(
        BEHAVIOR.load(spark, data_dir), create_scratch_folder(spark, "sketches")
    )


def returning_visitor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each day's visitors as returning or new using stored Bloom filters."""
    return sketches.flag_returning_visitors(
        BEHAVIOR.load(spark, data_dir), create_scratch_folder(spark, "filters")
    )


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least 0.5% of a day's views, using bounded memory."""
    return sketches.approx_hot_items(BEHAVIOR.load(spark, data_dir))


def category_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead forecast and actual hourly views per category for the last day."""
    return forecast.forecast_category_traffic(
        BEHAVIOR.load(spark, data_dir), create_scratch_folder(spark, "forecast")
    )
