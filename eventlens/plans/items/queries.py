"""Item queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.items import lateness, navigation, rankings
from eventlens.plans.items.jobs import HotItemsJob
from eventlens.sources.logs import BEHAVIOR
from eventlens.storage.scratch import create_scratch_folder
from eventlens.streaming.runner import replay


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return the top three items of the last hour, every five minutes."""
    return replay(spark, HotItemsJob(), data_dir)["rankings"]


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same rankings as ``hot_items_job`` in batch mode."""
    return rankings.hot_items(BEHAVIOR.load(spark, data_dir))


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view counts for every item and window, from which the rankings are derived."""
    return rankings.item_view_counts(BEHAVIOR.load(spark, data_dir))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's ranking as a text report, write the reports to a directory and return them."""
    return rankings.write_hot_items_report(
        BEHAVIOR.load(spark, data_dir), f"{create_scratch_folder(spark, 'report')}/text"
    )


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items per category and window."""
    return rankings.hot_items_by_category(BEHAVIOR.load(spark, data_dir))


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items per window by distinct viewers."""
    return rankings.hot_items_by_visitors(BEHAVIOR.load(spark, data_dir))


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which items entered and left the top three."""
    return rankings.hot_item_streaks(BEHAVIOR.load(spark, data_dir))


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest increase in views for each hour."""
    return rankings.rising_items(BEHAVIOR.load(spark, data_dir))


def late_item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view counts corrected for views that arrive up to a minute late."""
    return lateness.publish_corrected_counts(
        BEHAVIOR.load(spark, data_dir), create_scratch_folder(spark, "counts")
    )


def hot_items_live_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items at each window's close, and every revision caused by late views."""
    return lateness.ranking_revisions(BEHAVIOR.load(spark, data_dir))


def item_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank over users' item-to-item transitions."""
    return navigation.item_navigation_rank(BEHAVIOR.load(spark, data_dir))
