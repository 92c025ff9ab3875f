"""Marketing queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.marketing import channels
from eventlens.plans.marketing.archive import archive_marketing_stream
from eventlens.plans.marketing.jobs import MarketingByChannelJob, MarketingTotalJob
from eventlens.sources.logs import MARKETING
from eventlens.storage.scratch import create_scratch_folder
from eventlens.storage.tables import read_table
from eventlens.streaming.runner import replay


def active_marketing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamped marketing events, excluding uninstalls."""
    return channels.filter_active_events(MARKETING.load(spark, data_dir)).drop(
        "event_time"
    )


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the marketing log and return the last hour's activity per channel and behaviour, every five seconds."""
    return replay(spark, MarketingByChannelJob(), data_dir)["counts"]


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity counts per channel and behaviour in batch mode."""
    return MarketingByChannelJob().backfill(MARKETING.load(spark, data_dir))["counts"]


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the marketing log and return the last hour's total activity, every five seconds."""
    return replay(spark, MarketingTotalJob(), data_dir)["counts"]


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total activity counts in batch mode."""
    return MarketingTotalJob().backfill(MARKETING.load(spark, data_dir))["counts"]


def marketing_stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the marketing log into a date-partitioned archive and return the archived rows."""
    output_dir = create_scratch_folder(spark, "archive")
    archive_marketing_stream(spark, MARKETING.path(data_dir), output_dir)
    return read_table(spark, f"{output_dir}/archive")


def channel_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's hourly activity and its share of the hourly total."""
    return channels.channel_activity_share(MARKETING.load(spark, data_dir))


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase and uninstall rates by first-touch channel."""
    return channels.channel_conversion(MARKETING.load(spark, data_dir))


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined and shared audience of each channel pair."""
    return channels.approx_channel_overlap(MARKETING.load(spark, data_dir))
