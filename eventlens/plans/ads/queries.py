"""Ad click queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.epoch import DAY, floor_to
from eventlens.plans.ads import (
    blacklist,
    fraud_model,
    jobs,
    peaks,
    screening,
    wall_clock,
)
from eventlens.sources.logs import AD_CLICKS, CLICK_ARRIVALS, CLICKER_REVIEWS
from eventlens.storage.scratch import create_scratch_folder
from eventlens.storage.sinks import publish
from eventlens.streaming.runner import replay


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click log and return the last hour's clicks per province, every five seconds."""
    return replay(spark, jobs.ClicksByProvinceJob(), data_dir)["counts"]


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per window and province in batch mode."""
    return jobs.ClicksByProvinceJob().backfill(AD_CLICKS.load(spark, data_dir))[
        "counts"
    ]


def screened_ad_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click log, apply the daily limit and count the remaining clicks per window and province."""
    return replay(spark, jobs.ScreenedClicksJob(), data_dir)["counts"]


def screened_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks within the daily limit per window and province in batch mode."""
    return jobs.ScreenedClicksJob().backfill(AD_CLICKS.load(spark, data_dir))["counts"]


def click_fraud_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click log and return a warning for each user's 101st click on one ad in a day."""
    return replay(spark, jobs.ClickWarningsJob(), data_dir)["blacklist"]


def click_fraud_warnings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each user's 102nd click of the day across all ads (limit of 100 plus one grace click)."""
    return screening.click_warnings(
        AD_CLICKS.load(spark, data_dir), keys=screening.USER_KEYS, grace=1
    )


def click_blacklist_wall_clock_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click log and return the user-ad pairs over the limit for each processing date."""
    return replay(spark, jobs.WallClockLimitJob(), data_dir)["blacklist"]


def wall_clock_ad_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click log using its recorded arrival times and return total and flagged click counts per province."""
    return replay(
        spark,
        wall_clock.WallClockClicksJob(arrivals=CLICK_ARRIVALS.path(data_dir)),
        data_dir,
    )["counts"]


def screened_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clicks within the daily limit to a table and return it."""
    return publish(
        screening.screened_clicks(AD_CLICKS.load(spark, data_dir)),
        create_scratch_folder(spark, "clicks"),
    )


def blacklist_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earlier days and then the latest day into the blacklist table, and return it."""
    clicks = AD_CLICKS.load(spark, data_dir)
    output_dir = create_scratch_folder(spark, "blacklist")
    latest_day_start = clicks.agg(floor_to(F.max("event_time"), DAY)).first()[0]
    blacklist.merge_blacklist(
        clicks.filter(F.col("event_time") < F.lit(latest_day_start)), output_dir
    )
    return blacklist.merge_blacklist(
        clicks.filter(F.col("event_time") >= F.lit(latest_day_start)), output_dir
    )


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's three most clicked ads per hour, after applying the daily limit."""
    return screening.top_ads_by_province(AD_CLICKS.load(spark, data_dir))


def peak_click_hour_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding window with the most clicks for each ad."""
    return peaks.peak_click_hour_by_ad(AD_CLICKS.load(spark, data_dir))


def click_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks and users blocked by the daily limit, per city, province and day."""
    return screening.click_fraud_impact(AD_CLICKS.load(spark, data_dir))


def click_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and return a fraud score for every clicker."""
    clicks = AD_CLICKS.load(spark, data_dir)
    reviews = CLICKER_REVIEWS.load(spark, data_dir)
    return fraud_model.score_clickers(
        clicks, reviews, create_scratch_folder(spark, "fraud")
    )
