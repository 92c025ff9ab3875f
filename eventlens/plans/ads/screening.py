"""Batch enforcement of the daily click limit. Clicks with a null user or ad ID are exempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import HOUR, floor_to, utc_date
from eventlens.operators.quota import first_of_day, mark_over_quota, filter_within_quota
from eventlens.operators.ranking import top_n

DAILY_CLICK_LIMIT = 100
USER_AD_KEYS = ("user_id", "ad_id")
USER_KEYS = ("user_id",)

# Downstream consumers depend on this warning text.
LIMIT_MESSAGE = "Click over %d times today."


def format_warning(limit: int) -> Column:
    return F.lit(LIMIT_MESSAGE % limit).alias("msg")


def to_warnings(clicks: DataFrame, keys: tuple[str, ...], limit: int) -> DataFrame:
    """Convert each click to a blacklist warning."""
    detail_columns = [
        name for name in ("seq", "user_id", "ad_id", "event_time") if name not in keys
    ]
    return clicks.select(
        *keys,
        utc_date("event_time").alias("click_day"),
        *detail_columns,
        format_warning(limit)
    )


def click_warnings(
    ad_click_log: DataFrame,
    *,
    keys: tuple[str, ...] = USER_AD_KEYS,
    limit: int = DAILY_CLICK_LIMIT,
    grace: int = 0
) -> DataFrame:
    """Return one warning per key and day, at the first click beyond ``limit + grace``."""
    warning_threshold = limit + grace + 1
    return to_warnings(
        first_of_day(ad_click_log, keys, warning_threshold).filter(
            F.col("place") == warning_threshold
        ),
        keys,
        limit,
    )


def screened_clicks(
    ad_click_log: DataFrame,
    *,
    keys: tuple[str, ...] = USER_AD_KEYS,
    limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Filter out clicks over the daily limit."""
    return filter_within_quota(ad_click_log, keys, limit)


def offences(ad_click_log: DataFrame, *, limit: int = DAILY_CLICK_LIMIT) -> DataFrame:
    """Return one row per user, ad and day over the limit, with the number of ``excess_clicks``."""
    return (
        ad_click_log.filter(all_not_null(*USER_AD_KEYS, "event_time"))
        .groupBy(*USER_AD_KEYS, utc_date("event_time").alias("click_day"))
        .agg((F.count("*") - limit).alias("excess_clicks"))
        .filter(F.col("excess_clicks") > 0)
    )


def top_ads_by_province(
    ad_click_log: DataFrame,
    *,
    size: int = HOUR,
    top: int = 3,
    limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return the most clicked ads per hour and province, counting only clicks within the limit."""
    group_keys = ["window_end", "province"]
    counts = (
        screened_clicks(ad_click_log.filter(all_not_null("ad_id")), limit=limit)
        .groupBy(
            (floor_to("event_time", size) + size).alias("window_end"),
            "province",
            "ad_id",
        )
        .agg(F.count("*").alias("click_count"))
    )
    ranked = top_n(counts, group_keys, [F.desc("click_count"), "ad_id"], top, "ad_rank")
    return ranked.select(*group_keys, "ad_rank", "ad_id", "click_count")


def click_fraud_impact(
    ad_click_log: DataFrame, *, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Count total clicks, blocked clicks and distinct blocked users per day at city, province and overall level."""
    grain = (
        F.when(F.grouping("province") == 1, "day")
        .when(F.grouping("city") == 1, "province")
        .otherwise("city")
    )
    dimensions = ["click_day", "province", "city"]
    metrics = {
        "click_count": F.count("*"),
        "blocked_clicks": F.count_if("blocked"),
        "blocked_users": F.count_distinct(F.when(F.col("blocked"), F.col("user_id"))),
    }
    return (
        mark_over_quota(ad_click_log, USER_AD_KEYS, limit)
        .withColumn("click_day", utc_date("event_time"))
        .groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(
            grain.alias("grain"), *(expr.alias(name) for name, expr in metrics.items())
        )
        .select("grain", *dimensions, *metrics)
    )
