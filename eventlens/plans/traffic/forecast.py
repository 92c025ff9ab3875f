"""Day-ahead forecasts of hourly page views per category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import DAY, HOUR, floor_div, floor_to
from eventlens.plans.activity import views
from eventlens.storage.scratch import materialize_measured
from eventlens.storage.sinks import publish

_HOURS = range(DAY // HOUR)


def forecast_day(
    hourly_views: DataFrame, day_start: int, days: int, decay: float
) -> DataFrame:
    """Forecast the day beginning at ``day_start`` for each category with earlier ``views`` per ``hour_start``.

    The forecast is the category's level times a site-wide hour-of-day seasonality. The level is an
    exponentially weighted mean of the last ``days`` days, with a factor of ``decay`` per day. Seasonality
    is pooled because a single category's hourly pattern is dominated by noise and promotions.
    ``flat_views`` is the unweighted hourly mean, used as a baseline.
    """
    age_days = floor_div(day_start - 1 - F.col("hour_start"), DAY)
    history = hourly_views.filter(age_days >= 0).withColumn(
        "recent", F.when(age_days < days, F.col("views")).otherwise(0)
    )
    hour_of_day = floor_div(F.pmod("hour_start", F.lit(DAY)), HOUR)
    views_by_hour = dict(history.groupBy(hour_of_day).agg(F.sum("recent")).collect())
    seasonality = [
        (views_by_hour.get(hour, 0) + 1) / (sum(views_by_hour.values()) + len(_HOURS))
        for hour in _HOURS
    ]

    observed_ages = (
        history.filter(age_days < days).agg(F.collect_set(age_days)).first()[0]
    )
    levels = history.groupBy("category_id").agg(
        (
            F.sum(F.col("recent") * decay**age_days)
            / (sum(decay**age for age in observed_ages) or 1)
        ).alias("level"),
        (F.sum("recent") / (days * len(_HOURS))).alias("flat_views"),
    )
    return levels.select(
        "*", F.posexplode(F.lit(seasonality)).alias("hour", "share")
    ).select(
        "category_id",
        (F.col("hour").cast("long") * HOUR + day_start).alias("hour_start"),
        (F.col("level") * F.col("share")).alias("forecast_views"),
        "flat_views",
    )


def forecast_category_traffic(
    behavior_log: DataFrame, output: str, *, days: int = 6, decay: float = 0.9
) -> DataFrame:
    """Backtest the forecast on the log's last day and return forecast and actual views.

    Writes ``forecasts`` and ``quality`` (squared error of the forecast and a flat baseline) under ``output``.
    """
    hourly_views = (
        views(behavior_log, "category_id")
        .groupBy("category_id", floor_to("event_time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("views"))
    )
    hourly_views, last_day_start = materialize_measured(
        hourly_views, floor_to(F.max("hour_start"), DAY)
    )
    with_actuals = (
        forecast_day(hourly_views, last_day_start or 0, days, decay)
        .join(hourly_views, ["category_id", "hour_start"], "left")
        .withColumn("actual_views", F.coalesce("views", F.lit(0)))
        .select(
            "category_id", "hour_start", "actual_views", "forecast_views", "flat_views"
        )
    )
    forecasts = publish(with_actuals, f"{output}/forecasts")

    def sum_squared_errors(prefix: str) -> Column:
        return F.sum((F.col(f"{prefix}_views") - F.col("actual_views")) ** 2).alias(
            f"{prefix}_squared_error"
        )

    publish(
        forecasts.agg(sum_squared_errors("forecast"), sum_squared_errors("flat")),
        f"{output}/quality",
    )
    return forecasts.drop("flat_views")
