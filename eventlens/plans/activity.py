"""Behavior constants and filters for the activity log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null

# Raw values of the log's behavior column. Matching is exact.
VIEW = "pv"
CART = "cart"
FAVOUR = "fav"
BUY = "buy"


def behavior_is(behavior: str) -> Column:
    return F.col("behavior") == behavior


def filter_by_behavior(
    behavior_log: DataFrame, behavior: str, *required_cols: str
) -> DataFrame:
    """Return rows matching ``behavior`` with non-null ``event_time`` and ``required_cols``."""
    return behavior_log.filter(
        behavior_is(behavior) & all_not_null("event_time", *required_cols)
    )


def views(behavior_log: DataFrame, *required_cols: str) -> DataFrame:
    """Return page views with non-null ``event_time`` and ``required_cols``."""
    return filter_by_behavior(behavior_log, VIEW, *required_cols)
