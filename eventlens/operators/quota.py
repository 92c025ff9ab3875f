"""Daily quotas that limit the number of events per key and UTC day, applied in ``(event_time, seq)`` order.

Rows with a null event time are dropped. Rows with a null in any key column are exempt from the quota.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import DAY, floor_div
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import OrderedScan, total

_ORDER_COLUMNS = ["event_time", "seq"]


def first_of_day(events: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` events per key and day, with ``day`` (since the epoch) and a 1-based rank in ``place``."""
    return top_n(
        _with_day(events).filter(all_not_null(*keys)),
        [*keys, "day"],
        _ORDER_COLUMNS,
        n,
        "place",
    )


def filter_quota_exempt(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the events exempt from the quota: those with an event time and a null in any key column."""
    return events.filter(all_not_null("event_time") & ~all_not_null(*keys))


def filter_within_quota(
    events: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the events that are within the quota or exempt from it, unchanged."""
    return (
        first_of_day(events, keys, limit)
        .select(*events.columns)
        .unionByName(filter_quota_exempt(events, keys))
    )


def mark_over_quota(events: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return all events that have an event time, with a ``blocked`` flag for those that exceed the quota."""
    counted_df = (
        OrderedScan(_with_day(events), [*keys, "day"], _ORDER_COLUMNS)
        .preceding(earlier=total(F.lit(1)))
        .rows
    )
    return counted_df.select(
        *events.columns,
        (all_not_null(*keys) & (F.col("earlier") >= limit)).alias("blocked")
    )


def _with_day(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("event_time")).withColumn(
        "day", floor_div("event_time", DAY)
    )
