"""Per-row watermarks and late event detection, as seen by a consumer reading a log in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import floor_div
from eventlens.operators.scan import OrderedScan, greatest, least
from eventlens.operators.union import union_all
from eventlens.storage.scratch import materialize


def with_arrival_clock(
    log: DataFrame, time_col: str = "event_time", per: Sequence[str] = ()
) -> DataFrame:
    """Add ``clock``: the maximum ``time_col`` over rows with a smaller ``seq``, or null if there is none.

    A streaming watermark advances once per micro-batch, so the rows it drops depend on batch boundaries.
    This clock advances with every row, which makes lateness a property of the log itself.
    ``per`` lists the partition columns when one table holds several logs.
    """
    return OrderedScan(log, per, ["seq"]).preceding(clock=greatest(time_col)).rows


class ArrivalIndex:
    """An index of the first ``seq`` for each event time in a log, which fully determines its arrival clock.

    It has at most one row per second of the log's time range and supports clock lookups without
    shuffling the log itself.
    """

    def __init__(self, log: DataFrame):
        self._firsts = materialize(
            log.filter(all_not_null("event_time"))
            .groupBy("event_time")
            .agg(F.min("seq").alias("seq"))
        )

    def mark_overdue(
        self, df: DataFrame, period_seconds: int, grace_seconds: int = 0
    ) -> DataFrame:
        """Return the log rows that have an event time, with an ``overdue`` flag for late arrivals.

        A row is overdue if its arrival clock was at least ``grace_seconds`` past the end of its period.
        The clock is monotonic, so each period closes at a single ``seq``. Spark broadcasts the table of
        these cutoffs if its materialized size allows.
        """
        event_period = floor_div("event_time", period_seconds)
        oldest_open_period = floor_div(
            F.col("event_time") - grace_seconds, period_seconds
        )
        # An arrival closes all periods before ``oldest_open_period``. Emit its own period too, so the join finds a row.
        period_markers = F.stack(
            F.lit(2), oldest_open_period, "seq", event_period, F.lit(None)
        )
        periods_df = self._firsts.select(period_markers.alias("_period", "seq"))
        periods_df = materialize(
            periods_df.groupBy("_period").agg(F.min("seq").alias("seq"))
        )
        cutoffs_df = materialize(
            OrderedScan(periods_df, [], ["_period"])
            .following(_closed_by=least("seq"))
            .rows.drop("seq")
        )
        is_overdue = (
            (F.col("_closed_by") < F.col("seq")).eqNullSafe(True).alias("overdue")
        )
        return (
            df.withColumn("_period", event_period)
            .join(cutoffs_df, "_period")
            .select(*df.columns, is_overdue)
        )

    def with_clock(self, df: DataFrame) -> DataFrame:
        """Add ``clock``, as defined by `with_arrival_clock`, to a small subset of the log."""
        combined_df = materialize(
            union_all(df, self._firsts.withColumn("_tick", F.lit(True)))
        )
        clock_df = (
            OrderedScan(combined_df, [], ["seq", "_tick"])
            .preceding(clock=greatest("event_time"))
            .rows
        )
        return clock_df.filter(F.col("_tick").isNull()).drop("_tick")
