"""Incremental replay of out-of-order logs, with cost that scales with the micro-batch rather than the history.

A replay must not drop late rows, so a state store could never evict state. Instead, each micro-batch appends its
condensed rows to a journal table, reads back the history of the affected keys and periods, and runs the job's
transformation with and without the new rows. Only the delta is written. Boundary errors caused by reading partial
history are identical in both results, so they cancel out of the delta.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import DAY, HOUR, floor_div
from eventlens.storage.scratch import materialize
from eventlens.storage.tables import Table

_DAY, _PERIOD = "journal_day", "journal_period"
_EXPANSION_FACTOR = 4


@dataclass(frozen=True)
class RecomputeScope:
    """Defines which rows can contribute to the same result as a given row.

    Related rows share its ``keys`` and fall in a ``period`` within ``reach`` seconds of its ``time``. If ``period``
    is None, time is ignored. If ``chained`` is set, effects can propagate transitively through related rows.
    """

    keys: tuple[str, ...] = ()
    period: int | None = HOUR
    reach: int = 0
    chained: bool = False
    time: str = "event_time"


class Revision(NamedTuple):
    """The same subset of a table before and after a micro-batch. ``before`` is None if there is no prior state."""

    before: DataFrame | None
    after: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Revision":
        return Revision(
            None if self.before is None else transform(self.before),
            transform(self.after),
        )

    def net(self, delta_col: str) -> DataFrame:
        """Return the distinct rows whose occurrence count changed, with the signed difference in ``delta_col``."""
        signed_df = self.after.withColumn(delta_col, F.lit(1))
        if self.before is not None:
            signed_df = signed_df.unionByName(
                self.before.withColumn(delta_col, F.lit(-1))
            )
        return (
            signed_df.groupBy(*self.after.columns)
            .agg(F.sum(delta_col).alias(delta_col))
            .filter(F.col(delta_col) != 0)
        )


def extend(
    journal: Table, number: int, df: DataFrame, scope: RecomputeScope
) -> Revision:
    """Idempotently append ``df`` as commit ``number`` and return the rows in scope before and after the append."""
    columns = df.columns
    if scope.period is not None:
        df, journal.partition_by = df.withColumn(_DAY, floor_div(scope.time, DAY)), [
            _DAY
        ]
    journal.append(df, number)
    new_df = journal.read_commit(number).select(*columns)
    if not journal.exists(before=number):
        return Revision(None, new_df)
    related_df = _find_related_history(
        journal.read(before=number), new_df, scope
    ).select(*columns)
    return Revision(related_df, related_df.union(new_df))


def _find_related_history(
    history: DataFrame, new_df: DataFrame, scope: RecomputeScope
) -> DataFrame:
    if scope.period is None:
        # When IDs increase over time, a key range filter lets the scan skip most of the history.
        min_key, max_key = new_df.agg(
            F.min(scope.keys[0]), F.max(scope.keys[0])
        ).first()
        in_range_df = history.filter(F.col(scope.keys[0]).between(min_key, max_key))
        return materialize(in_range_df.join(new_df, list(scope.keys), "left_semi"))

    buckets = materialize(_get_affected_buckets(new_df, scope, scope.reach))
    margin = scope.period
    while True:
        related_df = materialize(_filter_to_buckets(history, buckets, scope))
        if not scope.chained:
            return related_df
        unvisited_buckets = materialize(
            _get_affected_buckets(related_df, scope, scope.reach).subtract(buckets)
        )
        if unvisited_buckets.isEmpty():
            return related_df
        frontier = unvisited_buckets.withColumn(
            scope.time, F.col(_PERIOD) * scope.period
        )
        buckets = materialize(
            buckets.union(_get_affected_buckets(frontier, scope, margin)).distinct()
        )
        margin = margin * _EXPANSION_FACTOR


def _explode_periods(
    start_time: Column, end_time: Column, period_seconds: int
) -> Column:
    return F.explode(
        F.sequence(
            floor_div(start_time, period_seconds), floor_div(end_time, period_seconds)
        )
    )


def _get_affected_buckets(
    df: DataFrame, scope: RecomputeScope, margin: int
) -> DataFrame:
    """Return the distinct (keys, period) buckets within ``margin`` seconds of the rows in ``df``."""
    time_col = F.col(scope.time)
    return df.select(
        *scope.keys,
        _explode_periods(time_col - margin, time_col + margin, scope.period).alias(
            _PERIOD
        )
    ).distinct()


def _filter_to_buckets(
    history: DataFrame, buckets: DataFrame, scope: RecomputeScope
) -> DataFrame:
    """Filter ``history`` to ``buckets``, pruning partitions by day. The distinct days are few enough to collect."""
    period_start = F.col(_PERIOD) * scope.period
    days = (
        buckets.select(
            _explode_periods(period_start, period_start + scope.period - 1, DAY)
        )
        .distinct()
        .collect()
    )
    pruned_df = history.filter(F.col(_DAY).isin([day for (day,) in days]))
    pruned_df = pruned_df.withColumn(_PERIOD, floor_div(scope.time, scope.period))
    return pruned_df.join(
        buckets,
        [pruned_df[name].eqNullSafe(buckets[name]) for name in buckets.columns],
        "left_semi",
    )
