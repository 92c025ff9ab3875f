"""Running aggregates per key, with hot keys split across tasks to handle skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task. `OrderedScan` gives the same results
but first splits hot keys into contiguous slices of roughly equal size. The window runs per slice,
and the other slices' contributions come from a summary with one row per slice. The source is read
twice, once to choose slice boundaries and once for the single shuffle. Non-hot keys are not split.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventlens.functions import as_column
from eventlens.operators.ranking import top_n
from eventlens.session import get_shuffle_partitions

MAX_SLICES = 32_768
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16
_HOT_KEY_SLICES = 4
_SAMPLES_PER_LANE = 128
_OVERSAMPLING_FACTOR = 4
_SLICE, _HEAVY = "_slice", "_heavy"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over rows, with a function that merges the within-slice and cross-slice results."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    positional: bool = False
    looks_ahead: bool = False

    def along(self, value: Column, keys: list[str], order: list[str]) -> Column:
        """Aggregate ``value`` over the preceding rows, or the following rows if ``looks_ahead`` is set."""
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.looks_ahead else F.asc, order)
        )
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self, order: list[str]) -> Column:
        """Return an aggregate expression for a whole slice that does not require sorted input."""
        if not self.positional:
            return self.fold(self.value)
        nearest_by = F.min_by if self.looks_ahead else F.max_by
        return nearest_by(self.value, F.when(self.value.isNotNull(), F.struct(*order)))


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum, which is 0 for an empty frame."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def greatest(value: Column | str) -> RunningAggregate:
    """Return a running maximum, which is null for an empty frame."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def least(value: Column | str) -> RunningAggregate:
    """Return a running minimum, which is null for an empty frame."""
    return RunningAggregate(as_column(value), F.min, F.least)


def nearest(value: Column | str) -> RunningAggregate:
    """Return a running aggregate that takes the value from the nearest row where it is not null."""
    return RunningAggregate(
        as_column(value),
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        positional=True,
    )


class OrderedScan:
    """A scan over rows partitioned by ``keys`` and sorted by ``order``, which should be unique within a key.

    The constructor samples a bounded number of rows to choose slice boundaries. Results do not depend on
    those boundaries. Every input column may be shuffled, so drop unused columns first.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self._rows = rows
        self._is_cut = False
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        position = F.struct(key_hash.alias("key_hash"), *order)
        if boundaries := _choose_slice_boundaries(rows, position):
            self._is_cut = True
            is_hot_key = key_hash.isin(
                {boundary["key_hash"] for boundary in boundaries}
            )
            self._rows = _repartition_for_reuse(
                _with_slice(rows, F.when(is_hot_key, position), boundaries),
                [*keys, _SLICE],
            )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self._rows.drop(_SLICE, _HEAVY)

    def preceding(self, **columns: RunningAggregate) -> OrderedScan:
        """Add columns aggregated over the key's rows strictly before each row."""
        return self.around(columns, {})

    def following(self, **columns: RunningAggregate) -> OrderedScan:
        """Add columns aggregated over the key's rows strictly after each row."""
        return self.around({}, columns)

    def around(
        self,
        preceding: dict[str, RunningAggregate],
        following: dict[str, RunningAggregate],
    ) -> OrderedScan:
        """Add both preceding and following aggregates, using one shared slice summary."""
        aggregates = preceding | {
            name: replace(agg, looks_ahead=True) for name, agg in following.items()
        }
        partition_cols = [*self._keys, _SLICE] if self._is_cut else self._keys
        within_slice = {
            name: agg.along(agg.value, partition_cols, self._order)
            for name, agg in aggregates.items()
        }
        rows, cross_slice = self._rows.withColumns(within_slice), dict.fromkeys(
            aggregates, F.lit(None)
        )
        if self._is_cut:
            # Each boundary separates two slices of its key, so the broadcast has at most 2 * MAX_SLICES rows.
            summary = F.broadcast(self._from_other_slices(aggregates))
            rows = rows.join(
                summary, F.struct(*partition_cols) == F.col("_target"), "left"
            )
            cross_slice = {name: F.col("_far")[name] for name in aggregates}
        merged = {
            name: agg.merge(F.col(name), cross_slice[name])
            for name, agg in aggregates.items()
        }
        new_scan = copy.copy(self)
        new_scan._rows = rows.withColumns(merged).drop("_target", "_far")
        return new_scan

    def _from_other_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        slices = (
            self._rows.filter(_HEAVY)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    agg.of_slice(self._order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        cross_slice = F.struct(
            *(
                agg.along(F.col(name), self._keys, [_SLICE]).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return slices.select(
            F.struct(*self._keys, _SLICE).alias("_target"), cross_slice.alias("_far")
        )


def _choose_slice_boundaries(rows: DataFrame, position: Column) -> list[dict]:
    """Return at most `MAX_SLICES` evenly spaced positions within the hot keys, in ascending order."""
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SLICES
    )
    samples = _sample_positions(rows, position, num_slices * _SAMPLES_PER_SLICE)
    samples = samples.agg(F.sort_array(F.collect_list("position")).alias("probes"))
    hot_key_threshold = _HOT_KEY_SLICES * _SAMPLES_PER_SLICE

    def is_boundary(sample: Column, index: Column) -> Column:
        neighbor_hashes = (
            F.get("probes", index + offset).key_hash
            for offset in (-hot_key_threshold, hot_key_threshold)
        )
        return ((index + 1) % _SAMPLES_PER_SLICE == 0) & sample.key_hash.isin(
            *neighbor_hashes
        )

    return json.loads(
        samples.select(
            F.to_json(F.slice(F.filter("probes", is_boundary), 1, MAX_SLICES))
        ).first()[0]
    )


def _sample_positions(rows: DataFrame, position: Column, sample_size: int) -> DataFrame:
    """Sample the ``position`` of at most ``sample_size`` rows in one pass, without knowing the row count.

    Row ``i`` of partition ``p`` implies roughly ``i * p`` rows or more, so it remains a candidate only if its random
    value is low enough to be sampled from that many. The lowest values are selected per hash bucket (``lane``),
    so no single task processes all candidates.
    """
    row_id = F.col("number")
    estimated_min_rows = (F.shiftright(row_id, 33) + 1) * (
        row_id.bitwiseAND(2**33 - 1) + 1
    )
    randomized = rows.select(
        position.alias("position"), F.monotonically_increasing_id().alias("number")
    ).withColumns(
        {
            "draw": F.rand(seed=0),
            "lane": F.pmod(F.xxhash64(row_id), F.lit(sample_size // _SAMPLES_PER_LANE)),
        }
    )
    candidates = randomized.filter(
        F.col("draw") * estimated_min_rows < _OVERSAMPLING_FACTOR * sample_size
    )
    return top_n(candidates, ["lane"], ["draw"], _SAMPLES_PER_LANE, "place")


def _repartition_for_reuse(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Repartition by ``partition_cols`` so that the scan and its summaries can reuse one shuffle.

    Spark reuses an exchange only if it is identical for all consumers. Packing the other columns into a struct
    and unpacking them with a generator prevents column pruning and filter pushdown from differing per consumer.
    """
    packed = rows.select(
        *partition_cols, F.struct(*rows.drop(*partition_cols).columns).alias("_rest")
    ).repartition(*partition_cols)
    return packed.select(*partition_cols, F.inline(F.array("_rest"))).select(
        *rows.columns
    )


def _with_slice(rows: DataFrame, position: Column, boundaries: list[dict]) -> DataFrame:
    """Add each row's slice index: the number of boundaries at or before its position.

    Uses a binary search with one projection per level.
    """
    search_df = rows.select("*", position.alias("_position"), F.lit(0).alias("_passed"))
    boundaries_schema = ArrayType(search_df.schema["_position"].dataType)
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = F.from_json(
            F.lit(json.dumps(boundaries[2**level - 1 :: 2 ** (level + 1)])),
            boundaries_schema,
        )
        index_bit = F.when(
            F.get(pivots, F.col("_passed")) <= F.col("_position"), 1
        ).otherwise(0)
        search_df = search_df.withColumn("_passed", F.col("_passed") * 2 + index_bit)
    # The generator stops the optimizer from inlining the levels into one expression of exponential size.
    slice_index = F.explode(F.array("_passed")).alias(_SLICE)
    return search_df.select(
        *rows.columns, F.isnotnull("_position").alias(_HEAVY), slice_index
    )
