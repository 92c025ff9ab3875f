"""Counts over event-time windows ``[start, end)`` that start at multiples of their slide.

``F.window`` duplicates a row for every window that contains it: 720 times for a one-hour window with a
five-second slide. In batch mode, these operators instead represent a row as an *interval*, the indices
(``start / slide``) of the ``first`` and ``last`` window that contain it, and aggregate intervals per block.
A *block* has as many windows as the longest interval, so a row is copied at most twice. A *span* consists of
many consecutive blocks. Few intervals cross a span boundary, so partitioning by span duplicates very few rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import epoch_seconds, floor_div, floor_to
from eventlens.operators.salting import split_hot_keys
from eventlens.session import get_shuffle_partitions, estimate_source_bytes

_MAX_COLUMNS = 24
_BLOCKS_PER_SPAN = 24
_UNFOLDED_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class Sliding:
    """Windows of ``size`` seconds, starting every ``slide`` seconds."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if self.size <= 0 or self.slide <= 0:
            raise ValueError("window size and slide must be positive")

    @property
    def pane(self) -> int:
        """The pane size in seconds: the longest duration that divides both the size and the slide."""
        return math.gcd(self.size, self.slide)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain the same timestamp."""
        return -(-self.size // self.slide)

    def first_holding(self, seconds: Column) -> Column:
        return floor_div(seconds - self.size, self.slide) + 1

    def last_holding(self, seconds: Column) -> Column:
        return floor_div(seconds, self.slide)

    def end_of(self, number: Column) -> Column:
        return number * self.slide + self.size

    def last_ended_by(self, timestamp: int) -> int:
        return (timestamp - self.size) // self.slide


def with_event_timestamp(
    events: DataFrame, time: str = "event_time", lateness: int | None = None
) -> DataFrame:
    """Drop rows with a null ``time`` and add it as timestamp ``ts``, with a watermark if ``lateness`` is given."""
    timestamped = events.filter(all_not_null(time)).withColumn(
        "ts", F.timestamp_seconds(epoch_seconds(events, time))
    )
    return (
        timestamped
        if lateness is None
        else timestamped.withWatermark("ts", f"{lateness} seconds")
    )


def tumbling_counts(
    events: DataFrame,
    size: int,
    keys: Sequence[str] = (),
    *,
    time: str = "event_time",
    lateness: int | None = None,
) -> DataFrame:
    """Count rows per tumbling window and key, on a batch or streaming DataFrame.

    Returns ``window_start``, ``window_end`` (epoch seconds), the keys and ``event_count``. On a
    stream, ``lateness`` sets the watermark that append mode requires.
    """
    timestamped = with_event_timestamp(events, time, lateness)
    counts = timestamped.groupBy(F.window("ts", f"{size} seconds"), *keys).agg(
        F.count("*").alias("event_count")
    )
    return _with_window_bounds(counts, keys)


def sliding_counts(
    events: DataFrame,
    windows: Sliding,
    keys: Sequence[str] = (),
    *,
    time: str = "event_time",
    lateness: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Count rows like `tumbling_counts`, but over sliding windows. The slide need not divide the size.

    In batch mode, ``spread`` behaves as in `sum_by_window` with ``reread`` set, so materialize ``events``
    first if it is expensive to compute.
    """
    if events.isStreaming:
        return _stream_sliding_counts(
            with_event_timestamp(events, time, lateness),
            windows,
            keys,
            lateness is not None,
        )
    events, aliases = _with_key_aliases(events, keys)
    intervals = to_window_intervals(events, windows, aliases, time=time)
    totals = sum_by_window(
        intervals, windows, aliases, "event_count", spread=spread, reread=True
    )
    return totals.withColumnsRenamed(dict(zip(aliases, keys)))


def to_window_intervals(
    events: DataFrame,
    windows: Sliding,
    keys: Sequence[str],
    *,
    time: str = "event_time",
    weight: str | None = None,
) -> DataFrame:
    """Map each row with a non-null ``time`` to its window interval.

    ``weight`` names a column holding the number of events that each row represents.
    """
    seconds = epoch_seconds(events, time)
    return events.filter(all_not_null(time)).select(
        *keys,
        windows.first_holding(seconds).alias("first"),
        windows.last_holding(seconds).alias("last"),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    )


def sliding_count_distinct(
    events: DataFrame,
    member_col: str,
    windows: Sliding,
    keys: Sequence[str] = (),
    *,
    time: str = "event_time",
    spread: bool = False,
) -> DataFrame:
    """Return the exact distinct count of ``member_col`` per window and key, as ``members``.

    Each member's occurrences are converted to disjoint intervals, which can then be summed. ``spread`` behaves as in
    `sum_by_window`. It scans a large input up to four times so that rows of non-hot keys are shuffled only once.
    """
    if windows.size % windows.slide:
        raise ValueError("the slide must divide the window size")
    events, aliases = _with_key_aliases(events, keys)
    occurrences = events.filter(all_not_null(time, member_col)).select(
        *aliases,
        F.col(member_col).alias("member"),
        windows.first_holding(epoch_seconds(events, time)).alias("first"),
    )
    tasks = task_count(occurrences, windows, spread)

    def count_by_block(rows: DataFrame) -> DataFrame:
        return sum_by_window(
            _disjoint_intervals_by_block(rows, windows, aliases, tasks),
            windows,
            aliases,
            "members",
            spread=spread,
        )

    def count_by_span(rows: DataFrame) -> DataFrame:
        intervals = _disjoint_intervals_by_span(rows, windows, aliases, tasks)
        return sum_by_window(intervals, windows, [*aliases, "span"], "members").drop(
            "span"
        )

    if tasks > 1 and windows.overlap <= _MAX_COLUMNS:
        non_hot_rows, hot_rows = split_hot_keys(
            occurrences, aliases, _span_first_window(windows)
        )
        totals = count_by_span(non_hot_rows).unionByName(count_by_block(hot_rows))
    else:
        totals = count_by_block(occurrences)
    return totals.withColumnsRenamed(dict(zip(aliases, keys)))


def sum_by_window(
    intervals: DataFrame,
    windows: Sliding,
    keys: Sequence[str],
    output_col: str,
    ending: tuple[int, int] | None = None,
    *,
    spread: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Sum the ``weight`` of the intervals per window and key, as ``output_col``.

    With ``ending``, only windows with ``ending[0] < end <= ending[1]`` are computed. Set ``spread`` if the
    totals will be ranked or sorted: they are then aggregated and exploded in partitions of bounded size, at the cost
    of an extra shuffle for large inputs. Also set ``reread`` if the intervals are cheap to scan up to four times:
    with short blocks, only hot keys then go through that shuffle.
    """
    if ending:
        last_excluded, last_included = map(windows.last_ended_by, ending)
        intervals = intervals.withColumn(
            "first", F.greatest("first", F.lit(last_excluded + 1))
        )
        intervals = intervals.withColumn("last", F.least("last", F.lit(last_included)))
    tasks = task_count(intervals, windows, spread)
    if windows.overlap <= _MAX_COLUMNS:
        totals = _compute_pivoted_totals(intervals, windows, keys, tasks, reread)
    else:
        runs = _in_ranges(
            compute_run_length_totals(intervals, windows, keys, tasks),
            tasks,
            "first",
            *keys,
        )
        totals = runs.withColumn("number", F.explode(F.sequence("first", "last")))
    return totals.select(
        (F.col("number") * windows.slide).alias("window_start"),
        windows.end_of(F.col("number")).alias("window_end"),
        *keys,
        F.col("level").alias(output_col),
    )


def compute_run_length_totals(
    intervals: DataFrame, windows: Sliding, keys: Sequence[str], tasks: int = 1
) -> DataFrame:
    """Return run-length encoded totals: a key's windows ``first`` to ``last`` all have the total ``level``.

    This is a running sum over interval endpoints. It resets at each block boundary, where any interval
    that crosses the boundary is reopened, so each sort covers at most one block.
    ``tasks`` is the value returned by `task_count`.
    """
    block_size = windows.overlap
    first = F.col("first")
    last = F.col("last")
    weight = F.col("weight")
    last_block = floor_to(last, block_size)

    def make_delta(window_index: Column, change: Column) -> Column:
        return F.struct(window_index.alias("at"), change.alias("change"))

    deltas = F.array(
        make_delta(first, weight),
        make_delta(last_block, F.when(first < last_block, weight)),
        make_delta(last + 1, F.when(last + 1 < last_block + block_size, -weight)),
    )
    window_spec = Window.partitionBy(*keys, "block").orderBy("at")
    return (
        _merge_equal_intervals(intervals.filter(first <= last), keys, tasks)
        .select(*keys, F.inline(deltas))
        .filter(F.col("change").isNotNull())
        .withColumn("block", floor_to("at", block_size))
        # Use an explicit partition count: these few rows are exploded later and must not be coalesced into one task.
        .repartition(
            max(tasks, get_shuffle_partitions(intervals.sparkSession)), *keys, "block"
        )
        .select(
            *keys,
            F.col("at").alias("first"),
            (
                F.coalesce(F.lead("at").over(window_spec), F.col("block") + block_size)
                - 1
            ).alias("last"),
            F.sum("change")
            .over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
            .alias("level"),
        )
        .filter((F.col("level") > 0) & (first <= last))
    )


def task_count(rows: DataFrame, windows: Sliding, spread: bool) -> int:
    """Estimate the tasks needed for the exploded windows if ``spread`` is set. A result of 1 leaves partitioning to Spark."""
    return (
        estimate_source_bytes(rows) * windows.overlap // _UNFOLDED_BYTES_PER_TASK + 1
        if spread
        else 1
    )


def _disjoint_intervals_by_span(
    occurrences: DataFrame, windows: Sliding, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Return disjoint intervals per member, for keys whose occurrences in a ``span`` fit in one task.

    Each occurrence contributes only the windows that the previous one did not cover.
    """
    intervals = occurrences.withColumns(
        {"last": F.col("first") + windows.overlap - 1, "weight": F.lit(1)}
    )
    previous_last = F.lag("last").over(
        Window.partitionBy("member", *keys, "span").orderBy("first", "last")
    )
    return _partition_by_span(intervals, windows, keys, tasks).withColumn(
        "first", F.greatest("first", previous_last + 1)
    )


def _disjoint_intervals_by_block(
    occurrences: DataFrame, windows: Sliding, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Return disjoint intervals per member, regardless of key skew.

    Within a block of `Sliding.overlap` windows, a member is present in a prefix (carried over
    from earlier events) and a suffix. Two bounds per member and block are therefore enough, and they
    are partially aggregated before reaching a single task, however many events the member has.
    """
    block_size = windows.overlap
    first = F.col("first")
    block = floor_to(first, block_size)
    next_block = block + block_size
    presence = F.array(
        F.struct(
            block.alias("block"), (block - 1).alias("until"), first.alias("since")
        ),
        F.struct(
            next_block.alias("block"),
            (first + block_size - 1).alias("until"),
            (next_block + block_size).alias("since"),
        ),
    )
    member_bounds = _merge_presence_by_block(
        occurrences, [*keys, "member"], presence, tasks
    )
    intervals = F.array(
        F.struct(
            F.col("block").alias("first"),
            F.least("until", F.col("since") - 1).alias("last"),
        ),
        F.struct(
            F.col("since").alias("first"),
            (F.col("block") + block_size - 1).alias("last"),
        ),
    )
    return member_bounds.select(*keys, F.inline(intervals), F.lit(1).alias("weight"))


def _merge_presence_by_block(
    occurrences: DataFrame, keys: Sequence[str], presence: Column, tasks: int
) -> DataFrame:
    """Merge the ``presence`` bounds of all occurrences per key and block."""
    bounds = F.max("until").alias("until"), F.min("since").alias("since")
    if tasks == 1:
        return (
            occurrences.select(*keys, F.inline(presence))
            .groupBy(*keys, "block")
            .agg(*bounds)
        )
    # An explicit repartition has no map-side combine, so salt by input partition ID to pre-aggregate hot keys.
    salted = occurrences.withColumn("part", F.spark_partition_id()).repartition(
        tasks, *keys, "part"
    )
    salted = (
        salted.select(*keys, "part", F.inline(presence))
        .groupBy(*keys, "part", "block")
        .agg(*bounds)
    )
    return (
        salted.repartition(tasks, *keys, "block").groupBy(*keys, "block").agg(*bounds)
    )


def _with_key_aliases(
    events: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Alias the caller's key columns to avoid name collisions with internal columns."""
    aliases = {f"_key_{index}": F.col(key) for index, key in enumerate(keys)}
    return events.withColumns(aliases), list(aliases)


def _merge_equal_intervals(
    intervals: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Merge identical intervals, summing their weights.

    With multiple ``tasks``, only intervals from the same input partition are merged, so a hot key's rows
    are not all shuffled to one task.
    """
    group_cols = [*keys, "first", "last"]
    if tasks > 1:
        group_cols.append("part")
        intervals = intervals.withColumn("part", F.spark_partition_id()).repartition(
            tasks, *group_cols
        )
    return (
        intervals.groupBy(*group_cols)
        .agg(F.sum("weight").alias("weight"))
        .select(*keys, "first", "last", "weight")
    )


def _in_ranges(compact: DataFrame, tasks: int, *order: Column | str) -> DataFrame:
    """Range-partition rows before they are exploded to one row per window, if they need more than one task.

    Spark sizes tasks by compressed input bytes, which is a poor predictor of their output row count.
    Range partitions stay balanced under time skew and leave each task few windows to select its top rows from.
    """
    return compact.repartitionByRange(tasks, *order) if tasks > 1 else compact


def _span_first_window(windows: Sliding) -> Column:
    """Return the first window index of the span in which an interval starts."""
    return floor_to("first", windows.overlap * _BLOCKS_PER_SPAN)


def _partition_by_span(
    intervals: DataFrame, windows: Sliding, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Split intervals at ``span`` boundaries and repartition by span and key. Every interval must be non-empty.

    Downstream steps that group by at least the keys and ``span`` need no further shuffle.
    """
    span_size = windows.overlap * _BLOCKS_PER_SPAN
    span = _span_first_window(windows)
    span_start = F.col("span")
    segments = intervals.withColumn(
        "span", F.explode(F.sequence(span, "last", F.lit(span_size)))
    )
    segments = segments.withColumns(
        {
            "first": F.greatest("first", span_start),
            "last": F.least("last", span_start + span_size - 1),
        }
    )
    # A segment's span can be derived from its first window, so that column need not be shuffled.
    partitioned = _in_ranges(
        segments.drop("span"), _choose_partition_count(intervals, tasks), span, *keys
    )
    return partitioned.withColumn("span", span)


def _choose_partition_count(intervals: DataFrame, tasks: int) -> int:
    """Return twice ``tasks``, since unmerged intervals expand less evenly and may need sorting first.

    Above the bypass merge threshold, Spark buffers shuffle input in memory, so the result is capped
    at that threshold unless ``tasks`` already exceeds it.
    """
    bypass_threshold = int(
        intervals.sparkSession.conf.get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    return min(2 * tasks, bypass_threshold) if tasks <= bypass_threshold else 2 * tasks


def _compute_pivoted_totals(
    intervals: DataFrame,
    windows: Sliding,
    keys: Sequence[str],
    tasks: int,
    reread: bool,
) -> DataFrame:
    """Compute totals for short blocks without a sort, using one row per key and block with a sum column per window.

    A task keeps all its sums in memory, so with multiple ``tasks`` the input is range-partitioned before aggregation.
    """
    block_size = windows.overlap
    block = F.col("block")
    first_block = floor_to("first", block_size)
    sums = {
        f"_{offset}": F.expr(f"sum(if({offset} BETWEEN first AND last, weight, 0))")
        for offset in range(block_size)
    }
    intervals = intervals.filter(F.col("first") <= F.col("last")).select(
        *keys, "first", "last", "weight"
    )

    def sum_weights(rows: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            rows.withColumn(
                "block", F.explode(F.array(first_block, first_block + block_size))
            )
            .filter(block <= F.col("last"))
            .withColumns({bound: F.col(bound) - block for bound in ("first", "last")})
            .groupBy(*keys, *extra_keys, block)
            .agg(*(value.alias(name) for name, value in sums.items()))
            .select(*keys, block, F.posexplode(F.array(*sums)).alias("place", "level"))
            .filter(F.col("level") > 0)
            .withColumn("number", block + F.col("place"))
        )

    def sum_by_span(rows: DataFrame) -> DataFrame:
        return sum_weights(_partition_by_span(rows, windows, keys, tasks), "span")

    if tasks == 1:
        return sum_weights(intervals)
    if not reread:
        return sum_by_span(_merge_equal_intervals(intervals, keys, tasks))
    non_hot_rows, hot_rows = split_hot_keys(
        intervals, keys, _span_first_window(windows)
    )
    return sum_by_span(non_hot_rows).unionByName(
        sum_by_span(_merge_equal_intervals(hot_rows, keys, tasks))
    )


def _stream_sliding_counts(
    timestamped: DataFrame, windows: Sliding, keys: Sequence[str], has_watermark: bool
) -> DataFrame:
    """Count a stream per sliding window, pre-aggregating by pane if it has a watermark.

    Spark supports chained streaming aggregations only in append mode.
    """
    size = f"{windows.size} seconds"
    slide = f"{windows.slide} seconds"
    if not has_watermark:
        counts = timestamped.groupBy(F.window("ts", size, slide), *keys).agg(
            F.count("*").alias("event_count")
        )
        return _with_window_bounds(counts, keys)
    panes = timestamped.groupBy(
        F.window("ts", f"{windows.pane} seconds"), *keys
    ).count()
    counts = panes.groupBy(F.window("window", size, slide), *keys).agg(
        F.sum("count").alias("event_count")
    )
    return _with_window_bounds(counts, keys)


def _with_window_bounds(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    start = F.unix_seconds("window.start")
    end = F.unix_seconds("window.end")
    return counts.select(
        start.alias("window_start"), end.alias("window_end"), *keys, "event_count"
    )
