"""Fixed-duration spans triggered by events and never extended by later ones.

A key's first event opens a span lasting ``length`` more seconds, inclusive, and the first event after
that span opens the next. Unlike session windows, each span's start therefore depends on the previous start.

To resolve this dependency in parallel, time is partitioned into blocks. Each block first computes its last
span start for every possible overlap with an earlier span. A short sequential pass over a key's blocks
selects the actual overlaps, and then all blocks compute their starts in parallel. Array sizes are bounded
by the seconds per block or the blocks in the log's time range, regardless of a key's event count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import HOUR, floor_div, floor_to


def with_span_start(
    events: DataFrame, keys: Sequence[str], length: int, block_size: int = HOUR
) -> DataFrame:
    """Add the ``span_start`` of the span containing each event. Keys and ``event_time`` must not be null."""
    if length < 0:
        raise ValueError("the span length must not be negative")
    width = length + 1
    block_size = max(block_size, width)
    event_times = F.sort_array(F.collect_set("event_time")).alias("seconds")
    blocks = events.groupBy(
        *keys, floor_to("event_time", block_size).alias("block")
    ).agg(event_times)

    def append_if_new_span(starts: Column, event_time: Column) -> Column:
        return F.when(event_time < F.element_at(starts, -1) + width, starts).otherwise(
            F.array_append(starts, event_time)
        )

    start = F.col("span_start")
    spans = (
        blocks.join(
            _find_previous_span_starts(blocks, keys, width, block_size),
            [*keys, "block"],
            "left",
        )
        .withColumn(
            "span_start",
            F.explode(F.aggregate("seconds", F.array("inherited"), append_if_new_span)),
        )
        .filter(start >= F.col("block"))
        .withColumn(
            "_bucket",
            F.explode(
                F.sequence(floor_div(start, width), floor_div(start + length, width))
            ),
        )
    )
    return (
        events.withColumn("_bucket", floor_div("event_time", width))
        .join(spans.select(*keys, "_bucket", start), [*keys, "_bucket"])
        .filter(F.col("event_time").between(start, start + length))
        .select(*events.columns, start)
    )


def _find_previous_span_starts(
    blocks: DataFrame, keys: Sequence[str], width: int, block_size: int
) -> DataFrame:
    """Return the previous span's start for each block that an earlier span might overlap."""
    carryover_blocks = blocks.filter(
        F.element_at("seconds", -1) + width > F.col("block") + block_size
    )
    transition = F.struct(
        "block", _last_start_by_overlap(width, block_size).alias("outcomes")
    )
    transitions_by_key = carryover_blocks.groupBy(*keys).agg(
        F.sort_array(F.collect_list(transition)).alias("chain")
    )

    def append_last_start(last_starts: Column, transition: Column) -> Column:
        overlap = F.greatest(
            F.element_at(last_starts, -1) + width - transition["block"], F.lit(0)
        )
        return F.array_append(
            last_starts, F.get(transition["outcomes"], overlap.cast("int"))
        )

    last_starts = F.slice(
        F.aggregate("chain", F.array(F.lit(None).cast("long")), append_last_start),
        2,
        F.size("chain"),
    )
    pairs = F.arrays_zip(
        F.col("chain.block").alias("block"), last_starts.alias("inherited")
    )
    return transitions_by_key.select(*keys, F.inline(pairs)).withColumn(
        "block", F.col("block") + block_size
    )


def _last_start_by_overlap(width: int, block_size: int) -> Column:
    """Return a block's last span start for each overlap of 0 to ``width - 1`` seconds with an earlier span."""
    block_start = F.col("block")

    def backfill_gap(event_time: Column, index: Column) -> Column:
        return F.array_repeat(
            event_time,
            (
                event_time - F.coalesce(F.get("seconds", index - 1), block_start - 1)
            ).cast("int"),
        )

    def resolve_last_starts(next_event_lookup: Column) -> Column:
        def advance_start(start: Column, _: Column) -> Column:
            return F.coalesce(
                F.get(next_event_lookup, (start + width - block_start).cast("int")),
                start,
            )

        steps = F.sequence(F.lit(0), F.lit(block_size // width))
        return F.transform(
            F.sequence(block_start - width, block_start - 1),
            lambda start: F.aggregate(steps, start, advance_start),
        )

    # Map each second of the block to the first event at or after it. Pass it as an argument so it is evaluated only once.
    next_event_lookup = F.flatten(F.transform("seconds", backfill_gap))
    return F.transform(F.array(next_event_lookup), resolve_last_starts)[0]
