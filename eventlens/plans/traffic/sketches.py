"""Approximate traffic metrics from bounded-size sketches and Bloom filters."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import HOUR, floor_to, utc_date
from eventlens.operators.bloom import WORD_COLUMNS, BloomLayout
from eventlens.operators.salting import group_by_salted, salted_join
from eventlens.operators.union import union_all
from eventlens.plans.activity import views
from eventlens.storage.scratch import materialize_measured
from eventlens.storage.tables import Table

_BLOCK_KEYS = ["generation", "block"]


def store_visitor_sketches(
    behavior_log: DataFrame, output: str, *, precision: int = 14
) -> DataFrame:
    """Upsert a HyperLogLog sketch per hour and category, and return the rollup of all stored sketches.

    An hour may span several batches, since each stores its own sketches, but batches must not overlap. The upsert
    key includes a digest of the sketch's input rows, so reloading the same batch is idempotent.
    """
    digest = F.bit_xor(F.xxhash64("seq", "user_id", "event_time")).alias("load")
    sketches = (
        views(behavior_log, "user_id", "category_id")
        .groupBy(floor_to("event_time", HOUR).alias("hour_start"), "category_id")
        .agg(
            digest,
            F.count("*").alias("views"),
            F.hll_sketch_agg("user_id", precision).alias("visitors"),
        )
    )
    table = Table(behavior_log.sparkSession, output)
    table.upsert(sketches, ["hour_start", "category_id", "load"])
    return roll_up_sketches(table.read())


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Aggregate views and estimated unique visitors per category and day, per category, per day and overall."""
    grain = F.get(
        F.lit(["category_day", "category", "day", "total"]), F.grouping_id().cast("int")
    )
    estimate = F.hll_sketch_estimate(
        F.hll_union_agg("visitors", allowDifferentLgConfigK=True)
    )
    return (
        sketches.withColumn("view_day", utc_date("hour_start"))
        .cube("category_id", "view_day")
        .agg(
            grain.alias("grain"),
            F.sum("views").alias("views"),
            estimate.alias("visitors_estimate"),
        )
        .select("grain", "category_id", "view_day", "views", "visitors_estimate")
    )


def flag_returning_visitors(
    behavior_log: DataFrame, output: str, *, capacity: int | None = None
) -> DataFrame:
    """Add the log's visitors to the scalable Bloom filter at ``output`` and flag those seen on an earlier day.

    There are no false negatives, and the false positive rate is at most about 0.3%. The filter is initially sized
    for ``capacity`` visitors, by default twice the number in the first batch, and adds a generation whenever a
    batch would exceed its capacity. For each day, the table stores the blocks updated that day with their
    cumulative bits.
    """
    daily_visitors = (
        views(behavior_log, "user_id")
        .select(utc_date("event_time").alias("view_day"), "user_id")
        .distinct()
    )
    daily_visitors, user_count = materialize_measured(
        daily_visitors, F.approx_count_distinct("user_id")
    )
    table = Table(behavior_log.sparkSession, output)
    block_counts = tuple(table.note().get("blocks", ()))
    layout = (
        BloomLayout(block_counts)
        if block_counts
        else BloomLayout().grown(capacity or 2 * user_count)
    )
    while (
        _count_set_bits(
            merged_blocks := _merge_visits(table, daily_visitors, layout), layout.newest
        )
        > layout.most_bits
    ):
        layout = layout.grown(2 * user_count)
    table.replace(merged_blocks, note={"blocks": layout.blocks})

    probes = daily_visitors.select(
        "*", F.posexplode(layout.places("user_id")).alias(*_BLOCK_KEYS)
    )
    # Every visitor probes even the small, old generations, so deduplicate by block and day to avoid a skewed sort.
    prior_days_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy(F.unix_date("view_day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    probed_blocks = probes.select(
        "view_day", *_BLOCK_KEYS, F.lit(True).alias("asked")
    ).distinct()
    prior_blocks = union_all(probed_blocks, table.read()).withColumns(
        {word: F.bit_or(word).over(prior_days_window) for word in WORD_COLUMNS}
    )
    grouped_probes = salted_join(
        probes, prior_blocks.filter("asked"), ["view_day", *_BLOCK_KEYS]
    ).groupBy("view_day", "user_id")
    return grouped_probes.agg(
        F.bool_or(layout.contains("user_id")).alias("seen_before")
    )


def _merge_visits(
    table: Table, daily_visitors: DataFrame, layout: BloomLayout
) -> DataFrame:
    """Return the stored Bloom filter blocks with the visitors added to the latest generation."""
    block_columns = F.lit(layout.newest).alias("generation"), layout.places("user_id")[
        layout.newest
    ].alias("block")
    block_updates = (
        daily_visitors.select("*", *block_columns)
        .withColumns(layout.bits("user_id"))
        .drop("user_id")
    )
    cumulative_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("view_day")
    return (
        block_updates.unionByName(table.read(empty_like=block_updates))
        .groupBy("view_day", *_BLOCK_KEYS)
        .agg(*(F.bit_or(word).alias(word) for word in WORD_COLUMNS))
        .withColumns(
            {word: F.bit_or(word).over(cumulative_window) for word in WORD_COLUMNS}
        )
    )


def _count_set_bits(blocks: DataFrame, generation: int) -> int:
    grouped_by_block = blocks.filter(F.col("generation") == generation).groupBy("block")
    return (
        grouped_by_block.agg(F.max(sum(map(F.bit_count, WORD_COLUMNS))).alias("bits"))
        .agg(F.sum("bits"))
        .first()[0]
        or 0
    )


def approx_hot_items(
    behavior_log: DataFrame, *, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find items with at least ``share`` of a day's views, using one frequent-items sketch per day.

    No item below ``share - tolerance`` is reported, and the estimation error is under ``tolerance / 2`` of daily views.
    """
    if not 0 < tolerance < share:
        raise ValueError("the tolerance must be positive and below the share")
    # The error of a sketch that tracks m items is less than 3.5 / m of its input row count.
    max_items_tracked = math.ceil(7 / tolerance)
    top_k = min(math.ceil(1 / (share - tolerance)), max_items_tracked)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("item_id"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(top_k)
    )
    return (
        group_by_salted(
            views(behavior_log, "item_id"), utc_date("event_time").alias("view_day")
        )
        .agg(F.count("*").alias("views"), sketch.alias("sketch"))
        .groupBy("view_day")
        .agg(F.sum("views").alias("day_views"), frequent_items.alias("frequent"))
        .select(
            "view_day",
            "day_views",
            F.inline("frequent").alias("item_id", "views_estimate"),
        )
        .filter(F.col("views_estimate") >= F.col("day_views") * (share - tolerance / 2))
        .select("view_day", "item_id", "day_views", "views_estimate")
    )
