"""Test that large rankings shuffle most views only once while still distributing hot keys across tasks."""

import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

from eventlens.functions.epoch import DAY, HOUR
from eventlens.operators import salting, windows
from eventlens.plans import get_query_functions, get_sql_definitions
from eventlens.plans.items.jobs import HotItemsJob
from eventlens.plans.items.rankings import rank_items
from eventlens.sources.logs import BEHAVIOR
from eventlens.streaming.runner import run
from tests.support import (
    to_multiset,
    write_input_batch,
    frame,
    with_seq,
    sql,
    write_tables,
)

RANKINGS = ["hot_items_by_visitors", "hot_items_job", "hot_item_streaks"]
VIEWS = 20_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the bytes per task so that small logs, and their even smaller journals, use the large-input code path."""
    monkeypatch.setattr(windows, "_UNFOLDED_BYTES_PER_TASK", 2**19)


@pytest.fixture
def heavy_from_100_rows(monkeypatch):
    monkeypatch.setattr(salting, "_HEAVY_ROWS", 100)


@pytest.fixture
def fullest_ranges(monkeypatch):
    """Record the row count of the largest partition for each range repartition during the test."""
    max_sizes = []
    repartition_by_range = windows._in_ranges

    def repartition_spy(*args):
        partitioned = repartition_by_range(*args)
        max_sizes.append(
            partitioned.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        return partitioned

    monkeypatch.setattr(windows, "_in_ranges", repartition_spy)
    monkeypatch.setattr(windows, "_UNFOLDED_BYTES_PER_TASK", 2**16)
    return max_sizes


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    # Synthetic views: many items with a few views each, within six hours.
    rng = random.Random(1)
    times = (rng.randrange(9 * HOUR, 15 * HOUR) for _ in range(VIEWS))
    views = [
        (rng.randrange(500), rng.randrange(5_000), 0, "pv", time) for time in times
    ]
    return write_tables(
        tmp_path_factory.mktemp("tail"), {"behavior_log": with_seq(views)}
    )


@pytest.fixture(scope="module")
def rush_dir(tmp_path_factory):
    # Synthetic views, all in one second: many users viewing one item, one user reloading another, and a long tail.
    views = (
        [(user, 1) for user in range(9_000)]
        + [(7, 2)] * 9_000
        + [(7, item) for item in range(3, 2_003)]
    )
    views = [(user, item, 0, "pv", DAY) for user, item in views]
    return write_tables(
        tmp_path_factory.mktemp("rush"), {"behavior_log": with_seq(views)}
    )


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    # Synthetic views: nulls, duplicates and two hot items, with timestamps near span boundaries and before 1970.
    rng = random.Random(2)
    users = [None, *range(12)]
    items = [None] * 10 + [1] * 10 + list(range(2, 30))
    times = [
        None,
        *(
            day * DAY + offset
            for day in (-1, 0, 1)
            for offset in range(-2 * HOUR, HOUR, 150)
        ),
    ]
    views = [
        tuple(map(rng.choice, (users, items, [None, 0], ["pv"], times)))
        for _ in range(3_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        {"behavior_log": with_seq(views + views[:1_000])},
    )


def count_shuffled_rows(spark, name, data_dir):
    """Return the number of shuffle records a query writes, asserting that its result matches its SQL definition."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        assert to_multiset(get_query_functions()[name](spark, data_dir)) == to_multiset(
            sql(data_dir, get_sql_definitions()[name])
        )
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def aggregate_per_window(log, sliding, keys, agg_expr):
    """Compute ``agg_expr`` per window and key by expanding each row into all of its windows."""
    window = F.window(
        F.timestamp_seconds("event_time"),
        f"{sliding.size} seconds",
        f"{sliding.slide} seconds",
    )
    totals = log.groupBy(window, *keys).agg(agg_expr.alias("total")).filter("total > 0")
    return totals.select(
        F.unix_seconds("window.start"), F.unix_seconds("window.end"), *keys, "total"
    )


@pytest.mark.parametrize(("tasks", "widest"), [(50, 100), (120, 200), (300, 600)])
@pytest.mark.parametrize("name", ["hot_items_by_visitors", "hot_item_streaks"])
def test_extra_partitions_do_not_disable_bypass_merge_shuffle(
    spark, long_tail_dir, monkeypatch, capsys, name, tasks, widest
):
    monkeypatch.setattr(
        windows, "task_count", lambda rows, sliding, spread: tasks if spread else 1
    )
    get_query_functions()[name](spark, long_tail_dir).explain()
    assert (
        max(
            map(
                int,
                re.findall(
                    r"rangepartitioning\(.*, (\d+)\), ", capsys.readouterr().out
                ),
            )
        )
        == widest
    )


@pytest.mark.parametrize("mode", ["replay", "batch"])
def test_job_handles_nulls_and_duplicates_across_spans(
    spark, tmp_path, odd_dir, heavy_from_100_rows, monkeypatch, mode
):
    monkeypatch.setattr(windows, "_UNFOLDED_BYTES_PER_TASK", 2**16)
    job = HotItemsJob()
    log = BEHAVIOR.load(spark, odd_dir)
    rows = log.collect()
    for batch in (rows[::2], rows[1::2]):
        write_input_batch(tmp_path / "in", BEHAVIOR, batch)
        outputs = run(spark, job, [tmp_path / "in"], tmp_path / "out", mode=mode)
    counts = aggregate_per_window(
        log, job.windows, ["item_id"], F.count("item_id")
    ).toDF("start", "end", "item_id", "views")
    assert to_multiset(outputs["rankings"]) == to_multiset(
        rank_items(counts.withColumn("window_end_ms", F.col("end") * 1000), 3)
    )


@pytest.mark.parametrize("name", RANKINGS)
def test_ranking_is_empty_for_large_log_without_views(spark, tmp_path, name):
    # Synthetic purchases.
    data_dir = write_tables(
        tmp_path, {"behavior_log": with_seq((n, n, 0, "buy", n) for n in range(VIEWS))}
    )
    assert get_query_functions()[name](spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    ("size", "slide", "keys"),
    [
        (HOUR, 300, ["item_id"]),
        (HOUR, 300, ["category_id", "item_id"]),
        (HOUR, 300, []),
        (300, 300, ["item_id"]),
        (HOUR, 120, ["item_id"]),
    ],
)
def test_distinct_values_are_counted_once_across_spans(
    spark, odd_dir, heavy_from_100_rows, monkeypatch, size, slide, keys
):
    log = BEHAVIOR.load(spark, odd_dir)
    sliding = windows.Sliding(size, slide)
    monkeypatch.setattr(windows, "_UNFOLDED_BYTES_PER_TASK", 2**14 * sliding.overlap)
    assert windows.task_count(log, sliding, spread=True) > 1
    expected = aggregate_per_window(log, sliding, keys, F.count_distinct("user_id"))
    assert to_multiset(
        windows.sliding_count_distinct(log, "user_id", sliding, keys, spread=True)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("size", "slide", "keys"),
    [
        (HOUR, 300, ["item_id"]),
        (HOUR, 420, ["category_id", "item_id"]),
        (HOUR, 300, []),
        (300, 450, ["item_id"]),
    ],
)
def test_events_are_counted_once_across_spans(
    spark, odd_dir, heavy_from_100_rows, monkeypatch, size, slide, keys
):
    log = BEHAVIOR.load(spark, odd_dir)
    sliding = windows.Sliding(size, slide)
    monkeypatch.setattr(windows, "_UNFOLDED_BYTES_PER_TASK", 2**14 * sliding.overlap)
    assert windows.task_count(log, sliding, spread=True) > 1
    columns = ", ".join(["start", f"start + {size}", *keys])
    expected_sql = f"""
        SELECT {columns}, count(*) FROM behavior_log, range({-500 * slide}, {500 * slide}, {slide}) AS starts(start)
        WHERE start <= event_time AND event_time < start + {size} GROUP BY ALL
    """
    assert to_multiset(
        windows.sliding_counts(log, sliding, keys, spread=True)
    ) == to_multiset(sql(odd_dir, expected_sql))


def test_split_hot_keys_isolates_only_top_keys_and_preserves_all_rows(
    spark, heavy_from_100_rows, monkeypatch
):
    monkeypatch.setattr(salting, "_MOST_HEAVY_KEYS", 2)
    hot_rows = [(None, 0)] * 300 + [(1, 0)] * 200 + [(1, 1)]
    other_rows = [(2, 0)] * 150 + [(3, day) for day in range(400)]
    other_df, hot_df = salting.split_hot_keys(
        frame(spark, "key bigint, day bigint", hot_rows + other_rows),
        ["key"],
        F.col("day"),
    )
    assert (to_multiset(other_df), to_multiset(hot_df)) == (
        to_multiset(other_rows),
        to_multiset(hot_rows),
    )
