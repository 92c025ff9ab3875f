"""Test that rows per task stay bounded as the log grows, since each task sorts all the window counts it ranks."""

import random
import re

import pytest
from pyspark.sql import functions as F

from eventlens.operators import windows
from eventlens.operators.ranking import top_n
from eventlens.plans import get_query_functions
from eventlens.plans.items import rankings
from eventlens.sources.logs import BEHAVIOR
from eventlens.storage.scratch import materialize
from tests.support import to_multiset, with_seq, sql, write_tables

RANKINGS = [
    "hot_items_by_category",
    "hot_items_by_visitors",
    "hot_item_streaks",
    "hot_items",
    "hot_items_job",
    "hot_items_live_revisions",
    "hot_items_report",
]


@pytest.fixture
def fullest_tasks(monkeypatch):
    """Record the row count of the largest input partition for each ranking during the test."""
    max_sizes = []

    def top_n_spy(df, *args):
        max_sizes.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return top_n(df, *args)

    monkeypatch.setattr(rankings, "top_n", top_n_spy)
    monkeypatch.setattr(windows, "_UNFOLDED_BYTES_PER_TASK", 2**17)
    return max_sizes


def write_single_hour_views(data_dir, count):
    # Synthetic views, all within one hour and slightly out of order.
    rng = random.Random(count)
    times = (i * 3_500 // count + rng.randrange(30) for i in range(count))
    views = [
        (rng.randrange(50), rng.randrange(count), rng.randrange(3), "pv", 7_200 + time)
        for time in times
    ]
    return write_tables(data_dir, {"behavior_log": with_seq(views)})


def min_aggregation_partitions(plan):
    """Return the smallest partition count of any shuffle feeding a sum. A sum with no upstream shuffle counts as 1."""
    num_partitions, partition_counts = 1, []
    for line in reversed(plan.splitlines()):
        if shuffle := re.search(r"Exchange \w+\(.*, (\d+)\), ", line):
            num_partitions = int(shuffle[1])
        elif re.search(r"HashAggregate.*sum\(", line):
            partition_counts.append(num_partitions)
    return min(partition_counts)


def test_short_slide_windows_are_ranked_in_small_partitions(
    spark, tmp_path, fullest_tasks, few_partitions
):
    log = BEHAVIOR.load(spark, write_single_hour_views(tmp_path, 1_000))
    log_without_stats = spark.createDataFrame(log.rdd, log.schema)
    expected = to_multiset(rankings.hot_items_by_category(log_without_stats, slide=60))
    assert to_multiset(rankings.hot_items_by_category(log, slide=60)) == expected
    assert fullest_tasks[1] < fullest_tasks[0] / 2


def test_visitor_deduplication_partitions_scale_with_log_size(
    spark, tmp_path_factory, fullest_tasks, capsys
):
    min_partitions = []
    for count in (1_000, 5_000):
        rankings.hot_items_by_visitors(
            BEHAVIOR.load(
                spark, write_single_hour_views(tmp_path_factory.mktemp("log"), count)
            )
        ).explain()
        partition_counts = re.findall(
            r"hashpartitioning\([^)]*member[^)]*, (\d+)\)", capsys.readouterr().out
        )
        min_partitions.append(min(map(int, partition_counts)))
    assert min_partitions[1] > 3 * min_partitions[0]


@pytest.mark.parametrize("slide", [300, 60])
def test_view_aggregation_partitions_scale_with_log_size(
    spark, tmp_path_factory, monkeypatch, capsys, slide
):
    monkeypatch.setattr(windows, "_UNFOLDED_BYTES_PER_TASK", 2**17)
    min_partitions = []
    for count in (1_000, 5_000):
        log = BEHAVIOR.load(
            spark, write_single_hour_views(tmp_path_factory.mktemp("log"), count)
        )
        rankings.hot_items(log, slide=slide).explain()
        min_partitions.append(min_aggregation_partitions(capsys.readouterr().out))
    assert min_partitions[1] > 3 * min_partitions[0]


@pytest.mark.parametrize("slide", [300, 420, 60])
def test_spread_merges_partial_counts_for_hot_and_null_keys(
    spark, tmp_path, monkeypatch, slide
):
    monkeypatch.setattr(windows, "_UNFOLDED_BYTES_PER_TASK", 2**15)
    # Synthetic views, most of which share the same item and timestamp.
    views = [(1, 7, 0, "pv", 7_200)] * 900 + [
        (1, time % 9 or None, 0, "pv", time) for time in range(0, 9_000, 100)
    ]
    log = BEHAVIOR.load(
        spark, write_tables(tmp_path, {"behavior_log": with_seq(views)})
    ).repartition(4)
    sliding = windows.Sliding(3_600, slide)
    assert windows.task_count(log, sliding, spread=True) > 1
    expected = log.groupBy(
        F.window(F.timestamp_seconds("event_time"), "1 hour", f"{slide} seconds"),
        "item_id",
    ).count()
    expected = expected.select(
        F.unix_seconds("window.start"), F.unix_seconds("window.end"), "item_id", "count"
    )
    assert to_multiset(
        windows.sliding_counts(log, sliding, ["item_id"], spread=True)
    ) == to_multiset(expected)


def test_report_aggregation_partitions_scale_with_log_size(
    spark, tmp_path_factory, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(rankings, "materialize", explain_and_materialize)
    monkeypatch.setattr(windows, "_UNFOLDED_BYTES_PER_TASK", 2**17)
    min_partitions = []
    for count in (1_000, 5_000):
        get_query_functions()["hot_items_report"](
            spark, write_single_hour_views(tmp_path_factory.mktemp("log"), count)
        )
        min_partitions.append(min_aggregation_partitions(capsys.readouterr().out))
    assert min_partitions[1] > 3 * min_partitions[0]
