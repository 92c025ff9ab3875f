"""The general operators against plain loops, on rows with nulls, ties and a dominant key."""

import random
from collections import Counter, defaultdict
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators import asof, graph, graph_steps, paths, quota
from eventlens.operators.arrival import ArrivalIndex, with_arrival_clock
from eventlens.operators.pagerank import pagerank
from eventlens.operators.ranking import top_n
from eventlens.operators.salting import salted_join, with_group_totals
from eventlens.operators.scan import OrderedScan, greatest, least, nearest, total
from eventlens.operators.spans import with_span_start
from eventlens.operators.windows import (
    Sliding,
    sliding_counts,
    sliding_count_distinct,
    tumbling_counts,
)
from tests import brute_force
from tests.support import to_multiset, frame

SCHEMA = "seq bigint, key string, value bigint, event_time bigint"


def generate_rows(count, seed=0, times=range(-40, 200)):
    dice = random.Random(seed)
    keys = ["heavy"] * 6 + [None] * 3 + ["a", "b", "c"]
    values = [None] * 20 + list(range(-3, 4))
    arrivals = dice.sample(range(10**6), count)
    return [
        (seq, dice.choice(keys), dice.choice(values), dice.choice(times))
        for seq in arrivals
    ]


def largest_partition_fraction(rows):
    sizes = to_multiset(rows.checkpoint().select(F.spark_partition_id())).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("times", [range(100), [5]])
def test_scan_sees_all_rows_on_either_side(spark, keys, times):
    rows = sorted(generate_rows(1_500, times=times), key=lambda row: (row[3], row[0]))

    def folded(row, others):
        values = [
            other[2]
            for other in others
            if other[2] is not None and (not keys or other[1] == row[1])
        ]
        return (
            sum(values),
            max(values, default=None),
            min(values, default=None),
            next(iter(values), None),
        )

    def columns(prefix):
        return {
            f"{prefix}_{kind.__name__}": kind("value")
            for kind in (total, greatest, least, nearest)
        }

    scan = OrderedScan(frame(spark, SCHEMA, rows), keys, ["event_time", "seq"])
    scan = scan.around(columns("before"), columns("after"))
    expected = [
        (*row, *folded(row, reversed(rows[:at])), *folded(row, rows[at + 1 :]))
        for at, row in enumerate(rows)
    ]
    assert to_multiset(scan.rows) == to_multiset(expected)


def test_scan_spreads_a_key_whose_rows_share_one_second(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(200_000).select(
        "id", F.when(F.col("id") < 150_000, 0).otherwise(F.col("id")).alias("key")
    )
    scan = OrderedScan(rows.withColumn("time", F.lit(5)), ["key"], ["time", "id"])
    scanned = scan.preceding(place=total(F.lit(1))).rows
    assert largest_partition_fraction(scanned) < 0.3
    assert scanned.filter("place <> if(key = 0, id, 0)").isEmpty()


def test_group_totals_spread_a_heavy_group(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = spark.range(30_000).select(
        "id", F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("key")
    )
    sized = with_group_totals(rows, ["key"], size=F.count("*"))
    assert largest_partition_fraction(sized) < 0.3
    assert to_multiset(sized.groupBy("size").count()) == to_multiset(
        [(20_000, 20_000), (1, 10_000)]
    )


@pytest.mark.parametrize(
    ("how", "unmatched"), [("inner", []), ("left", [(None, 5_000)])]
)
def test_a_salted_join_spreads_a_heavy_key(spark, configure, how, unmatched):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = spark.range(30_000).select(
        "id", F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("key")
    )
    joined = salted_join(
        rows,
        spark.range(25_000).selectExpr("id AS key", "id = 0 AS is_heavy"),
        ["key"],
        how,
    )
    assert largest_partition_fraction(joined) < 0.3
    assert to_multiset(joined.groupBy("is_heavy").count()) == to_multiset(
        [(True, 20_000), (False, 5_000), *unmatched]
    )


def windows_containing(time, size, slide):
    return [
        (start, start + size)
        for start in range(time // slide * slide, time - size, -slide)
    ]


@pytest.mark.parametrize(
    ("size", "slide"), [(10, 10), (60, 5), (60, 7), (3, 10), (100, 2), (101, 3)]
)
def test_sliding_counts(spark, size, slide):
    rows = generate_rows(200)
    counts = Counter(
        (*window, key)
        for _, key, _, time in rows
        for window in windows_containing(time, size, slide)
    )
    actual = sliding_counts(
        frame(spark, SCHEMA, [*rows, (0, "a", 1, None)]), Sliding(size, slide), ["key"]
    )
    assert to_multiset(actual) == to_multiset(
        (*group, count) for group, count in counts.items()
    )


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (30, 5), (60, 2)])
def test_sliding_distinct(spark, size, slide):
    rows = generate_rows(400)
    known = [row for row in rows if row[2] is not None]
    present = {
        (*window, key, value)
        for _, key, value, time in known
        for window in windows_containing(time, size, slide)
    }
    counts = Counter(entry[:3] for entry in present)
    actual = sliding_count_distinct(
        frame(spark, SCHEMA, rows), "value", Sliding(size, slide), ["key"]
    )
    assert to_multiset(actual) == to_multiset(
        (*group, count) for group, count in counts.items()
    )


def test_keys_may_have_any_name(spark):
    events = frame(
        spark, "level string, first int, block int, at bigint", [("warn", 1, 2, 5)]
    )
    expected = to_multiset([(0, 10, "warn", 1, 1)])
    assert (
        to_multiset(
            sliding_counts(events, Sliding(10, 10), ["level", "first"], time="at")
        )
        == expected
    )
    assert (
        to_multiset(
            sliding_count_distinct(
                events, "block", Sliding(10, 10), ["level", "first"], time="at"
            )
        )
        == expected
    )


def test_counts_without_keys_are_overall_counts(spark):
    events = frame(spark, "event_time bigint", [(0,), (3599,), (3600,), (None,)])
    expected = to_multiset([(0, 3600, 2), (3600, 7200, 1)])
    assert (
        to_multiset(tumbling_counts(events, 3600))
        == to_multiset(sliding_counts(events, Sliding(3600, 3600)))
        == expected
    )


@pytest.mark.parametrize("pushdown_limit", ["1000", "1"])
def test_top_n(spark, configure, pushdown_limit):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", pushdown_limit)
    rows = generate_rows(500)
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append(row)
    expected = [
        (*row, place)
        for group in groups.values()
        for place, row in enumerate(group[:3], 1)
    ]
    assert to_multiset(
        top_n(frame(spark, SCHEMA, rows), ["key"], ["seq"], 3, "place")
    ) == to_multiset(expected)


def test_quota_marks_exactly_the_rows_that_do_not_pass(spark):
    events = frame(spark, SCHEMA, generate_rows(600))
    passed = quota.filter_within_quota(events, ["key"], 10)
    assert to_multiset(
        quota.mark_over_quota(events, ["key"], 10).filter("NOT blocked").drop("blocked")
    ) == to_multiset(passed)
    assert (
        to_multiset(quota.filter_within_quota(passed, ["key"], 10))
        == to_multiset(passed)
        != to_multiset(events)
    )


@pytest.mark.parametrize("gap", [(0, 2), (-3, 5), (-4, -2)])
def test_joins_in_time(spark, gap):
    left = generate_rows(300, seed=1)
    right = sorted(generate_rows(300, seed=2), key=lambda row: (row[3], row[0]))
    close = {
        a[0]: [
            b[0]
            for b in right
            if a[1] and a[1] == b[1] and gap[0] <= b[3] - a[3] <= gap[1]
        ]
        for a in left
    }

    def matches(join):
        joined = join(
            frame(spark, SCHEMA, left), frame(spark, SCHEMA, right), ["key"], gap
        )
        return to_multiset(joined.select("seq", "match.seq"))

    assert matches(asof.next_match) == to_multiset(
        (seq, others[0] if others else None) for seq, others in close.items()
    )
    assert matches(asof.last_match) == to_multiset(
        (seq, others[-1] if others else None) for seq, others in close.items()
    )


@pytest.mark.parametrize(
    ("length", "block"), [(0, 5), (2, 5), (2, 9), (4, 23), (7, 1), (7, 3600)]
)
def test_spans_chain_across_blocks(spark, length, block):
    rows = [row for row in generate_rows(500) if row[1]]
    expected, open_since = [], {}
    for key, time in sorted((row[1], row[3]) for row in rows):
        if key not in open_since or time > open_since[key] + length:
            open_since[key] = time
        expected.append((key, time, open_since[key]))
    spans = with_span_start(frame(spark, SCHEMA, rows), ["key"], length, block)
    assert to_multiset(spans.select("key", "event_time", "span_start")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("grace", [0, 3, 25])
def test_arrival_clock(spark, grace):
    dice = random.Random(grace)
    times = [
        None if seq % 50 == 0 else seq - dice.choice([0, 0, 1, 5, 12, 40])
        for seq in range(300)
    ]
    clocks = [
        max((time for time in times[:seq] if time is not None), default=None)
        for seq in range(300)
    ]
    log = frame(spark, "seq bigint, event_time bigint", enumerate(times))
    expected = list(zip(range(300), times, clocks))
    assert to_multiset(with_arrival_clock(log)) == to_multiset(expected)
    assert to_multiset(
        ArrivalIndex(log).with_clock(log.filter("seq >= 200"))
    ) == to_multiset(expected[200:])
    overdue = [
        (s, t, c is not None and c >= t // 10 * 10 + 10 + grace)
        for s, t, c in expected
        if t is not None
    ]
    assert to_multiset(ArrivalIndex(log).mark_overdue(log, 10, grace)) == to_multiset(
        overdue
    )


def test_graphs_that_no_task_sees_whole(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    chain = random.Random(0).sample(range(-500, 500), 72)
    groups = [*zip(chain, chain[1:]), (2**63 - 1, -(2**63), 1_000), (2_000,)]
    rows = [
        (member, f"{number:03}")
        for number, group in enumerate(groups)
        for member in group
    ]
    memberships = frame(spark, "member bigint, group string", rows)
    linked = brute_force.build_adjacency(groups)
    assert to_multiset(graph.connected_components(memberships)) == to_multiset(
        brute_force.components(linked).items()
    )

    sources = [chain[0], chain[20], 3_000]
    labels = paths.find_nearest_sources(
        memberships, frame(spark, "member bigint", zip(sources))
    )
    expected = brute_force.nearest_sources(linked, sources)
    assert to_multiset(labels) == to_multiset(
        (member, *label) for member, label in expected.items()
    )


NODES = st.integers(-10, 30)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(NODES, min_size=2, max_size=2, unique=True), min_size=1))
def test_contracted_links_point_at_the_smallest_node(links):
    batch = pa.record_batch(
        {"high": list(map(max, links)), "low": list(map(min, links))}
    )
    contracted = pa.Table.from_batches(graph_steps.contract_links(iter([batch])))
    expected = brute_force.components(brute_force.build_adjacency(links))
    assert to_multiset(contracted) == to_multiset(
        link for link in expected.items() if link[0] != link[1]
    )


def assert_nearest_sources(spark, groups, sources):
    rows = [
        (member, str(number)) for number, group in enumerate(groups) for member in group
    ]
    memberships = frame(spark, "member bigint, group string", rows).repartition(3)
    labels = paths.find_nearest_sources(
        memberships, frame(spark, "member bigint", zip(sources))
    )
    expected = brute_force.nearest_sources(brute_force.build_adjacency(groups), sources)
    assert to_multiset(labels) == to_multiset(
        (member, *label) for member, label in expected.items()
    )


def test_a_chain_of_thousands_takes_few_iterations(spark):
    chain = random.Random(0).sample(range(10**6), 2_000)
    households = [
        (*pair, -place) if place % 3 else pair
        for place, pair in enumerate(zip(chain, chain[1:]))
    ]
    with mock.patch.object(
        paths, "materialize_measured", wraps=paths.materialize_measured
    ) as iteration:
        assert_nearest_sources(spark, households, [chain[0]])
    assert iteration.call_count < 20


def test_nearest_sources_among_rings_and_junctions(spark):
    dice = random.Random(0)
    rings = [
        (start + step, start + (step + 1) % 6)
        for start in (1_000, 2_000)
        for step in range(6)
    ]
    groups = [dice.sample(range(200), dice.choice([2, 2, 3])) for _ in range(130)]
    assert_nearest_sources(spark, groups + rings, [*range(5), 1_000, 9_999])


@pytest.mark.parametrize("broadcast_nodes", [0, 10])
def test_pagerank_with_and_without_broadcast(spark, monkeypatch, broadcast_nodes):
    monkeypatch.setattr("eventlens.operators.pagerank._LINKS_PER_TASK", 1)
    edges = frame(
        spark,
        "source bigint, target bigint, weight bigint",
        [(1, 2, 3), (1, 3, 1), (2, 3, 1)],
    )
    ranks = sorted(
        pagerank(
            edges, damping=0.5, iterations=2, broadcast_nodes=broadcast_nodes
        ).collect()
    )
    assert [row[:2] for row in ranks] == [(1, 0), (2, 3), (3, 2)]
    assert [row.score * 432 for row in ranks] == pytest.approx([103, 139, 190])


def test_nearest_sources_sends_no_table_through_the_driver(spark, configure):
    configure("spark.sql.maxBroadcastTableSize", "1b")
    assert_nearest_sources(spark, [*zip(range(12), range(1, 13)), (6, 20, 21)], [0, 21])


def test_pagerank_limits_the_broadcast_scores_of_all_iterations_together(
    spark, configure
):
    edges = frame(
        spark,
        "source bigint, target bigint, weight bigint",
        [(1, 2, 3), (1, 3, 1), (2, 3, 1)],
    )
    expected = sorted(
        pagerank(edges, damping=0.5, iterations=4, broadcast_nodes=12).collect()
    )
    configure("spark.sql.maxBroadcastTableSize", "1b")
    ranks = sorted(
        pagerank(edges, damping=0.5, iterations=4, broadcast_nodes=11).collect()
    )
    assert [row[:2] for row in ranks] == [row[:2] for row in expected]
    assert [row.score for row in ranks] == pytest.approx(
        [row.score for row in expected], rel=1e-12
    )
