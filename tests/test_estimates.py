"""Check that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from eventlens.plans.marketing import channels
from eventlens.plans.traffic import sketches
from eventlens.plans.traffic.jobs import EstimatedVisitorsJob
from eventlens.sources.logs import BEHAVIOR
from eventlens.storage.tables import read_table
from tests import brute_force
from tests.support import to_multiset, make_log_df, read_table_rows

QUERIES = [
    "approx_unique_visitors",
    "visitor_sketch_rollup",
    "returning_visitor_filter",
    "approx_hot_items",
    "approx_payment_delay_quantiles",
    "approx_channel_overlap",
]


def page_views(data_dir, *required_columns):
    rows = (
        row
        for row in read_table_rows(data_dir, "behavior_log")
        if row["behavior"] == "pv"
    )
    rows = (
        row
        for row in rows
        if all(row[name] is not None for name in ("event_time", *required_columns))
    )
    return [
        row | {"day": date(1970, 1, 1) + timedelta(days=row["event_time"] // 86_400)}
        for row in rows
    ]


def generate_views(spark, count, **overrides):
    defaults = {
        "user_id": F.col("id"),
        "item_id": F.col("id"),
        "event_time": F.lit(0).cast("long"),
    }
    return spark.range(count).withColumns(
        defaults | {"category_id": F.lit(1), "behavior": F.lit("pv")} | overrides
    )


def assert_visitor_estimates(rows, users_by_group):
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        (*group, len(users)) for group, users in users_by_group.items()
    )
    for row in rows:
        exact_count = len(set(users_by_group[row[:-2]]))
        assert row.visitors_estimate >= 1
        assert abs(row.visitors_estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_hourly_visitor_estimates(rows_of, data_dir):
    users_by_group = defaultdict(list)
    for view in page_views(data_dir, "user_id"):
        users_by_group[((view["event_time"] // 3600 + 1) * 3_600_000,)].append(
            view["user_id"]
        )
    assert_visitor_estimates(rows_of("approx_unique_visitors"), users_by_group)


def test_hourly_visitor_estimate_at_high_cardinality(spark):
    (row,) = (
        EstimatedVisitorsJob()
        .backfill(generate_views(spark, 1_000_000))["counts"]
        .collect()
    )
    assert abs(row.visitors_estimate - 1_000_000) <= 50_000


def test_sketch_rollup(rows_of, data_dir):
    users_by_group = defaultdict(list)
    for view in page_views(data_dir, "user_id", "category_id"):
        category, day = view["category_id"], view["day"]
        daily_groups = [("category_day", category, day), ("day", None, day)]
        for group in [
            *daily_groups,
            ("category", category, None),
            ("total", None, None),
        ]:
            users_by_group[group].append(view["user_id"])
    assert_visitor_estimates(rows_of("visitor_sketch_rollup"), users_by_group)


def test_sketches_merge_across_batches(spark, tmp_path):
    for event_time in (0, 3600, 3600):
        batch_df = make_log_df(
            spark,
            BEHAVIOR,
            [(user, 1, 1, "pv", event_time) for user in (1, event_time)],
        )
        rollup = sketches.store_visitor_sketches(batch_df, str(tmp_path))
    assert to_multiset(rollup.filter("grain = 'total'")) == to_multiset(
        [("total", None, None, 4, 3)]
    )


def test_counts_all_views_when_hour_spans_batches(spark, tmp_path):
    log_df = make_log_df(
        spark, BEHAVIOR, [(user, 1, 1, "pv", 5) for user in (1, 2, 2, 3)]
    )
    for batch_filter in ("seq < 2", "seq >= 2", "seq < 2"):
        rollup = sketches.store_visitor_sketches(
            log_df.filter(batch_filter), str(tmp_path)
        )
    assert to_multiset(rollup.filter("grain = 'total'")) == to_multiset(
        [("total", None, None, 4, 3)]
    )


def test_visitor_filter_scales_with_batch_size(spark, tmp_path):
    known_count = 0
    for day, visitor_count in enumerate([10, 1_000, 1_200, 100_000]):
        batch_df = generate_views(spark, visitor_count, event_time=F.lit(day * 86_400))
        flagged_df = sketches.flag_returning_visitors(batch_df, str(tmp_path))
        flagged_counts = dict(
            flagged_df.groupBy(F.col("user_id") < known_count)
            .agg(F.count_if("seen_before"))
            .collect()
        )
        assert flagged_counts.get(True, 0) == known_count
        assert flagged_counts[False] <= 0.01 * (visitor_count - known_count) + 3
        known_count = visitor_count


def test_returning_visitors(rows_of, data_dir):
    visits = {
        (view["day"], view["user_id"]) for view in page_views(data_dir, "user_id")
    }
    first_day = {user: day for day, user in sorted(visits, reverse=True)}
    rows = rows_of("returning_visitor_filter")
    assert to_multiset(row[:2] for row in rows) == to_multiset(visits)
    assert all(row.seen_before for row in rows if row.view_day > first_day[row.user_id])
    assert not any(
        row.seen_before for row in rows if row.view_day == min(first_day.values())
    )
    assert (
        sum(row.seen_before for row in rows if row.view_day == first_day[row.user_id])
        <= 0.01 * len(first_day) + 3
    )


def test_filter_at_capacity_flags_returning_visitors_in_later_batch(spark, tmp_path):
    sketches.flag_returning_visitors(
        generate_views(spark, 100_000), str(tmp_path), capacity=100_000
    )
    flagged_df = sketches.flag_returning_visitors(
        generate_views(spark, 200_000, event_time=F.lit(86_400)), str(tmp_path)
    )
    flagged_counts = dict(
        flagged_df.groupBy(F.col("user_id") < 100_000)
        .agg(F.count_if("seen_before"))
        .collect()
    )
    assert flagged_counts[True] == 100_000
    assert flagged_counts[False] <= 200
    assert "user_id" not in read_table(spark, str(tmp_path)).columns


def test_approx_hot_items(rows_of, data_dir):
    views = page_views(data_dir, "item_id")
    day_counts = Counter(v["day"] for v in views)
    item_counts = Counter((v["day"], v["item_id"]) for v in views)
    rows = {row[:2]: row for row in rows_of("approx_hot_items")}
    assert rows.keys() >= {
        key for key, count in item_counts.items() if count >= 0.005 * day_counts[key[0]]
    }
    for key, row in rows.items():
        assert row.day_views == day_counts[row.view_day]
        assert item_counts[key] >= 0.004 * row.day_views
        assert abs(row.views_estimate - item_counts[key]) <= 0.001 * row.day_views


def test_approx_hot_items_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    item_id = F.when(bucket < 50, -1).when(bucket < 89, -2).otherwise(F.col("id"))
    (hot_item,) = sketches.approx_hot_items(
        generate_views(spark, 1_000_000, item_id=item_id)
    ).collect()
    assert hot_item.item_id == -1
    assert abs(hot_item.views_estimate - 5_000) <= 1_000


def test_payment_delay_quantiles(rows_of, data_dir):
    orders, receipts = (
        brute_force.group_events_by_key(read_table_rows(data_dir, name), "tx_id")
        for name in ("order_log", "receipt_log")
    )
    delays = defaultdict(list)
    for tx_id in (orders.keys() & receipts.keys()) - {""}:
        receipt = receipts[tx_id][0]
        delays[receipt["pay_channel"]].append(
            receipt["event_time"] - orders[tx_id][0]["event_time"]
        )
    rows = rows_of("approx_payment_delay_quantiles")
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (c, pct, len(d)) for c, d in delays.items() for pct in (50, 90, 99)
    )
    for channel, pct, count, delay in rows:
        sorted_delays = sorted(delays[channel])
        assert delay in sorted_delays
        assert bisect_left(sorted_delays, delay) <= (pct / 100 + 0.005) * count
        assert bisect_right(sorted_delays, delay) >= (pct / 100 - 0.005) * count


def test_channel_overlap(rows_of, data_dir):
    audience = defaultdict(set)
    for row in read_table_rows(data_dir, "marketing_log"):
        if (
            row["channel"] is not None
            and row["user_id"]
            and row["behavior"] != "UNINSTALL"
        ):
            audience[row["channel"]].add(row["user_id"])
    pairs = combinations(sorted(audience), 2)
    expected = [
        (a, b, len(audience[a] | audience[b]), len(audience[a] & audience[b]))
        for a, b in pairs
    ]
    assert to_multiset(rows_of("approx_channel_overlap")) == to_multiset(expected)


def test_channel_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def generate_clicks(channel, start, end):
        user_id = F.col("id").cast("string").alias("user_id")
        return spark.range(start, end).select(
            user_id, F.lit("CLICK").alias("behavior"), F.lit(channel).alias("channel")
        )

    log_df = generate_clicks("a", 0, 700_000).union(
        generate_clicks("b", 500_000, 1_000_000)
    )
    (pair,) = channels.approx_channel_overlap(log_df).collect()
    assert abs(pair.reach_estimate - 1_000_000) <= 30_000
    assert abs(pair.shared_estimate - 200_000) <= 30_000
