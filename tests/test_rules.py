"""Boundary tests for each business rule. Times are seconds since midnight UTC."""

import pytest

from eventlens.plans.ads import screening
from eventlens.plans.ads.peaks import peak_click_hour_by_ad
from eventlens.plans.items import lateness, rankings
from eventlens.plans.logins import patterns
from eventlens.plans.marketing.jobs import MarketingTotalJob
from eventlens.plans.orders import status
from eventlens.plans.payments import matching
from eventlens.plans.shopping import journeys
from eventlens.plans.traffic import visitors
from eventlens.plans.traffic.jobs import BitmapVisitorsJob
from eventlens.sources.logs import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
)
from tests.support import to_multiset, make_log_df


def view(event_time, item=1, user=1):
    return user, item, 1, "pv", event_time


def make_login_events(spark, event_spec):
    """Build one user's login log from tokens like ``f3``: a type (``f`` fail, ``s`` success, ``n`` null) and a time."""
    event_types = {"f": "fail", "s": "success", "n": None}
    return make_log_df(
        spark,
        LOGINS,
        [
            (1, "a", event_types[token[0]], int(token[1:]))
            for token in event_spec.split()
        ],
    )


def test_ranking_breaks_ties_by_lowest_item_id(spark):
    ranked_df = rankings.hot_items(
        make_log_df(spark, BEHAVIOR, [view(0, item) for item in (9, 3, 9, 2, 1)])
    )
    expected_ranks = [(1, 9, 2), (2, 1, 1), (3, 2, 1)]
    assert to_multiset(ranked_df) == to_multiset(
        (end * 1000, *row) for end in range(300, 3601, 300) for row in expected_ranks
    )


def test_report_text_is_written_in_time_order(spark, tmp_path):
    log_df = make_log_df(
        spark, BEHAVIOR, [view(300, 5), view(0, 42), view(0, 42), view(0, -1)]
    )
    rankings.write_hot_items_report(log_df, str(tmp_path / "report"), size=300)
    assert "".join(
        path.read_text() for path in sorted(tmp_path.glob("report/part-*"))
    ) == (
        "Time: 1970-01-01 00:05:00\nNo1: item=42 views=2\nNo2: item=-1 views=1\n\n"
        "Time: 1970-01-01 00:10:00\nNo1: item=5 views=1\n\n"
    )


def test_late_view_revises_ranking_only_within_allowed_lateness(spark):
    events = [
        view(3500, 1),
        view(3500, 2),
        view(3630, 3),
        view(3590, 2),
        view(3660, 3),
        view(3590, 1),
    ]
    revisions_df = lateness.ranking_revisions(
        make_log_df(spark, BEHAVIOR, events), top=1
    )
    assert to_multiset(
        revisions_df.filter("window_end_ms = 3600000").drop("window_end_ms")
    ) == to_multiset([(1, 3_600_000, 1, 1, 1), (2, 3_630_000, 1, 2, 2)])


def test_running_unique_visitors_follow_arrival_order(spark):
    log_df = make_log_df(
        spark, BEHAVIOR, [view(9, user=1), view(5, user=1), view(0, user=2)]
    )
    assert to_multiset(
        visitors.running_unique_visitors(log_df).drop("window_end_ms")
    ) == to_multiset([(0, 1), (1, 1), (2, 2)])


def test_users_with_colliding_bitmap_offsets_count_once(spark):
    log_df = make_log_df(spark, BEHAVIOR, [view(0, user=0), view(0, user=13)])
    assert to_multiset(
        BitmapVisitorsJob(size_log2=4).backfill(log_df)["counts"]
    ) == to_multiset([(3_600_000, 1)])


def test_gap_of_exactly_30_minutes_does_not_end_session(spark):
    log_df = make_log_df(spark, BEHAVIOR, [view(10), view(1810), view(3611)])
    assert to_multiset(journeys.visitor_sessions(log_df)) == to_multiset(
        [(1, 10, 1810, 2, 2, 0), (1, 3611, 3611, 1, 1, 0)]
    )


def test_marketing_event_counts_in_720_windows_and_uninstalls_are_excluded(spark):
    log_df = make_log_df(
        spark,
        MARKETING,
        [("u", "CLICK", "store", 0), ("u", "UNINSTALL", "store", 1000)],
    )
    assert to_multiset(
        MarketingTotalJob().backfill(log_df)["counts"].select("event_count")
    ) == to_multiset([(1,)] * 720)


def test_click_limit_resets_at_midnight(spark):
    log_df = make_log_df(
        spark,
        AD_CLICKS,
        [(1, 1, "north", "port", time) for time in (4, 3, 2, 1, 86_400)],
    )
    assert to_multiset(
        screening.screened_clicks(log_df, limit=2).select("event_time")
    ) == to_multiset([(1,), (2,), (86_400,)])
    assert to_multiset(
        screening.click_warnings(log_df, limit=2).select("event_time")
    ) == to_multiset([(3,)])
    assert to_multiset(
        screening.click_warnings(log_df, limit=2, grace=1).select("event_time")
    ) == to_multiset([(4,)])


def test_peak_click_hour_breaks_ties_by_earliest_window(spark):
    log_df = make_log_df(
        spark, AD_CLICKS, [(None, 1, "north", "port", 7), (5, 1, "north", "port", 3607)]
    )
    assert to_multiset(peak_click_hour_by_ad(log_df)) == to_multiset([(1, 2, 1, 10, 0)])


@pytest.mark.parametrize(
    ("story", "bursts"),
    [
        ("f0 f1 f2 f3 f4", [(0, 2, 3), (3, 4, 2)]),
        ("f0 f1 s2", []),
        ("f0 f1 s3", [(0, 1, 2)]),
        ("f0 n1 f10 f11", [(10, 11, 2)]),
        ("f0 f1 s1 f1 f3", [(1, 3, 2)]),
    ],
)
def test_failure_bursts(spark, story, bursts):
    assert to_multiset(
        patterns.find_failure_bursts(make_login_events(spark, story), 2, 2).drop(
            "user_id"
        )
    ) == to_multiset(bursts)


@pytest.mark.parametrize(
    ("story", "pairs"),
    [("f0 f1 f2 f4", [(0, 1), (1, 2)]), ("f0 s0 f0", []), ("f0 n0 f0", [])],
)
def test_failure_pairs(spark, story, pairs):
    assert to_multiset(
        patterns.failure_pairs(make_login_events(spark, story)).drop(
            "first_seq", "user_id"
        )
    ) == to_multiset(pairs)


@pytest.mark.parametrize(
    ("story", "alerts"), [("f0 f1 f2 f3 s61", [(3, 1)]), ("f1 f2 n3 f4 s5", [])]
)
def test_success_after_failures(spark, story, alerts):
    alerts_df = patterns.find_successes_after_failures(make_login_events(spark, story))
    assert to_multiset(alerts_df.select("failures", "first_fail_time")) == to_multiset(
        alerts
    )


def test_payment_deadline_is_exclusive(spark):
    payments = [
        (1, "pay", "t", 0),
        (2, "pay", "t", 899),
        (3, "pay", "t", 900),
        (5, "pay", "t", 7),
    ]
    log_df = make_log_df(
        spark,
        ORDERS,
        payments + [(order_id, "create", "", 0) for order_id in (1, 2, 3, 4)],
    )
    created_orders_df = status.creates_with_pay(log_df).select("order_id", "pay_time")
    assert to_multiset(created_orders_df) == to_multiset(
        [(1, 0), (2, 899), (3, None), (4, None)]
    )
    assert to_multiset(
        status.with_status(status.aggregate_order_times(log_df), 900).select(
            "order_id", "status"
        )
    ) == to_multiset(
        [
            (1, "paid"),
            (2, "paid"),
            (3, "paid_late"),
            (4, "timed_out"),
            (5, "pay_without_create"),
        ]
    )


@pytest.mark.parametrize(
    ("received", "outcomes"),
    [
        (
            [96, 106],
            [
                ("unmatched_receipt", 96),
                ("unmatched_payment", None),
                ("unmatched_receipt", 106),
            ],
        ),
        (
            [96, 97, 105],
            [("replaced", 96), ("matched", 97), ("unmatched_receipt", 105)],
        ),
        ([105, 105], [("matched", 105), ("unmatched_receipt", 105)]),
    ],
)
def test_payment_matches_one_receipt_from_three_seconds_before_to_five_after(
    spark, received, outcomes
):
    orders_df = make_log_df(
        spark, ORDERS, [(1, "refund", tx_id, 100) for tx_id in ("t", "", None)]
    )
    receipts_df = make_log_df(
        spark,
        RECEIPTS,
        [("", "card", 100)] * 2 + [("t", "card", time) for time in received],
    )
    reconciled_df = matching.reconcile(
        matching.union_payments_and_receipts(orders_df, receipts_df), (3, 5)
    ).select("status", "receipt_time")
    assert to_multiset(reconciled_df) == to_multiset(
        outcomes + [("unmatched_receipt", 100)] * 2
    )
