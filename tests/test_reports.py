"""Test each report against a hand-computed boundary case. Times are in epoch seconds."""

from datetime import date

from eventlens.plans.ads import screening
from eventlens.plans.ingest.disorder import audit_all_logs
from eventlens.plans.items import rankings
from eventlens.plans.logins.anomalies import login_anomaly_scores
from eventlens.plans.logins.backtest import backtest_rules
from eventlens.plans.marketing import channels
from eventlens.plans.orders import reports
from eventlens.plans.payments import audit, delays, matching
from eventlens.plans.risk.accounts import user_risk_profile
from eventlens.plans.shopping import baskets, journeys
from eventlens.plans.traffic import visitors
from eventlens.sources.logs import (
    AD_CLICKS,
    BEHAVIOR,
    LOGIN_REVIEWS,
    LOGINS,
    LOGS,
    MARKETING,
    ORDERS,
    RECEIPTS,
)
from tests.support import to_multiset, frame, make_log_df

DAY_1, DAY_2 = date(1970, 1, 1), date(1970, 1, 2)


def make_behavior_event(time, item=1, user=1, behavior="pv", category=1):
    return user, item, category, behavior, time


def click(time, user=1, ad=1, province="north", city="port"):
    return user, ad, province, city, time


def test_item_is_ranked_in_each_category_it_was_viewed_in(spark):
    log = make_log_df(
        spark,
        BEHAVIOR,
        [
            make_behavior_event(0, 5),
            make_behavior_event(299, 4),
            make_behavior_event(1, 5, category=2),
            make_behavior_event(2, 5, category=None),
        ],
    )
    ranked = rankings.hot_items_by_category(log, size=300)
    assert to_multiset(ranked) == to_multiset(
        [(300_000, 1, 1, 4, 1), (300_000, 1, 2, 5, 1), (300_000, 2, 1, 5, 1)]
    )


def test_window_without_views_ends_streak(spark):
    log = make_log_df(
        spark,
        BEHAVIOR,
        [
            make_behavior_event(0),
            make_behavior_event(0),
            make_behavior_event(3_899),
            make_behavior_event(7_500),
        ],
    )
    streaks = [(1, 300_000, 7_200_000, 24, 1, 2), (1, 7_800_000, 11_100_000, 12, 1, 1)]
    assert to_multiset(rankings.hot_item_streaks(log)) == to_multiset(streaks)


def test_rising_items_compares_with_immediately_preceding_hour(spark):
    log = make_log_df(
        spark,
        BEHAVIOR,
        [
            make_behavior_event(3_599),
            make_behavior_event(3_600),
            make_behavior_event(10_800),
        ],
    )
    assert to_multiset(rankings.rising_items(log)) == to_multiset(
        [(3_600_000, 1, 1, 1, 0), (14_400_000, 1, 1, 1, 0)]
    )


def test_retention_counts_return_visit_after_gap(spark):
    log = make_log_df(
        spark,
        BEHAVIOR,
        [
            make_behavior_event(172_800),
            make_behavior_event(86_399),
            make_behavior_event(0, user=2),
            make_behavior_event(86_400, user=3),
        ],
    )
    cohorts = [(DAY_1, 0, 2, 2, 1.0), (DAY_1, 2, 1, 2, 0.5), (DAY_2, 0, 1, 1, 1.0)]
    assert to_multiset(visitors.visitor_retention(log)) == to_multiset(cohorts)


def test_views_and_new_visitors_are_additive_but_unique_visitors_are_not(spark):
    log = make_log_df(
        spark,
        BEHAVIOR,
        [
            make_behavior_event(0, user=None),
            make_behavior_event(86_399),
            make_behavior_event(86_400),
        ],
    )
    hours = [("hour", 0, 1, 0, 0), ("hour", 82_800, 1, 1, 1), ("hour", 86_400, 1, 1, 0)]
    rollups = [("day", 0, 2, 1, 1), ("day", 86_400, 1, 1, 0), ("total", None, 3, 1, 1)]
    assert to_multiset(visitors.traffic_rollup(log)) == to_multiset(hours + rollups)


def test_cumulative_traffic_resets_at_midnight(spark):
    log = make_log_df(
        spark,
        BEHAVIOR,
        [
            make_behavior_event(0),
            make_behavior_event(86_399),
            make_behavior_event(86_399, user=2),
            make_behavior_event(86_400),
        ],
    )
    assert to_multiset(visitors.traffic_since_midnight(log)) == to_multiset(
        [(3_600_000, 1, 1), (86_400_000, 3, 2), (90_000_000, 1, 1)]
    )


def test_funnel_allows_tied_timestamps_but_not_out_of_order_steps(spark):
    step_times = {1: (5, 5, 5), 2: (5, 4, 6), 3: (5, 7, 6), 4: (5, None, 6)}
    steps = [
        make_behavior_event(time, 1, user, step)
        for user in step_times
        for step, time in zip(("pv", "cart", "buy"), step_times[user])
    ]
    assert to_multiset(
        journeys.purchase_funnel(make_log_df(spark, BEHAVIOR, steps[::-1]))
    ) == to_multiset([(1, 4, 2, 1, 0.25)])


def test_purchases_are_not_attributed_to_blocked_clicks(spark):
    clicks = make_log_df(
        spark, AD_CLICKS, [click(0, ad=1), click(10, ad=2), click(20, ad=1)]
    )
    purchases = make_log_df(
        spark,
        BEHAVIOR,
        [make_behavior_event(time, behavior="buy") for time in (30, 40, 9_000)],
    )
    assert to_multiset(
        journeys.ad_conversion(purchases, clicks, limit=1)
    ) == to_multiset([(1, 1, 0, 0, 0.0), (2, 1, 2, 1, 2.0)])


def test_channel_conversion_uses_first_touch_attribution(spark):
    rows = [
        ("u", "PURCHASE", "b", 9),
        ("u", "UNINSTALL", None, 5),
        ("u", "CLICK", "a", 5),
        ("", "PURCHASE", "a", 1),
    ]
    log = make_log_df(spark, MARKETING, [*rows, ("v", "CLICK", None, 1)])
    assert to_multiset(channels.channel_conversion(log)) == to_multiset(
        [(None, 2, 1, 1, 0.5, 0.5)]
    )


def test_activity_share_excludes_only_exact_uninstall_matches(spark):
    behavior_channels = [
        ("CLICK", "a"),
        ("uninstall", "a"),
        ("UNINSTALL", "a"),
        (None, "a"),
        ("BROWSE", None),
    ]
    log = make_log_df(
        spark, MARKETING, [("u", *pair, 3_599_999) for pair in behavior_channels]
    )
    shares = [(3_600_000, "a", 3, 0, 1, 0, 0.75), (3_600_000, None, 1, 1, 0, 0, 0.25)]
    assert to_multiset(channels.channel_activity_share(log)) == to_multiset(shares)


def test_click_limit_spans_locations_and_blocked_click_counts_in_its_own(spark):
    log = make_log_df(
        spark,
        AD_CLICKS,
        [click(1, city=None), click(0), click(0, user=None), click(0, user=None)],
    )
    cities = [
        ("city", DAY_1, "north", "port", 3, 0, 0),
        ("city", DAY_1, "north", None, 1, 1, 1),
    ]
    totals = [
        ("province", DAY_1, "north", None, 4, 1, 1),
        ("day", DAY_1, None, None, 4, 1, 1),
    ]
    assert to_multiset(screening.click_fraud_impact(log, limit=1)) == to_multiset(
        cities + totals
    )


def test_ad_ranking_excludes_blocked_clicks(spark):
    log = make_log_df(
        spark,
        AD_CLICKS,
        [click(0)] * 3 + [click(3_599, None, 2)] * 2 + [click(3_600, province="south")],
    )
    ranked = screening.top_ads_by_province(log, limit=1)
    assert to_multiset(ranked) == to_multiset(
        [(3_600, "north", 1, 2, 2), (3_600, "north", 2, 1, 1)]
    )


def test_risk_profile_fills_zeros_for_user_missing_from_log(spark):
    activity = make_log_df(
        spark,
        BEHAVIOR,
        [
            make_behavior_event(0),
            make_behavior_event(0, behavior="buy"),
            make_behavior_event(None, user=9),
        ],
    )
    clicks = make_log_df(
        spark,
        AD_CLICKS,
        [click(0, 2)] * 2 + [click(0, 2, None)] * 2 + [click(86_400, 2)],
    )
    logins = make_log_df(
        spark, LOGINS, [(1, "a", "fail", time) for time in (0, 1, 2, 4)]
    )
    profiles = user_risk_profile(activity, clicks, logins, limit=1)
    assert to_multiset(profiles) == to_multiset(
        [(1, 1, 1, 0, 0, 4, 2), (2, 0, 0, 5, 1, 0, 0)]
    )


def test_repeated_pay_record_alone_is_not_a_duplicate_payment(spark):
    payments = [
        (1, "a", 0),
        (1, "a", 0),
        (1, "", 0),
        (2, "b", 7),
        (2, "b", 5),
        (2, "c", None),
        (3, "c", 1),
    ]
    log = make_log_df(
        spark, ORDERS, [(order, "pay", *rest) for order, *rest in payments]
    )
    duplicates = [(2, "b", 2, 1, 2, 5), (2, "c", 2, 2, 1, None), (3, "c", 1, 2, 1, 1)]
    assert to_multiset(audit.duplicate_payments(log)) == to_multiset(duplicates)


def orders(spark, *time_pairs):
    event_types = ("create", "pay")
    events = [
        (order, event_type, "", time)
        for order, pair in enumerate(time_pairs)
        for event_type, time in zip(event_types, pair)
    ]
    return make_log_df(spark, ORDERS, events)


def test_order_is_open_from_creation_until_payment_or_deadline_exclusive(spark):
    backlog = reports.open_order_backlog(
        orders(spark, (0, None), (60, 120), (60, 60), (None, 30)), timeout=180
    )
    assert to_multiset(backlog) == to_multiset([(0, 1, 0), (60, 2, 60), (120, 1, 120)])


def test_time_to_pay_percentiles_use_nearest_rank(spark):
    log = orders(
        spark, (0, 0), (0, 899), (3_599, 4_499), (5, None), (5, 4), (3_600, None)
    )
    assert to_multiset(reports.order_outcomes_by_hour(log)) == to_multiset(
        [(0, 4, 2, 1, 1, 899, 900), (3_600, 1, 0, 0, 1, None, None)]
    )


def test_provider_slowdowns_reports_outage_but_not_isolated_late_receipts(spark):
    transactions = [
        (f"t{hour}-{n}", hour * 3_600, 6 if hour == 3 or n == 0 else 5)
        for hour in range(8)
        for n in range(20)
    ]
    payments = make_log_df(
        spark, ORDERS, [(1, "pay", tx_id, time) for tx_id, time, _ in transactions]
    )
    receipts = make_log_df(
        spark,
        RECEIPTS,
        [(tx_id, "bank", time + delay) for tx_id, time, delay in transactions],
    )
    assert to_multiset(
        delays.provider_slowdowns(payments, receipts, size=3_600)
    ) == to_multiset([("bank", 14_400, 20, 20, 27 / 160)])


def test_matched_payment_and_receipt_are_counted_on_their_own_dates(spark):
    payments = make_log_df(spark, ORDERS, [(1, "pay", "a", 86_399)])
    receipts = make_log_df(
        spark,
        RECEIPTS,
        [("a", "card", 86_404), ("a", "card", 86_405), ("", "card", 86_400)],
    )
    totals = [
        (DAY_1, "payment", None, 1, 1, 0, 0),
        (DAY_2, "receipt", "card", 3, 1, 1, 1),
    ]
    assert to_multiset(
        matching.daily_reconciliation_summary(payments, receipts)
    ) == to_multiset(totals)


def test_lag_limits_are_inclusive(spark):
    logins = [(1, "a", "fail", time) for time in (100, None, 100, 98, 97, 41, 40)]
    audited = audit_all_logs(
        *(
            make_log_df(spark, log, logins if log is LOGINS else [])
            for log in LOGS.values()
        )
    )
    empty_log_rows = [
        (log.name, 0, 0, 0, 0, 0, 0) for log in LOGS.values() if log is not LOGINS
    ]
    assert to_multiset(audited) == to_multiset(
        [("login_log", 7, 1, 4, 3, 1, 60_000), *empty_log_rows]
    )


def test_backtest_uses_latest_verdict_and_reports_all_rules_even_without_failures(
    spark,
):
    attempts = [("fail", 0), ("fail", 2), ("fail", 5), (None, 5), ("fail", 5)]
    log = make_log_df(spark, LOGINS, [(1, "a", *event) for event in attempts])
    verdicts = [
        (1, "genuine", 9),
        (1, "takeover", 9),
        (2, "takeover", 8),
        (2, "genuine", 9),
        (4, "takeover", 9),
    ]
    reviews = frame(spark, LOGIN_REVIEWS.schema, verdicts)
    results = backtest_rules(log, reviews, spans=(2, 3), thresholds=(2,))
    assert to_multiset(results) == to_multiset(
        [(2, 2, 1, 1, 1, 0, 1, 1.0, 0.5), (3, 2, 2, 1, 1, 1, 1, 0.5, 0.5)]
    )
    assert to_multiset(
        backtest_rules(log.limit(0), reviews).select("caught", "alert_recall")
    ) == to_multiset([(0, None)] * 16)


def test_bulk_buyers_are_counted_like_regular_buyers(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_ITEMS_PER_PIECE", 1)
    items_by_user = {
        1: [1, 2, 3, 4],
        2: [1, 2, 6, 7],
        3: [3, 4, 4],
        4: [3, 5],
        5: [3, 5],
        None: [2, 3],
    }
    log = make_log_df(
        spark,
        BEHAVIOR,
        [
            make_behavior_event(None, item, user, "buy")
            for user in items_by_user
            for item in items_by_user[user]
        ],
    )
    pairs = [(1, 2, 2, 1.0, 2.5), (2, 1, 2, 1.0, 2.5)]
    pairs += [
        row
        for item in (4, 5)
        for row in [(3, item, 2, 0.5, 1.25), (item, 3, 2, 1.0, 1.25)]
    ]
    assert to_multiset(baskets.items_bought_together(log, bulk_items=4)) == to_multiset(
        pairs
    )


def test_reviewed_takeovers_mostly_outscore_genuine_logins(spark, shop_dir):
    reviewed = login_anomaly_scores(LOGINS.load(spark, shop_dir)).join(
        LOGIN_REVIEWS.load(spark, shop_dir), "seq"
    )
    rows = reviewed.select("verdict", "anomaly_score").collect()
    takeover_scores, genuine_scores = (
        [score for verdict, score in rows if verdict == label]
        for label in ("takeover", "genuine")
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in takeover_scores
        for neg in genuine_scores
    )
    assert u_statistic > 0.75 * len(takeover_scores) * len(genuine_scores)
