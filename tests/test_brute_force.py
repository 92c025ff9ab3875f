"""Compare queries that have no SQL definition against brute-force reference implementations."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests import brute_force
from tests.support import to_multiset, read_table_rows

QUERIES = [
    "login_failure_bursts",
    "login_failure_bursts_job",
    "login_bursts_backfill",
    "reconciliation_replay",
    "payment_reconciliation_job",
    "matched_payments",
    "shared_ip_account_rings",
    "blacklist_proximity",
    "item_navigation_rank",
    "login_anomaly_scores",
]


def summarise_burst(burst):
    return (
        burst[0]["user_id"],
        burst[0]["event_time"],
        burst[-1]["event_time"],
        len(burst),
    )


@pytest.mark.parametrize("query", ["login_failure_bursts", "login_failure_bursts_job"])
def test_failure_bursts(rows_of, data_dir, query):
    bursts = brute_force.bursts(
        read_table_rows(data_dir, "login_log"), span=2, min_failures=2
    )
    assert bursts
    assert to_multiset(rows_of(query)) == to_multiset(
        (*summarise_burst(b), f"login fail in 2s for {len(b)} times") for b in bursts
    )


def test_slow_bursts(rows_of, data_dir):
    def to_expected_row(burst):
        day = date(1970, 1, 1) + timedelta(days=burst[0]["event_time"] // 86_400)
        return (
            *summarise_burst(burst),
            len({failure["ip"] for failure in burst} - {None, ""}),
            day,
        )

    bursts = brute_force.bursts(
        read_table_rows(data_dir, "login_log"), span=60, min_failures=5
    )
    assert bursts
    assert to_multiset(rows_of("login_bursts_backfill")) == to_multiset(
        map(to_expected_row, bursts)
    )


def test_one_to_one_reconciliation(rows_of, data_dir):
    expected = brute_force.match_one_to_one(
        read_table_rows(data_dir, "order_log"), read_table_rows(data_dir, "receipt_log")
    )
    assert {row[0] for row in expected} == {"matched", "replaced", "unmatched"}
    assert to_multiset(rows_of("reconciliation_replay")) == to_multiset(expected)


def test_reconciliation_with_timeouts(rows_of, data_dir):
    expected = brute_force.reconcile_payments(
        read_table_rows(data_dir, "order_log"), read_table_rows(data_dir, "receipt_log")
    )
    assert {row[0] for row in expected} == {
        "matched",
        "replaced",
        "unmatched_payment",
        "unmatched_receipt",
    }
    assert to_multiset(rows_of("payment_reconciliation_job")) == to_multiset(expected)
    assert to_multiset(rows_of("matched_payments")) == to_multiset(
        row for row in expected if row[0] == "matched"
    )


def test_account_rings(rows_of, data_dir):
    ring_by_user = brute_force.components(
        brute_force.find_linked_accounts(read_table_rows(data_dir, "login_log"))
    )
    ring_sizes = Counter(ring_by_user.values())
    expected = [(user, ring, ring_sizes[ring]) for user, ring in ring_by_user.items()]
    assert to_multiset(rows_of("shared_ip_account_rings")) == to_multiset(expected)


def test_blacklist_proximity(rows_of, data_dir):
    clicks = (
        (row["user_id"], row["ad_id"], row["event_time"])
        for row in read_table_rows(data_dir, "ad_click_log")
    )
    daily_counts = Counter(
        (user, ad, time // 86_400)
        for user, ad, time in clicks
        if None not in (user, ad, time)
    )
    blacklisted_users = {key[0] for key, count in daily_counts.items() if count > 100}
    labels = brute_force.nearest_sources(
        brute_force.find_linked_accounts(read_table_rows(data_dir, "login_log")),
        blacklisted_users,
    )
    assert max(labels.values())[0] > 10
    assert to_multiset(rows_of("blacklist_proximity")) == to_multiset(
        (user, *label) for user, label in labels.items()
    )


def test_navigation_rank(rows_of, data_dir):
    expected = brute_force.compute_navigation_rank(
        read_table_rows(data_dir, "behavior_log")
    )
    rows = rows_of("item_navigation_rank")
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (item, transitions) for item, (transitions, _) in expected.items()
    )
    assert [row.score for row in rows] == pytest.approx(
        [expected[row.item_id][1] for row in rows], rel=1e-9
    )


def test_login_anomaly_scores(rows_of, data_dir):
    expected = brute_force.compute_anomaly_scores(
        read_table_rows(data_dir, "login_log")
    )
    rows = rows_of("login_anomaly_scores")
    assert len(rows) == len(expected)
    assert {row.seq: row.anomaly_score for row in rows} == pytest.approx(expected)
