"""Test that jobs maintaining tables produce the same results after reruns, out-of-order loads and interruptions."""

from datetime import date

import pytest

from eventlens.plans.ads.blacklist import merge_blacklist
from eventlens.plans.ingest.file_load import load_files
from eventlens.plans.logins.patterns import backfill_bursts
from eventlens.plans.marketing.archive import archive_marketing_stream
from eventlens.plans.payments.audit import update_ledger
from eventlens.plans.traffic.count_table import upsert_window_counts
from eventlens.sources.logs import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RAW_LINES,
    RECEIPTS,
)
from eventlens.storage.tables import read_table
from tests.support import (
    to_multiset,
    write_input_batch,
    frame,
    interrupted_before,
    make_log_df,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def test_window_count_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    page_views = [(1, 0), (2, 0), (None, 90_000), (1, 9)]
    log_df = make_log_df(
        spark, BEHAVIOR, [(user, 5, 1, "pv", time) for user, time in page_views]
    )
    upsert_window_counts(log_df.filter("seq >= 2"), str(tmp_path))
    with interrupted_before("counts"):
        upsert_window_counts(log_df.filter("seq < 2"), str(tmp_path))
    for batch_filter in ("seq < 2", "seq IN (1, 2)", "seq < 0"):
        counts_df = upsert_window_counts(log_df.filter(batch_filter), str(tmp_path))
        assert to_multiset(counts_df) == to_multiset(
            [(3_600_000, 5, 3, 2, 3), (93_600_000, 5, 1, 0, 2)]
        )


def test_blacklist_merge_is_idempotent_and_order_independent(spark, tmp_path):
    def merge_daily_clicks(day, *clicks):
        log_df = make_log_df(
            spark,
            AD_CLICKS,
            [(user, ad, "north", "port", day * 86_400) for user, ad in clicks],
        )
        return merge_blacklist(log_df, str(tmp_path), limit=1)

    initial_rows = to_multiset(
        merge_daily_clicks(2, (1, 7), (1, 7), (1, 7), (2, 7), (2, 7), (3, 7))
    )
    with interrupted_before("blacklist"):
        merge_daily_clicks(0, (1, 8), (1, 8))
    assert to_multiset(read_table(spark, f"{tmp_path}/blacklist")) == initial_rows
    for _ in range(2):
        assert to_multiset(merge_daily_clicks(0, (1, 8), (1, 8))) == to_multiset(
            [
                (1, date(1970, 1, 1), date(1970, 1, 3), 2, 2, 3),
                (2, date(1970, 1, 3), date(1970, 1, 3), 1, 1, 1),
            ]
        )


def test_backfill_overwrites_covered_day_partitions(spark, tmp_path):
    log_df = make_log_df(
        spark, LOGINS, [(1, "a", "fail", time) for time in (0, 1, 86_400, 86_401)]
    )
    assert backfill_bursts(log_df, str(tmp_path), min_failures=2).count() == 2
    bursts_df = backfill_bursts(
        log_df.filter("event_time < 86400"), str(tmp_path), min_failures=3
    )
    assert to_multiset(bursts_df) == to_multiset(
        [(1, 86_400, 86_401, 2, 1, date(1970, 1, 2))]
    )
    assert [path.parent.name for path in tmp_path.glob("*/burst_day=1970-01-02")] == [
        "snapshot=0"
    ]


def test_backfill_preserves_late_event_partition_and_overwrites_explicit_days(
    spark, tmp_path
):
    log_df = make_log_df(
        spark,
        LOGINS,
        [(1, "a", "fail", time) for time in (0, 1, 90_000, 90_001, 180_000, 180_001)],
    )
    initial_rows = to_multiset(backfill_bursts(log_df, str(tmp_path), min_failures=2))
    rerun_df = log_df.filter("event_time BETWEEN 1 AND 90001")
    assert (
        to_multiset(backfill_bursts(rerun_df, str(tmp_path), min_failures=2))
        == initial_rows
    )
    assert [path.name for path in tmp_path.glob("batch=1/burst_day=*")] == [
        "burst_day=1970-01-02"
    ]
    bursts_df = backfill_bursts(
        rerun_df, str(tmp_path), min_failures=2, days=("1970-01-03",)
    )
    assert to_multiset(bursts_df.select("first_fail_time")) == to_multiset(
        [(0,), (90_000,)]
    )


@pytest.mark.parametrize("arrivals", ["create pay receipt", "receipt pay create pay"])
def test_ledger_joins_events_across_batches(spark, tmp_path, arrivals):
    orders_df = make_log_df(spark, ORDERS, [(1, "create", "", 0), (1, "pay", "t", 10)])
    receipts_df = make_log_df(spark, RECEIPTS, [("t", "card", 12)])
    for event_type in arrivals.split():
        batch_dfs = orders_df.filter(
            orders_df.event_type == event_type
        ), receipts_df.limit(1 if event_type == "receipt" else 0)
        ledger_df = update_ledger(*batch_dfs, str(tmp_path))
    assert to_multiset(ledger_df) == to_multiset(
        [(1, 0, 10, "t", 12, "card", "paid", True)]
    )


def test_ledger_upserts_orders_and_preserves_other_rows(spark, tmp_path):
    receipts_df = make_log_df(spark, RECEIPTS, [("t", "card", 12)])
    update_ledger(
        make_log_df(spark, ORDERS, [(1, "create", "", 0), (2, "create", "", 0)]),
        receipts_df,
        str(tmp_path),
    )
    updates_df = make_log_df(
        spark, ORDERS, [(1, "create", "", 0), (1, "pay", "t", 10), (3, "pay", None, 20)]
    )
    ledger_df = update_ledger(updates_df, receipts_df, str(tmp_path)).select(
        "order_id", "status", "settled"
    )
    assert to_multiset(ledger_df) == to_multiset(
        [(1, "paid", True), (2, "timed_out", False), (3, "pay_without_create", False)]
    )


def test_files_load_atomically_and_exactly_once_when_retry_includes_new_files(
    spark, tmp_path
):
    # The malformed line is synthetic test data.
    file_lines = [
        ("a", "t1,card,1"),
        ("b", "t2,card,2"),
        ("b", "t3,card"),
        ("c", "t4,card,4"),
    ]
    lines_df = frame(
        spark,
        RAW_LINES.schema,
        [(seq, "receipt", *line) for seq, line in enumerate(file_lines)],
    )
    with interrupted_before("manifest"):
        load_files(lines_df.filter("file_name <> 'c'"), str(tmp_path))
    for _ in range(2):
        manifest_df = load_files(lines_df, str(tmp_path)).select(
            "file_name", "status", "first_bad_seq"
        )
        assert to_multiset(manifest_df) == to_multiset(
            [("a", "loaded", None), ("b", "rejected", 2), ("c", "loaded", None)]
        )
        assert to_multiset(read_table(spark, f"{tmp_path}/receipt_log")) == to_multiset(
            [(0, "t1", "card", 1), (3, "t4", "card", 4)]
        )


def test_archive_deduplicates_redelivered_messages(spark, tmp_path):
    old_event = (1, "u", "CLICK", "c", 0)
    same_payload_event = (3, "u", "CLICK", "c", 0)
    new_event = (4, "u", "CLICK", "c", 10**12)
    null_time_event = (2, None, None, None, None)
    for batch in (
        [old_event, old_event, null_time_event, new_event],
        [same_payload_event, old_event, null_time_event],
        [],
    ):
        write_input_batch(tmp_path / "in", MARKETING, batch)
        archive_marketing_stream(spark, str(tmp_path / "in"), str(tmp_path))
    assert to_multiset(
        read_table(spark, f"{tmp_path}/archive").drop("event_date")
    ) == to_multiset([old_event, null_time_event, same_payload_event, new_event])
    assert list(tmp_path.glob("archive/*/event_date=2001-09-09"))
