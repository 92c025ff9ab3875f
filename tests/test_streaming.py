"""Tests for output timing, late data handling and checkpoint recovery in streaming jobs."""

from dataclasses import dataclass
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventlens.operators.windows import Sliding, sliding_counts, tumbling_counts
from eventlens.plans.ads import queries as ads
from eventlens.plans.ads.jobs import CleanClicksJob, WallClockLimitJob
from eventlens.plans.ads.wall_clock import WallClockClicksJob
from eventlens.plans.items.jobs import (
    CorrectedItemViewsJob,
    HotItemsJob,
    RevisedHotItemsJob,
)
from eventlens.plans.logins.jobs import ConsecutiveFailuresJob
from eventlens.plans.orders.jobs import OrderNoticesJob, OrderTimeoutJob
from eventlens.plans.payments.jobs import ReconciliationJob
from eventlens.plans.traffic.jobs import (
    BitmapVisitorsJob,
    HourlyTrafficJob,
    PageViewsJob,
)
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR, ORDERS, RECEIPTS
from eventlens.storage.sinks import publish
from eventlens.storage.tables import Table, read_table
from eventlens.streaming.engine import start_query
from eventlens.streaming.runner import JobRun, RunOptions, run
from tests.support import (
    to_multiset,
    write_input_batch,
    write_input_lines,
    interrupted_before,
    make_log_df,
    with_seq,
    sql,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes rows to a single-input job's source and runs it until all input is processed."""
    written_rows = []

    def run_job(job, *rows, mode="live", **options):
        if rows:
            write_input_batch(
                tmp_path / "in", job.logs[0], with_seq(rows, len(written_rows))
            )
            written_rows.extend(rows)
        return run(
            spark, job, [tmp_path / "in"], tmp_path / "out", mode=mode, **options
        )

    return run_job


def view(event_time, item=1, user=1):
    return user, item, 1, "pv", event_time


def test_live_mode_drops_late_events_after_window_closes(feed):
    assert to_multiset(
        feed(PageViewsJob(), view(3599), view(0))["counts"]
    ) == to_multiset([])
    assert to_multiset(
        feed(PageViewsJob(), view(5), view(3600))["counts"]
    ) == to_multiset([(3_600_000, 3)])
    assert to_multiset(
        feed(PageViewsJob(), view(6), view(7200))["counts"]
    ) == to_multiset([(3_600_000, 3), (7_200_000, 1)])


def test_outputs_have_schema_before_any_rows_are_finalized(feed):
    clicks_df = feed(CleanClicksJob(), (1, 7, "north", "port", 0))["clicks"]
    assert (dict(clicks_df.dtypes), clicks_df.count()) == (AD_CLICKS.columns, 0)


def test_drain_closes_open_windows_and_prevents_resume(feed):
    assert to_multiset(
        feed(PageViewsJob(), view(0), drain=True)["counts"]
    ) == to_multiset([(3_600_000, 1)])
    with pytest.raises(ValueError, match="was drained"):
        feed(PageViewsJob(), view(3600))


def test_replay_keeps_late_events_and_updates_results(feed):
    job = OrderTimeoutJob()
    assert (
        feed(job, (1, "create", "", 0), (2, "create", "", 90_000), mode="replay")[
            "timed_out"
        ].count()
        == 2
    )
    feed(job, (1, "pay", "t", 10), mode="replay")
    outputs = feed(job, mode="replay")
    assert to_multiset(outputs["paid"]) == to_multiset([(0, 1, 0, 10, "payed success")])
    assert to_multiset(outputs["timed_out"]) == to_multiset(
        [(1, 2, 90_000, None, "time out 90900000")]
    )


def test_ranking_waits_for_watermark_and_late_views_count_only_in_open_windows(feed):
    job = HotItemsJob(size=600)
    feed(job, view(290), view(359, item=2))
    assert to_multiset(
        feed(job, view(291), view(360, item=2))["rankings"]
    ) == to_multiset([(300_000, 1, 1, 2)])
    rankings_df = feed(job, view(292), view(660, item=2))["rankings"]
    assert to_multiset(rankings_df) == to_multiset(
        [(300_000, 1, 1, 2), (600_000, 1, 1, 3), (600_000, 2, 2, 2)]
    )


def test_corrected_count_replaces_published_count(feed):
    job = CorrectedItemViewsJob(size=300)
    assert to_multiset(feed(job, view(290), view(330))["counts"]) == to_multiset(
        [(300_000, 1, 1)]
    )
    assert to_multiset(feed(job, view(291), view(360))["counts"]) == to_multiset(
        [(300_000, 1, 2)]
    )
    assert to_multiset(feed(job, view(292))["counts"]) == to_multiset([(300_000, 1, 2)])


def test_revised_ranking_includes_items_with_unchanged_counts(feed):
    job = RevisedHotItemsJob(size=300)
    feed(job, view(0, item=1), view(0, item=2), view(300))
    assert to_multiset(feed(job, view(1, item=2))["rankings"]) == to_multiset(
        [(300_000, 1, 2, 2), (300_000, 2, 1, 1)]
    )


@pytest.mark.parametrize("mode", ["live", "replay"])
def test_bitmap_counts_update_before_window_closes(feed, mode):
    job = BitmapVisitorsJob()
    assert to_multiset(
        feed(job, view(0, user=1), view(1, user=1), mode=mode)["counts"]
    ) == to_multiset([(3_600_000, 1)])
    with interrupted_before("counts"):
        feed(job, view(2, user=1), view(3, user=2), mode=mode)
    assert to_multiset(feed(job, view(4, user=2), mode=mode)["counts"]) == to_multiset(
        [(3_600_000, 2)]
    )


def test_timeout_is_emitted_at_deadline_and_corrected_by_late_payment(feed):
    job = OrderNoticesJob()
    assert to_multiset(
        feed(job, (1, "create", "", 0), (2, "create", "", 902))["history"]
    ) == to_multiset([])
    assert to_multiset(feed(job, (2, "create", "", 903))["history"]) == to_multiset(
        [(1, 1, "timed_out", 900)]
    )
    outputs = feed(job, (1, "pay", "t", 10**8), (1, "pay", "t", 10**8 + 4))
    assert to_multiset(outputs["history"].filter("order_id = 1")) == to_multiset(
        [(1, 1, "timed_out", 900), (1, 2, "paid_late", 10**8)]
    )
    assert to_multiset(outputs["current"]) == to_multiset(
        [(1, 2, "paid_late", 10**8), (2, 1, "timed_out", 1802)]
    )


def test_replay_excludes_provisional_timeouts_from_history(spark, feed, tmp_path):
    job = OrderNoticesJob()
    outputs = feed(
        job,
        (6, "create", "", 0),
        (7, "create", "", 1000),
        (8, "create", "", 1000),
        mode="replay",
    )
    assert to_multiset(outputs["history"]) == to_multiset([(6, 1, "timed_out", 900)])
    assert to_multiset(outputs["provisional"]) == to_multiset(
        [(7, 1, "timed_out", 1900), (8, 1, "timed_out", 1900)]
    )
    outputs = feed(job, (7, "pay", "t", 1010), (6, "pay", "u", 1899), mode="replay")
    notices = [
        (6, 2, "paid_late", 1899),
        (7, 1, "paid", 1010),
        (8, 1, "timed_out", 1900),
    ]
    assert to_multiset(
        Table(spark, f"{tmp_path}/out/history").changes(after=0)
    ) == to_multiset((1, False, *row) for row in notices)
    assert (to_multiset(outputs["current"]), to_multiset(outputs["provisional"])) == (
        to_multiset(notices),
        to_multiset([]),
    )


def read_printed_lines(base_dir):
    return sorted(
        line
        for file in base_dir.glob("out/printout/*/*/part-*")
        for line in file.read_text().splitlines()
    )


def test_live_job_prints_each_finalized_row_once_with_label(feed, tmp_path):
    job = OrderTimeoutJob()
    options = {"print_to": "files", "labels": ("paid=",)}
    feed(
        job,
        (1, "create", "", 0),
        (2, "create", "", 1),
        (1, "pay", "t", 10),
        (3, "pay", "t", 20),
        **options,
    )
    assert read_printed_lines(tmp_path) == ["OrderResult(1,payed success)"]
    with mock.patch.object(
        OrderTimeoutJob, "lines", side_effect=OSError
    ), pytest.raises(StreamingQueryException):
        feed(job, (3, "pay", "t", 5_000), **options)
    feed(job, **options)
    assert read_printed_lines(tmp_path) == [
        "OrderResult(1,payed success)",
        "time out > OrderResult(2,time out 901000)",
    ]


def test_printing_finalizes_replay(feed, tmp_path):
    job = OrderTimeoutJob()
    feed(job, (1, "create", "", 0), mode="replay")
    for rows in ([(1, "pay", "t", 10)], []):
        feed(job, *rows, mode="replay", print_to="files")
        assert read_printed_lines(tmp_path) == ["payed> OrderResult(1,payed success)"]
    with pytest.raises(StreamingQueryException, match="no further input"):
        feed(job, (2, "create", "", 0), mode="replay")


def test_live_job_prints_rankings_as_reports(feed, capsys):
    feed(
        HotItemsJob(size=300),
        view(0, item=4),
        view(1, item=4),
        view(2),
        view(360),
        print_to="console",
    )
    assert (
        capsys.readouterr().out
        == "Time: 1970-01-01 00:05:00\nNo1: item=4 views=2\nNo2: item=1 views=1\n"
    )


@pytest.mark.parametrize(
    ("mode", "table"),
    [("live", "timed_out"), ("live", "events"), ("replay", "timed_out")],
)
def test_output_is_exactly_once_after_failure_between_writes(feed, mode, table):
    job = OrderTimeoutJob()
    feed(job, (1, "create", "", 0), (2, "create", "", 1), mode=mode)
    with interrupted_before(table):
        feed(job, (1, "pay", "t", 10), (3, "pay", "t", 5_000), mode=mode)
    outputs = feed(job, mode=mode)
    assert [to_multiset(outputs[name].select("order_id")) for name in job.outputs] == [
        to_multiset([(1,)]),
        to_multiset([(2,)]),
    ]


def test_reconciliation_waits_for_slower_stream(spark, tmp_path):
    def run_reconciliation():
        inputs = [tmp_path / "orders", tmp_path / "receipts"]
        return run(spark, ReconciliationJob(), inputs, tmp_path / "out", mode="live")

    write_input_batch(
        tmp_path / "orders",
        ORDERS,
        with_seq([(1, "pay", "a", 100), (2, "pay", "b", 100), (3, "pay", "c", 9_000)]),
    )
    write_input_batch(tmp_path / "receipts", RECEIPTS, [(0, "x", "card", 50)])
    assert run_reconciliation()["unmatched_payments"].isEmpty()
    write_input_batch(
        tmp_path / "receipts", RECEIPTS, [(1, "a", "card", 105), (2, "y", "card", 109)]
    )
    # Spark checkpoints only the global watermark, so after a restart it advances only once both inputs have new data.
    write_input_batch(tmp_path / "orders", ORDERS, [(3, 4, "pay", "d", 9_001)])
    tx_ids_by_output = {
        name: [row.tx_id for row in df.collect()]
        for name, df in run_reconciliation().items()
    }
    assert tx_ids_by_output == {
        "matched": ["a"],
        "unmatched_payments": ["b"],
        "unmatched_receipts": ["x"],
        "replaced": [],
    }


@dataclass(frozen=True, kw_only=True)
class LimitJobWithSettableClock(WallClockLimitJob):
    def now(self):
        return F.timestamp_seconds(F.col("city").cast("long"))


def test_wall_clock_limit_warns_once_and_resets_at_midnight(feed):
    def feed_clicks(count, now):
        warnings_df = feed(
            LimitJobWithSettableClock(limit=2),
            *[(1, 7, "north", str(now), None)] * count,
        )["blacklist"]
        return to_multiset(warnings_df.select("click_count", "resets_at"))

    assert feed_clicks(2, now=10) == to_multiset([])
    assert (
        feed_clicks(1, now=20)
        == feed_clicks(5, now=86_399)
        == feed_clicks(2, now=86_400)
        == to_multiset([(3, 86_400)])
    )
    assert feed_clicks(2, now=86_401) == to_multiset([(3, 86_400), (4, 172_800)])


@dataclass(frozen=True, kw_only=True)
class ClicksJobWithSettableClock(WallClockClicksJob):
    now = LimitJobWithSettableClock.now


def test_live_clicks_are_checked_against_wall_clock_limit_before_aggregation(feed):
    job = ClicksJobWithSettableClock(limit=1, size=10, slide=10)
    feed(job, *[(1, 7, "north", "86399", 0)] * 2, *[(None, 7, "north", "86399", 0)] * 3)
    outputs = feed(
        job,
        *[(1, 8, "north", "86399", 1)] * 2,
        *[(1, 9, "north", "86400", 12)] * 2,
        drain=True,
    )
    assert to_multiset(
        outputs["blacklist"].select("user_id", "ad_id", "msg")
    ) == to_multiset([(1, 8, "Click over 1 times today.")])
    counts_df = outputs["counts"].drop("province")
    assert to_multiset(counts_df) == to_multiset(
        [("1970-01-01 00:00:10", 7, 2), ("1970-01-01 00:00:20", 2, 0)]
    )


def test_wall_clock_replay_counts_all_history_as_one_day(spark, data_dir):
    expected = sql(
        data_dir,
        "SELECT user_id, ad_id, count(*) AS clicks FROM ad_click_log "
        "WHERE user_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY ALL HAVING clicks > 100",
    )
    warnings_df = ads.click_blacklist_wall_clock_reset(spark, data_dir)
    assert to_multiset(
        warnings_df.select("user_id", "ad_id", "click_count")
    ) == to_multiset(expected)


@pytest.mark.parametrize("mode", ["replay", "live", "batch"])
def test_line_order_breaks_ties_in_csv_input(spark, tmp_path, mode):
    for lines in (
        ["1,a,fail,5", "1,a,success,5"],
        ["1,a,fail,5", "1,a,fail,6", "2,a,fail,99"],
    ):
        write_input_lines(tmp_path / "in", *lines)
        options = {"mode": mode, "input_format": "csv"}
        outputs = run(
            spark,
            ConsecutiveFailuresJob(),
            [tmp_path / "in"],
            tmp_path / "out",
            **options,
        )
    assert to_multiset(outputs["warnings"]) == to_multiset([(2, 1, 5, 6, "login fail")])


@pytest.mark.parametrize("job", [PageViewsJob(), ConsecutiveFailuresJob()])
def test_malformed_line_fails_job(spark, tmp_path, job):
    # The malformed line is synthetic test data.
    write_input_lines(tmp_path / "in", "1,2,3,buy,noon")
    with pytest.raises(StreamingQueryException, match="malformed"):
        run(spark, job, [tmp_path / "in"], tmp_path / "out", input_format="csv")


def test_hourly_traffic_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    for lines in (
        ["1,9,3,pv,0", "user,item", "01,8,3,pv,5"],
        ["2,9,3,pv,-1", "2,7,3,pv,6"],
    ):
        write_input_lines(tmp_path / "in", *lines)
        outputs = run(
            spark, HourlyTrafficJob(), [tmp_path / "in"], tmp_path, input_format="csv"
        )
    assert to_multiset(outputs["counts"]) == to_multiset([(3_600_000, 3, 2, 7, 1)])
    quarantine_df = read_table(spark, f"{tmp_path}/behavior_log/quarantine").select(
        "line_text", "reason"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [("user,item", "too_few_fields"), ("2,9,3,pv,-1", "bad_time")]
    )


def test_job_with_trigger_interval_processes_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    options = RunOptions(mode="live", input_format="csv", interval=1)
    job_run = JobRun(
        spark, ConsecutiveFailuresJob(), [tmp_path / "in"], tmp_path / "out", options
    ).start()
    try:
        write_input_lines(tmp_path / "in", "1,a,fail,5", "1,a,fail,6", "2,a,fail,99")
        for query in job_run.queries:
            query.processAllAvailable()
        assert job_run.tables()["warnings"].count() == 1
    finally:
        job_run.stop()


def test_resume_rejects_changed_job_settings(feed):
    feed(PageViewsJob(), view(0))
    for job, mode in [
        (PageViewsJob(size=60), "live"),
        (PageViewsJob(), "replay"),
        (HotItemsJob(), "live"),
    ]:
        with pytest.raises(ValueError, match="use a new folder"):
            feed(job, mode=mode)


def test_resume_rejects_existing_output_without_checkpoint(spark, feed, tmp_path):
    publish(spark.range(1), f"{tmp_path}/out/counts")
    with pytest.raises(ValueError, match="no checkpoint"):
        feed(PageViewsJob(), view(0))


@pytest.mark.parametrize("lateness", [None, 5])
@pytest.mark.parametrize(
    ("count", "windows"), [(tumbling_counts, 60), (sliding_counts, Sliding(60, 14))]
)
def test_window_counts_accept_streams(spark, tmp_path, count, windows, lateness):
    rows = [
        view(time, item)
        for time in (0, 13, 14, 59, 60, 200, None)
        for item in (1, None)
    ]
    write_input_batch(tmp_path / "in", BEHAVIOR, with_seq([*rows, view(10_000)]))
    counts_df = count(
        BEHAVIOR.stream(spark, str(tmp_path / "in")),
        windows,
        ["item_id"],
        lateness=lateness,
    )
    writer = (
        counts_df.writeStream.outputMode("append" if lateness else "complete")
        .format("memory")
        .queryName("counts")
    )
    start_query(
        spark, writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    )
    expected_df = count(make_log_df(spark, BEHAVIOR, rows), windows, ["item_id"])
    assert to_multiset(
        spark.table("counts").filter("window_end < 9000")
    ) == to_multiset(expected_df)
