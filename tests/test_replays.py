"""Test that a replay matches the batch result regardless of file order and writes only the rows each file changes."""

import random
from unittest import mock

import pytest

from eventlens.catalog import STREAM_JOBS
from eventlens.plans.ads.jobs import WallClockLimitJob
from eventlens.plans.ads.wall_clock import WallClockClicksJob
from eventlens.sources.logs import CLICK_ARRIVALS
from eventlens.storage.tables import Table
from eventlens.streaming import journal
from eventlens.streaming.runner import run
from tests import awkward
from tests.support import to_multiset, write_input_batch, frame, worked_ahead

JOBS = [name for name, job in STREAM_JOBS.items() if job is not WallClockLimitJob]
TABLES = awkward.tables(seed=1)


def split_into_unordered_files(rows):
    """Randomly assign time-ordered chunks of rows to ten files, then add a file with one late-arriving row."""
    rng = random.Random(0)
    *rows, late_row = rows
    files = [[] for _ in range(10)]
    for i, row in enumerate(sorted(rows, key=lambda row: row[-1] or 0)):
        if i % 7 == 0:
            file = rng.choice(files)
        file.append(row)
    return [*files, [late_row]]


def run_replay_and_batch(spark, job_dir, name, arrivals_path):
    job = (
        WallClockClicksJob(arrivals=arrivals_path)
        if STREAM_JOBS[name] is WallClockClicksJob
        else STREAM_JOBS[name]()
    )
    snapshots = []
    for file_slice in (slice(0, 10), slice(10, None)):
        for log in job.logs:
            for file in split_into_unordered_files(TABLES[log.name])[file_slice]:
                write_input_batch(job_dir / log.name, log, file)
        outputs = run(
            spark,
            job,
            [job_dir / log.name for log in job.logs],
            job_dir / "out",
            files_per_batch=5,
        )
        snapshots.append({output: to_multiset(df) for output, df in outputs.items()})
    changes = {
        output: Table(spark, f"{job_dir}/out/{output}").changes(after=1).drop("commit")
        for output in outputs
    }
    batch = job.backfill(
        *(frame(spark, log.schema, TABLES[log.name]) for log in job.logs)
    )
    return (
        *snapshots,
        {output: to_multiset(df) for output, df in changes.items()},
        {key: to_multiset(batch[key]) for key in batch},
    )


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("replays")


@pytest.fixture(scope="module")
def replay_of(spark, root, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    arrivals_path = CLICK_ARRIVALS.path(awkward_dir)
    with (
        mock.patch("eventlens.streaming.outputs.MAX_OUTPUT_DEPTH", 1),
        worked_ahead(
            lambda name: run_replay_and_batch(
                session, root / name, name, arrivals_path
            ),
            JOBS,
        ) as get_result,
    ):
        yield get_result


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_replay_with_restart_matches_batch(replay_of, root, name):
    before, after, changes, batch = replay_of(name)
    for output, rows in after.items():
        inserted, deleted = (rows - before[output]).elements(), (
            before[output] - rows
        ).elements()
        assert changes[output] == to_multiset(
            [*((False, *row) for row in inserted), *((True, *row) for row in deleted)]
        )
    if "provisional" in after:
        after["history"] += after.pop("provisional")
    assert after == batch
    assert not (root / name / "out/checkpoint/query/state").exists()


@pytest.mark.parametrize(("chained", "last_read"), [(False, 16), (True, 400)])
def test_journal_reads_only_affected_keys_and_periods(
    spark, tmp_path, chained, last_read
):
    history = [
        (key, time)
        for key in ("a", None)
        for time in [*range(0, 401, 4), 5_000, 900_000]
    ]
    scope = journal.RecomputeScope(("key",), period=10, reach=4, chained=chained)
    table = Table(spark, str(tmp_path))
    for batch_id, rows in enumerate([history, [(None, 7)]]):
        affected = journal.extend(
            table, batch_id, frame(spark, "key string, event_time bigint", rows), scope
        )
    assert to_multiset(affected.before) == to_multiset(
        (None, time) for time in range(0, last_read + 1, 4)
    )
    assert to_multiset(affected.net("change")) == to_multiset([(None, 7, 1)])
