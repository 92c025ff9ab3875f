"""Check that final streaming output matches batch output across a restart, for input within the allowed lateness."""

import math
import random
from dataclasses import replace
from unittest import mock

import pytest

from eventlens.catalog import STREAM_JOBS
from eventlens.plans.ads.jobs import ScreenedClicksJob, WallClockLimitJob
from eventlens.plans.ads.screening import USER_KEYS
from eventlens.plans.ads.wall_clock import WallClockClicksJob
from eventlens.streaming.runner import run
from tests import awkward
from tests.support import to_multiset, write_input_batch, frame, worked_ahead

LATENESS = 3
# Micro-batch boundaries fall within activity spikes: the end of an hour, an attack and overnight bot clicks.
BATCH_ENDS = [3_599, 10_801, 86_396, math.inf]
JOBS = {
    name: job()
    for name, job in STREAM_JOBS.items()
    if job not in (WallClockLimitJob, WallClockClicksJob)
}
JOBS["warning_only_screening"] = ScreenedClicksJob(
    keys=USER_KEYS, grace=1, block=False, slide=600
)


def split_into_batches(log, rows):
    """Split rows into micro-batches, simulating random arrival delays of up to `LATENESS` seconds."""
    rng = random.Random(0)
    batches = [[] for _ in BATCH_ENDS]
    for row in rows:
        event_time = (row[-1] or 0) // (1_000 if "event_time_ms" in log.fields else 1)
        arrival_time = event_time + rng.randint(0, LATENESS)
        batches[
            next(index for index, end in enumerate(BATCH_ENDS) if arrival_time <= end)
        ].append(row)
    return batches


def run_live_and_batch(spark, job_dir, job_name):
    job = replace(JOBS[job_name], lateness=LATENESS)
    tables = awkward.tables(seed=2)
    for batch_slice, drain in [(slice(0, 2), False), (slice(2, None), True)]:
        for log in job.logs:
            for batch in split_into_batches(log, tables[log.name])[batch_slice]:
                write_input_batch(job_dir / log.name, log, batch)
        input_dirs = [job_dir / log.name for log in job.logs]
        outputs = run(
            spark,
            job,
            input_dirs,
            job_dir / "out",
            mode="live",
            files_per_batch=1,
            drain=drain,
        )
    log_dfs = (frame(spark, log.schema, tables[log.name]) for log in job.logs)
    return collect_outputs(outputs), collect_outputs(job.backfill(*log_dfs))


def collect_outputs(outputs):
    return {name: (df.dtypes, to_multiset(df)) for name, df in outputs.items()}


@pytest.fixture(scope="module")
def outputs_of(spark, tmp_path_factory):
    session = spark.newSession()
    root = tmp_path_factory.mktemp("live")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    with (
        mock.patch.multiple(
            "eventlens.streaming.outputs", MAX_CARRY_DEPTH=2, MAX_OUTPUT_DEPTH=2
        ),
        worked_ahead(
            lambda name: run_live_and_batch(session, root / name, name), JOBS
        ) as get_result,
    ):
        yield get_result


@pytest.mark.parametrize("name", JOBS)
def test_live_output_matches_batch_output(outputs_of, name):
    live, batch = outputs_of(name)
    assert live == batch
    assert {output for output, (_, rows) in live.items() if rows} == set(
        JOBS[name].outputs
    )
