"""Pattern detection over each user's logins, ordered by ``(event_time, seq)``.

A run is a sequence of consecutive failures. Any non-failure event ends it, regardless of type.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import MINUTE, utc_date
from eventlens.operators.scan import OrderedScan, nearest
from eventlens.operators.spans import with_span_start
from eventlens.operators.union import union_all
from eventlens.storage.scratch import materialize
from eventlens.storage.tables import TOMBSTONE_COLUMN, Table

# Outcome values as they appear in the log. Matching is exact.
FAIL, SUCCESS = "fail", "success"

_NO_END_SENTINEL = 2**63 - 1
_RUN_KEYS = ["user_id", "run_end"]


def outcome_is(outcome: str) -> Column:
    return F.col("event_type").eqNullSafe(outcome)


def filter_valid_attempts(login_log: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id`` and ``event_time``."""
    return login_log.filter(all_not_null("user_id", "event_time"))


def failure_pairs(login_log: DataFrame, *, within: int = 2) -> DataFrame:
    """Return pairs of consecutive failures less than ``within`` seconds apart. Pairs may overlap."""
    event_struct = F.struct(outcome_is(FAIL).alias("failed"), "event_time")
    return (
        _build_user_history_scan(
            login_log.select("seq", "user_id", "event_type", "event_time")
        )
        .following(next=nearest(event_struct))
        .rows.filter(
            outcome_is(FAIL)
            & F.col("next.failed")
            & (F.col("next.event_time") - F.col("event_time") < within)
        )
        .select(
            F.col("seq").alias("first_seq"),
            "user_id",
            F.col("event_time").alias("first_fail_time"),
            F.col("next.event_time").alias("last_fail_time"),
        )
    )


def find_successes_after_failures(
    login_log: DataFrame, *, within: int = MINUTE, min_failures: int = 3
) -> DataFrame:
    """Return successes that end a run with at least ``min_failures`` failures in the preceding ``within`` seconds."""
    is_recent = F.col("ending.event_time") - F.col("event_time") <= within
    return (
        _failures_with_run_end(login_log, "seq", "ip", "event_type", "event_time")
        .filter((F.col("ending.event_type") == SUCCESS) & is_recent)
        .groupBy(
            "ending.seq",
            "user_id",
            "ending.ip",
            F.col("ending.event_time").alias("success_time"),
        )
        .agg(
            F.count("*").alias("failures"), F.min("event_time").alias("first_fail_time")
        )
        .filter(F.col("failures") >= min_failures)
    )


def assign_failures_to_bursts(login_log: DataFrame, span: int) -> DataFrame:
    """Return the failures in uncancelled bursts, each with its burst's ``first_fail_time``.

    A failure outside any burst starts a new one, which includes the failures in the next ``span`` seconds.
    Any other outcome within that span cancels the burst.
    """
    failures = _failures_with_run_end(login_log, "event_time")
    run_end = F.coalesce("ending.event_time", F.lit(_NO_END_SENTINEL))
    failures = materialize(
        failures.select(*login_log.columns, run_end.alias("run_end"))
    )
    burst_start = F.col("span_start")
    uncancelled = with_span_start(failures, _RUN_KEYS, span).filter(
        burst_start + span < F.col("run_end")
    )
    return uncancelled.select(*login_log.columns, burst_start.alias("first_fail_time"))


def find_failure_bursts(
    login_log: DataFrame, span: int, min_failures: int, *extra_aggs: Column
) -> DataFrame:
    """Return one row per burst of at least ``min_failures`` failures, with any ``extra_aggs`` computed per burst."""
    return (
        assign_failures_to_bursts(login_log, span)
        .groupBy("user_id", "first_fail_time")
        .agg(
            F.max("event_time").alias("last_fail_time"),
            F.count("*").alias("failures"),
            *extra_aggs
        )
        .filter(F.col("failures") >= min_failures)
    )


def backfill_bursts(
    login_log: DataFrame,
    output: str,
    *,
    span: int = MINUTE,
    min_failures: int = 5,
    days: tuple[str, ...] = ()
) -> DataFrame:
    """Backfill historical bursts into a table partitioned by ``burst_day`` and return that table.

    The partitions for ``days`` (ISO dates such as 2025-03-06) are overwritten, even if they now have no bursts. Rows
    from other days only provide context, and nothing is written for those days. By default, a day is overwritten only
    if the log has at least as many rows for it as when it was last written, so a late row cannot erase its partition.
    """
    table = Table(login_log.sparkSession, output, partition_by=["burst_day"])
    daily_counts = (
        filter_valid_attempts(login_log)
        .groupBy(utc_date("event_time").cast("string"))
        .count()
    )
    input_counts = dict(daily_counts.collect())
    previous_counts = table.note().get("rows", {})
    complete_days = [
        day
        for day, count in input_counts.items()
        if count >= previous_counts.get(day, 0)
    ]
    target_days = [str(date.fromisoformat(day)) for day in days] or complete_days

    address_count = F.count_distinct(F.nullif("ip", F.lit(""))).alias("address_count")
    bursts = find_failure_bursts(login_log, span, min_failures, address_count)
    bursts = bursts.withColumn("burst_day", utc_date("first_fail_time"))
    target_days_col = F.lit(target_days).cast("array<date>")
    tombstones = login_log.sparkSession.range(1).select(
        F.explode(target_days_col).alias("burst_day"),
        F.lit(True).alias(TOMBSTONE_COLUMN),
    )
    metadata = {
        "rows": previous_counts | {day: input_counts.get(day, 0) for day in target_days}
    }
    updates = union_all(
        bursts.filter(F.array_contains(target_days_col, F.col("burst_day"))), tombstones
    )
    table.upsert(updates, ["burst_day"], note=metadata)
    return table.read()


def _build_user_history_scan(login_log: DataFrame) -> OrderedScan:
    return OrderedScan(
        filter_valid_attempts(login_log), ["user_id"], ["event_time", "seq"]
    )


def _failures_with_run_end(login_log: DataFrame, *fields: str) -> DataFrame:
    """Return failures with an ``ending`` struct of ``fields`` from the event that ends their run, or null if none."""
    run_end_event = F.when(~outcome_is(FAIL), F.struct(*fields))
    return (
        _build_user_history_scan(login_log)
        .following(ending=nearest(run_end_event))
        .rows.filter(outcome_is(FAIL))
    )
