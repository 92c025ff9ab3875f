"""Login anomaly scoring, based only on each account's prior history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import DAY, HOUR, MINUTE, floor_div
from eventlens.operators.scan import OrderedScan, total
from eventlens.plans.logins.patterns import (
    FAIL,
    SUCCESS,
    filter_valid_attempts,
    outcome_is,
)

_DAY_PART_SECONDS = 4 * HOUR
_PARTS_PER_DAY = DAY // _DAY_PART_SECONDS


def login_anomaly_scores(
    login_log: DataFrame, *, recent: int = 10 * MINUTE, hour_weight: float = 0.5
) -> DataFrame:
    """Score each login attempt with three surprisal components, in bits, and their weighted sum.

    An account's baseline is its earlier successful logins. Failures are excluded, so an attacker cannot
    add an IP address to the baseline by retrying. Given ``n`` earlier successes, ``k`` of which match this
    attempt, the surprisal is ``log2((n + 1) / (k + 1))``, computed separately for the IP address and the
    four-hour time-of-day bucket. Failures in the last ``recent`` seconds add ``log2(1 + failures)``.
    An account's first login scores 0.
    """
    success_flag = outcome_is(SUCCESS).cast("long")
    is_failure = outcome_is(FAIL)
    day_part = floor_div(F.pmod("event_time", F.lit(DAY)), _DAY_PART_SECONDS).cast(
        "int"
    )
    logins = filter_valid_attempts(login_log)
    ip_history = OrderedScan(
        logins, ["user_id", "ip"], ["event_time", "seq"]
    ).preceding(from_address=total(success_flag))

    # Each failure emits an expiry row ``recent`` seconds later that decrements the running failure count.
    is_attempt = F.col("is_attempt")
    attempt_flags = F.explode(
        F.when(is_failure, F.lit([True, False])).otherwise(F.lit([True]))
    )
    timeline = ip_history.rows.withColumn("is_attempt", attempt_flags)
    timeline = timeline.withColumn(
        "event_time", F.col("event_time") + F.when(is_attempt, 0).otherwise(recent)
    )
    day_part_totals = {
        f"in_part_{part}": total(F.when(day_part == part, success_flag))
        for part in range(_PARTS_PER_DAY)
    }
    user_history = OrderedScan(
        timeline, ["user_id"], ["event_time", "is_attempt", "seq"]
    ).preceding(
        earlier_successes=total(success_flag),
        recent_failures=total(
            F.when(is_attempt, is_failure.cast("long")).otherwise(-1)
        ),
        **day_part_totals,
    )

    smoothed_successes = F.col("earlier_successes") + 1
    score_components = {
        "address_surprise": F.log2(smoothed_successes / (F.col("from_address") + 1)),
        "hour_surprise": F.log2(
            smoothed_successes / (F.get(F.array(*day_part_totals), day_part) + 1)
        ),
        "failure_surprise": F.log2(F.col("recent_failures") + 1),
    }
    score = (
        F.col("address_surprise")
        + hour_weight * F.col("hour_surprise")
        + F.col("failure_surprise")
    )
    return (
        user_history.rows.filter("is_attempt")
        .withColumns(score_components)
        .select(
            *logins.columns,
            "earlier_successes",
            "recent_failures",
            *score_components,
            score.alias("anomaly_score"),
        )
    )
