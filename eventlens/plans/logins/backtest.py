"""Backtesting against reviewed logins to tune the span and threshold of the failed-login alert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.operators.scan import OrderedScan, total
from eventlens.plans.logins.patterns import FAIL, filter_valid_attempts, outcome_is
from eventlens.storage.scratch import materialize

# Verdict values as they appear in the reviews. Matching is exact.
TAKEOVER, GENUINE = "takeover", "genuine"

_RULE_KEYS = ["span_seconds", "threshold"]


def backtest_rules(
    login_log: DataFrame,
    login_reviews: DataFrame,
    *,
    spans: tuple[int, ...] = (2, 10, 60, 300),
    thresholds: tuple[int, ...] = (2, 3, 5, 10),
) -> DataFrame:
    """Compute alert counts, precision and recall for each combination of span and threshold.

    A failure is flagged if the run of consecutive failures ending with it has at least ``threshold`` failures in the
    last ``span`` seconds. Its label is its latest review verdict, with ties resolved as a takeover.
    """
    if not spans or not thresholds or min(spans) < 0 or min(thresholds) < 1:
        raise ValueError("expected spans from 0 and thresholds from 1")
    exploded_spans, exploded_thresholds = (
        F.explode(F.lit(sorted(set(values)))) for values in (spans, thresholds)
    )
    reviews = login_reviews.filter(
        all_not_null("review_time") & F.col("verdict").isin(TAKEOVER, GENUINE)
    )
    latest_review = F.max(
        F.struct("review_time", (F.col("verdict") == TAKEOVER).alias("attack"))
    )
    labels = reviews.groupBy("seq").agg(latest_review.attack.alias("attack"))

    # A rule only needs the failure threshold - 1 rows back. Joining on position avoids skew from busy accounts.
    failures = materialize(_get_numbered_failures(login_log))
    earlier_failures = failures.select(
        "user_id", "run", "place", F.col("event_time").alias("earlier_time")
    )
    lookbacks = failures.join(labels, "seq", "left").withColumn(
        "threshold", exploded_thresholds
    )
    lookbacks = lookbacks.withColumn("place", F.col("place") - F.col("threshold") + 1)
    candidates = lookbacks.join(
        earlier_failures, ["user_id", "run", "place"], "left"
    ).withColumn("span_seconds", exploded_spans)

    is_flagged = (
        F.col("event_time") - F.col("earlier_time") <= F.col("span_seconds")
    ).eqNullSafe(True)
    is_attack = F.col("attack")
    counts = candidates.groupBy(*_RULE_KEYS).agg(
        F.count_if(is_flagged).alias("flagged_failures"),
        F.count_distinct(F.when(is_flagged, F.col("user_id"))).alias("flagged_users"),
        F.count_if(is_flagged & is_attack).alias("caught"),
        F.count_if(is_flagged & ~is_attack).alias("false_alarms"),
        F.count_if(~is_flagged & is_attack).alias("missed"),
    )
    rules = login_log.sparkSession.range(1).select(exploded_spans.alias("span_seconds"))
    true_positives = F.col("caught")
    return (
        rules.withColumn("threshold", exploded_thresholds)
        .join(counts, _RULE_KEYS, "left")
        .fillna(0)
        .withColumn(
            "alert_precision",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "alert_recall",
            F.try_divide(true_positives, true_positives + F.col("missed")),
        )
    )


def _get_numbered_failures(login_log: DataFrame) -> DataFrame:
    """Return failures with their position in the user's events (``place``) and consecutive-failure group (``run``)."""
    events = filter_valid_attempts(login_log).select(
        "seq", "user_id", "event_time", outcome_is(FAIL).alias("failed")
    )
    scan = OrderedScan(events, ["user_id"], ["event_time", "seq"])
    return scan.preceding(
        place=total(F.lit(1)), run=total((~F.col("failed")).cast("int"))
    ).rows.filter("failed")
