"""Login queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.logins import anomalies, backtest, jobs, patterns
from eventlens.sources.logs import LOGIN_REVIEWS, LOGINS
from eventlens.storage.scratch import create_scratch_folder
from eventlens.streaming.runner import replay


def login_failure_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login log and return bursts of two or more failures within two seconds."""
    return replay(spark, jobs.FailureBurstsJob(), data_dir)["warnings"]


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-second failure bursts in batch mode."""
    return jobs.FailureBurstsJob().backfill(LOGINS.load(spark, data_dir))["warnings"]


def consecutive_login_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login log and return each pair of consecutive failures less than two seconds apart."""
    return replay(spark, jobs.ConsecutiveFailuresJob(), data_dir)["warnings"]


def consecutive_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of consecutive failures in batch mode."""
    return jobs.ConsecutiveFailuresJob().backfill(LOGINS.load(spark, data_dir))[
        "warnings"
    ]


def login_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login log and return successful logins that follow at least three failures within a minute."""
    return replay(spark, jobs.SuccessAfterFailuresJob(), data_dir)["warnings"]


def ip_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login log and return IP addresses with failures on at least five accounts within five minutes."""
    return replay(spark, jobs.AddressFailuresJob(), data_dir)["warnings"]


def login_bursts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the table of slower bursts: five or more failures within a minute."""
    return patterns.backfill_bursts(
        LOGINS.load(spark, data_dir), create_scratch_folder(spark, "bursts")
    )


def login_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest sixteen configurations of the failed-login alert against reviewed logins."""
    return backtest.backtest_rules(
        LOGINS.load(spark, data_dir), LOGIN_REVIEWS.load(spark, data_dir)
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each login is for its account by IP address, time of day and recent failures."""
    return anomalies.login_anomaly_scores(LOGINS.load(spark, data_dir))
