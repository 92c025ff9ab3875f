"""Fraud detection queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.risk import accounts, alerts
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from eventlens.storage.scratch import create_scratch_folder


def routed_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all click, order and payment alerts and read them back from their named outputs."""
    logs = (log.load(spark, data_dir) for log in (AD_CLICKS, ORDERS, RECEIPTS))
    return alerts.publish_alerts(*logs, create_scratch_folder(spark, "alerts"))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shopping activity, blocked clicks and login failures for each user."""
    return accounts.user_risk_profile(
        *(log.load(spark, data_dir) for log in (BEHAVIOR, AD_CLICKS, LOGINS))
    )


def shared_ip_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rings of accounts linked by shared login IPs."""
    return accounts.account_rings(LOGINS.load(spark, data_dir))


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distance, in shared-IP hops, from the nearest click-limit offender."""
    return accounts.blacklist_proximity(
        AD_CLICKS.load(spark, data_dir), LOGINS.load(spark, data_dir)
    )
