"""Ingestion queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.union import union_all
from eventlens.plans.ingest import disorder, file_load
from eventlens.sources import logs
from eventlens.sources.ingest import LineIngest
from eventlens.sources.lines import OK
from eventlens.storage.scratch import create_scratch_folder


def read_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw activity lines, returning a typed record or a quarantine reason for each."""
    return _ingest(spark, data_dir, logs.BEHAVIOR)


def read_marketing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw marketing lines, returning a typed record or a quarantine reason for each."""
    return _ingest(spark, data_dir, logs.MARKETING)


def read_ad_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw ad click lines, returning a typed record or a quarantine reason for each."""
    return _ingest(spark, data_dir, logs.AD_CLICKS)


def read_login_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw login lines, returning a typed record or a quarantine reason for each."""
    return _ingest(spark, data_dir, logs.LOGINS)


def read_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order lines, returning a typed record or a quarantine reason for each."""
    return _ingest(spark, data_dir, logs.ORDERS)


def read_receipt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw receipt lines, returning a typed record or a quarantine reason for each."""
    return _ingest(spark, data_dir, logs.RECEIPTS)


def strict_log_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files that have no malformed lines and return the manifest."""
    return file_load.load_files(
        logs.RAW_LINES.load(spark, data_dir), create_scratch_folder(spark, "load")
    )


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-order and lateness metrics for each of the six source logs."""
    return disorder.late_row_audit(
        {log: log.load(spark, data_dir) for log in logs.LOGS.values()}
    )


def _ingest(spark: SparkSession, data_dir: str, log: logs.Log) -> DataFrame:
    """Load one log's lines into a typed table and a quarantine table, and return their union."""
    ingest = LineIngest(spark, log, create_scratch_folder(spark, log.label))
    ingest.load(
        logs.RAW_LINES.load(spark, data_dir).filter(F.col("log_name") == log.label)
    )
    records = ingest.records.read().select(
        "seq", F.lit(OK).alias("status"), *log.fields
    )
    return union_all(
        records, ingest.quarantine.read().select("seq", F.col("reason").alias("status"))
    )
