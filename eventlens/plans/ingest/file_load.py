"""All-or-nothing log file loading: a file with any malformed line is rejected."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import run_concurrently
from eventlens.sources.lines import is_valid_line, parse_lines
from eventlens.sources.logs import LOGS, Log
from eventlens.storage.scratch import materialize
from eventlens.storage.tables import Table

_FILE_KEYS = ["log_name", "file_name"]


class FileLoader:
    """Load files into one typed table per log under ``output_dir``, tracking processed files in a ``manifest``.

    A load first persists its validation results, then appends to the typed tables, and updates the manifest
    last, all under one commit number. An interrupted load resumes from the persisted validation results.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.manifest = Table(spark, f"{output_dir}/manifest")
        self.decisions = Table(spark, f"{output_dir}/decisions")
        self.records = {
            label: Table(spark, f"{output_dir}/{log.name}")
            for label, log in LOGS.items()
        }

    def load(self, lines: DataFrame) -> None:
        """Validate and load the files in ``lines`` that are not yet in the manifest."""
        if self.decisions.next_number() > self.manifest.next_number():
            self._carry_out(lines)
        if self.manifest.exists():
            lines = lines.join(self.manifest.read(), _FILE_KEYS, "left_anti")
        self.decisions.replace(validate_files(lines))
        self._carry_out(lines)

    def _carry_out(self, lines: DataFrame) -> None:
        commit_number = self.manifest.next_number()
        validation_results = self.decisions.read()
        accepted_lines = lines.join(
            validation_results.filter(F.col("status") == "loaded"),
            _FILE_KEYS,
            "left_semi",
        )
        accepted_lines = materialize(
            accepted_lines.drop("file_name"), partition_by=["log_name"]
        )

        def append_records(log: Log) -> None:
            records = parse_lines(
                accepted_lines.filter(F.col("log_name") == log.label), log, strict=True
            )
            self.records[log.label].append(records.select(*log.columns), commit_number)

        run_concurrently(
            lines.sparkSession, (partial(append_records, log) for log in LOGS.values())
        )
        self.manifest.append(validation_results, commit_number)


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate the lines and return one manifest row per file. Lines from an unknown log are invalid."""
    is_invalid_line = F.col("bad")
    is_valid_file = F.count_if(is_invalid_line) == 0
    return (
        lines.withColumn("bad", ~is_valid_line("line_text", "log_name"))
        .groupBy(*_FILE_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_invalid_line).alias("bad_lines"),
            F.min(F.when(is_invalid_line, F.col("seq"))).alias("first_bad_seq"),
            F.when(is_valid_file, "loaded").otherwise("rejected").alias("status"),
            F.when(is_valid_file, F.count("*")).otherwise(0).alias("loaded_rows"),
        )
    )


def load_files(raw_log_lines: DataFrame, output: str) -> DataFrame:
    """Load all new files that contain only valid lines, and return the manifest."""
    loader = FileLoader(raw_log_lines.sparkSession, output)
    loader.load(raw_log_lines)
    return loader.manifest.read()
