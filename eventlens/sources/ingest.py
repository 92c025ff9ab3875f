"""Batch and streaming ingestion of text logs into a typed table and a quarantine table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.session import run_concurrently
from eventlens.sources.lines import OK, number_lines, parse_lines, stream_lines
from eventlens.sources.logs import LOGS, Log
from eventlens.storage.scratch import scratch_scope
from eventlens.storage.tables import Table
from eventlens.streaming.engine import start_query, file_source_options


class LineIngest:
    """Writes a log's valid lines to ``<folder>/records`` and its malformed lines to ``<folder>/quarantine``.

    With ``strict``, a malformed line fails the load instead and no records from that load are committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: Log,
        folder: str,
        *,
        strict: bool = False,
        check_time: bool = False,
    ):
        self.log = log
        self.folder = folder
        self.strict = strict
        self.check_time = check_time
        self.records = Table(spark, f"{folder}/records")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def load(self, lines: DataFrame) -> None:
        """Ingest a static DataFrame of lines, replacing the contents of both tables."""
        self._write(lines, first_seq=0, commit=Table.replace)

    def follow(self, lines: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of lines to both tables with exactly-once semantics."""
        return lines.writeStream.foreachBatch(self._append).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def _append(self, lines: DataFrame, batch_id: int) -> None:
        first_seq = self.records.note(before=batch_id).get("next_seq", 0)
        self._write(lines, first_seq, commit=partial(Table.append, number=batch_id))

    def _write(
        self, lines: DataFrame, first_seq: int, commit: Callable[..., None]
    ) -> None:
        with scratch_scope():
            lines, next_seq = (
                (lines, first_seq)
                if "seq" in lines.columns
                else number_lines(lines, first_seq)
            )
            parsed_df = parse_lines(
                lines, self.log, check_time=self.check_time, strict=self.strict
            )
            is_valid = F.col("status") == OK
            reason = F.col("status").alias("reason")
            valid_df = parsed_df.filter(is_valid).select(*self.log.columns)
            writes = [
                partial(commit, self.records, valid_df, note={"next_seq": next_seq})
            ]
            if not self.strict:
                rejected_df = parsed_df.filter(~is_valid).select(
                    "seq", "file_name", "line_text", reason
                )
                writes.append(partial(commit, self.quarantine, rejected_df))
            run_concurrently(lines.sparkSession, writes)


def ingest_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    log: str,
    strict: bool = False,
    interval: int | None = None,
    files_per_batch: int | None = None,
) -> LineIngest:
    """Ingest the log's text files added since the last run into a typed table and a quarantine table."""
    if log not in LOGS:
        raise ValueError(f"log must be one of {list(LOGS)}")
    ingest = LineIngest(spark, LOGS[log], output, strict=strict)
    start_query(
        spark,
        ingest.follow(
            stream_lines(spark, source, **file_source_options(files_per_batch))
        ),
        interval,
    )
    return ingest
