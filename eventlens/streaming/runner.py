"""Run a job that reads from input paths and writes to an output folder."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlens.functions import all_not_null
from eventlens.functions.epoch import END_OF_YEAR_9999
from eventlens.sources.ingest import LineIngest
from eventlens.sources.lines import parse_lines, read_lines, stream_lines
from eventlens.sources.logs import RAW_LINES, Log
from eventlens.storage.files import Location
from eventlens.storage.scratch import materialize, create_scratch_folder, scratch_scope
from eventlens.storage.tables import Table
from eventlens.streaming.engine import start_query, file_source_options
from eventlens.streaming.job import StreamJob
from eventlens.streaming.outputs import JobFolder, MicroBatch, Outputs
from eventlens.streaming.printout import TextSink

Mode = Literal["replay", "live", "batch"]
InputFormat = Literal["parquet", "csv", "lines"]
PrintTarget = Literal["nowhere", "console", "files"]


@dataclass(frozen=True, kw_only=True)
class RunOptions:
    """Options that control how a job reads its input and when it stops.

    ``mode``: ``replay`` streams stored logs without dropping late events; ``live`` applies the job's allowed
    lateness to keep state small; ``batch`` produces the same result as a replay without streaming.
    ``input_format``: typed ``parquet``, headerless ``csv`` files, or a Parquet table of raw ``lines``.
    ``quarantine``: quarantine malformed lines instead of failing the run.
    ``interval``: trigger interval in seconds; if unset, the job stops after processing all available input.
    ``drain``: treat live input as complete and flush all windows and timers after catching up. This is irreversible.
    ``print_to``: also print finalized rows as lines. In a replay, a new file could still change any row, so
    printing marks the input as complete, which is also irreversible.
    ``labels``: label overrides, given as ``output=label``, or ``output=`` for no label.
    """

    mode: Mode = "replay"
    input_format: InputFormat = "parquet"
    quarantine: bool = False
    files_per_batch: int | None = None
    interval: int | None = None
    drain: bool = False
    print_to: PrintTarget = "nowhere"
    labels: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.mode not in get_args(Mode) or self.input_format not in get_args(
            InputFormat
        ):
            raise ValueError(
                f"unknown mode or input format: {self.mode}, {self.input_format}"
            )
        if self.drain and (self.mode != "live" or self.interval is not None):
            raise ValueError("only a live job without an interval can be drained")
        if self.print_to not in get_args(PrintTarget):
            raise ValueError(f"cannot print to {self.print_to}")
        if (
            self.print_to != "nowhere"
            and self.mode == "replay"
            and self.interval is not None
        ):
            raise ValueError(
                "nothing settles in a replay that keeps running; print from a live job"
            )


class JobRun:
    """A job bound to its input and output paths. Rerunning with the same output folder resumes from the checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        inputs: Sequence[str],
        output: str,
        options: RunOptions = RunOptions(),
    ):
        if len(inputs) != len(job.logs):
            raise ValueError(
                f"expected one input for each of {[log.name for log in job.logs]}"
            )
        self.spark = spark
        self.job = job
        self.inputs = dict(zip(job.logs, map(str, inputs)))
        self.folder = JobFolder(spark, str(output))
        self.options = options
        self.queries: list[StreamingQuery] = []
        labels = {
            name: job.labels.get(name, name)
            for name in (*job.outputs, *job.replay_outputs)
        }
        overrides = dict(label.partition("=")[::2] for label in options.labels)
        if not overrides.keys() <= labels.keys():
            raise ValueError(f"expected labels for some of {list(labels)}")
        self.printout = TextSink(
            spark,
            job,
            f"{output}/printout",
            labels | overrides,
            options.print_to == "console",
        )

    def start(self) -> "JobRun":
        """Process the input. If ``interval`` is set, return immediately and leave `queries` running."""
        self._check_settings()
        logs = [self._open(log, path) for log, path in self.inputs.items()]
        if self.options.mode == "batch":
            if (
                self.options.print_to == "files"
                and Location(self.spark, self.printout.path).exists()
            ):
                raise ValueError(
                    f"{self.printout.path} would get every line again; use a new folder"
                )
            with scratch_scope():
                self.folder.write(self.job.backfill(*logs), Table.replace)
            self._print_tables()
        elif self.options.mode == "replay" and not self.job.always_live:
            self._replay(self.job.events(*logs))
        else:
            self._follow(self.job.events(*logs))
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def tables(self) -> Outputs:
        """Return the current contents of the job's output tables."""
        tables = {
            name: self.folder.table(name)
            for name in (*self.job.outputs, *self.job.replay_outputs)
        }
        return {name: table.read() for name, table in tables.items() if table.exists()}

    def _replay(self, events: DataFrame) -> None:
        finished_marker = Location(self.spark, f"{self.folder.checkpoint}/finished")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if finished_marker.exists():
                raise ValueError(
                    f"{self.folder.path} was printed and takes no further input; use a new folder"
                )
            with scratch_scope():
                self.job.replay(batch_df, MicroBatch(self.folder, batch_id))

        self._launch(events.filter(all_not_null("event_time")), "append", process_batch)
        if self.options.print_to != "nowhere" and not finished_marker.exists():
            finished_marker.create_text("")
        self._print_tables()

    def _follow(self, events: DataFrame) -> None:
        """Run the job live. Spark has no end-of-input watermark, so draining injects a far-future sentinel event."""
        sentinel_table = self.folder.table("checkpoint/end")
        if sentinel_table.exists() and not self.options.drain:
            raise ValueError(
                f"{self.folder.path} was drained and would drop all further input; use a new folder"
            )
        watermarked_df = self.job.watermarked(
            events.unionByName(sentinel_table.stream(events.schema))
        )
        self._stream(watermarked_df)
        if self.options.drain:
            sentinel_df = self.spark.range(1).select(
                F.lit(2 * END_OF_YEAR_9999).alias("event_time")
            )
            sentinel_table.append(
                self.job.closing_events(sentinel_df.to(events.schema.toNullable())),
                number=0,
            )
            self._stream(watermarked_df)

    def _stream(self, watermarked_df: DataFrame) -> None:
        self._launch(
            self.job.summarise(watermarked_df), self.job.live_output_mode, self._handle
        )

    def _launch(
        self,
        df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self.folder.checkpoint}/query")
        self.queries.append(start_query(self.spark, writer, self.options.interval))

    def _handle(self, summary: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(self.folder, batch_id)
        with scratch_scope():
            # Materialize so the stateful operator runs exactly once, however often the job reads the rows. Read them
            # back in the caller's session, because adaptive query execution is disabled in the stream's session.
            summary = materialize(summary, session=self.spark)
            if not summary.isEmpty():
                self.job.publish(summary, batch)
            elif batch_id == 0:
                batch.append(self._empty_outputs())
        for name in self.job.outputs if self.options.print_to != "nowhere" else ():
            if (
                committed_df := self.folder.table(name).read_commit(batch_id)
            ) is not None:
                self.printout.emit(name, committed_df, batch_id)

    def _print_tables(self) -> None:
        if self.options.print_to != "nowhere":
            for name, df in self.tables().items():
                self.printout.emit(name, df, self.folder.table(name).next_number() - 1)

    def _empty_outputs(self) -> Outputs:
        """Return empty outputs so that readers can find the tables and their schemas before the first result."""
        return self.job.backfill(
            *(
                self.spark.range(0).to(StructType.fromDDL(log.schema))
                for log in self.job.logs
            )
        )

    def _open(self, log: Log, path: str) -> DataFrame:
        streaming = self.options.mode != "batch"
        options = file_source_options(self.options.files_per_batch)
        if self.options.input_format == "parquet":
            return (
                log.stream(self.spark, path, **options)
                if streaming
                else log.read(self.spark, path)
            )
        if self.options.input_format == "csv":
            lines = (
                stream_lines(self.spark, path, **options)
                if streaming
                else read_lines(self.spark, path)
            )
        else:
            lines = (
                RAW_LINES.stream(self.spark, path, **options)
                if streaming
                else RAW_LINES.read(self.spark, path)
            )
            lines = lines.filter(F.col("log_name") == log.label)
        return self._parse(log, lines)

    def _parse(self, log: Log, lines: DataFrame) -> DataFrame:
        """Parse lines, staging them in a typed table only if they need sequence numbers or quarantining."""
        lenient = self.options.quarantine or self.job.quarantines
        if not lenient and ("seq" in lines.columns or not self.job.uses_seq):
            return parse_lines(lines, log, strict=True)
        ingest = LineIngest(
            self.spark,
            log,
            f"{self.folder.path}/{log.name}",
            strict=not lenient,
            check_time=lenient,
        )
        if not lines.isStreaming:
            ingest.load(lines)
            return ingest.records.read()
        self.queries.append(
            start_query(self.spark, ingest.follow(lines), self.options.interval)
        )
        return ingest.records.stream(log.schema)

    def _check_settings(self) -> None:
        """Save the settings on the first run and reject later changes, which would invalidate checkpointed state."""
        settings = {"job": type(self.job).__name__, "mode": self.options.mode}
        if self.options.mode != "batch":
            settings |= {
                "input_format": self.options.input_format,
                "quarantine": self.options.quarantine,
            }
            settings |= asdict(self.job)
        settings_json = json.dumps(settings, sort_keys=True)
        settings_file = Location(self.spark, f"{self.folder.checkpoint}/settings.json")
        if not settings_file.exists():
            if self.tables():
                raise ValueError(
                    f"{self.folder.path} holds results but no checkpoint; use a new folder"
                )
            settings_file.create_text(settings_json)
        elif settings_file.read_text() != settings_json:
            raise ValueError(
                f"{self.folder.path} was written with {settings_file.read_text()}; use a new folder for {settings_json}"
            )


def run(
    spark: SparkSession,
    job: StreamJob,
    inputs: Sequence[str],
    output: str,
    **options: object,
) -> Outputs:
    """Run a job over all available input and return its output tables. See `RunOptions` for the options."""
    return JobRun(spark, job, inputs, output, RunOptions(**options)).start().tables()


def replay(spark: SparkSession, job: StreamJob, data_dir: str) -> Outputs:
    """Replay the logs stored in ``data_dir`` through a job, writing to a scratch folder."""
    return run(
        spark,
        job,
        [log.path(data_dir) for log in job.logs],
        create_scratch_folder(spark, "replay"),
    )
