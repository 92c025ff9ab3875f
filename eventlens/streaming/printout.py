"""Text sink that writes a job's outputs as labelled lines."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.union import union_all
from eventlens.storage.files import Location
from eventlens.storage.sinks import print_lines
from eventlens.streaming.job import StreamJob


@dataclass(frozen=True)
class TextSink:
    """Writes the lines of each output to the console, or to text files in ``<path>/<output>/batch=N``.

    Each batch folder is committed by a single rename after its lines are written, and committed batches are skipped.
    File output is therefore exactly-once. Console output is at-least-once: lines repeat if the job stops mid-batch.
    """

    spark: SparkSession
    job: StreamJob
    path: str
    labels: Mapping[str, str]
    to_console: bool = False

    def emit(self, name: str, df: DataFrame, number: int) -> None:
        """Write the finalized rows of one output as batch ``number``."""
        batch_dir = Location(self.spark, f"{self.path}/{name}/batch={number}")
        if batch_dir.exists():
            return
        prefix = f"{self.labels[name]}> " if self.labels[name] else ""
        lines = self.job.lines(name, df).select(F.concat(F.lit(prefix), "line"))
        with batch_dir.staged() as staging:
            if self.to_console:
                print_lines(lines)
                (staging / "_printed").create_text("")
            else:
                lines.write.text(staging.path)

    def read(self) -> DataFrame:
        """Read all file output as ``label`` (null if unlabelled) and ``line`` columns."""
        dfs = [self.spark.createDataFrame([], "label string, line string")]
        for name in Location(self.spark, self.path).names():
            lines = self.spark.read.text(
                f"{self.path}/{name}", lineSep="\n", recursiveFileLookup=True
            )
            dfs.append(
                lines.select(
                    F.lit(self.labels[name] or None).alias("label"),
                    F.col("value").alias("line"),
                )
            )
        return union_all(*dfs)
