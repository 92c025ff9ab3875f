"""A deduplicated, date-partitioned archive of the marketing stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.epoch import floor_div, utc_date
from eventlens.sources.logs import MARKETING
from eventlens.storage.scratch import materialize_measured, scratch_scope
from eventlens.storage.tables import Table
from eventlens.streaming.engine import start_query, file_source_options


def archive_marketing_stream(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    interval: int | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream the marketing log at ``source`` into ``<output>/archive``, partitioned by ``event_date``.

    A message may be redelivered at any time, so deduplicating in streaming state would mean retaining every
    ``seq`` indefinitely. Deduplicate against the archive instead: a duplicate has the same date as its
    original, so only the ``seq`` column of the micro-batch's date partitions needs to be read.
    """
    archive = Table(spark, f"{output}/archive", partition_by=["event_date"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages = batch_df.distinct().withColumn(
            "event_date", utc_date(floor_div("event_time_ms", 1000))
        )
        with scratch_scope():
            if archive.exists(before=batch_id):
                messages = _filter_unarchived(archive.read(before=batch_id), messages)
            archive.append(messages, batch_id)

    writer = MARKETING.stream(
        spark, source, **file_source_options(files_per_batch)
    ).writeStream.foreachBatch(write_batch)
    return start_query(
        spark, writer.option("checkpointLocation", f"{output}/checkpoint"), interval
    )


def _filter_unarchived(archived: DataFrame, messages: DataFrame) -> DataFrame:
    epoch_day = F.unix_date("event_date")
    batch_stats = F.struct(F.min("seq"), F.max("seq"), F.collect_set(epoch_day))
    messages, (min_seq, max_seq, batch_days) = materialize_measured(
        messages, batch_stats
    )
    candidates = archived.filter(
        (epoch_day.isin(batch_days) | epoch_day.isNull())
        & F.col("seq").between(min_seq, max_seq)
    )
    return messages.join(candidates, "seq", "left_anti")
